"""Repairing the fact table after loads that were run twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.plans.delays import GRAIN
from aerostar.plans.warehouse import Warehouse
from aerostar.schemas import FACT_SCHEMA
from aerostar.session import materialize

ARCHIVE = "ot_delay_fact_archive"


def repair_facts(warehouse: Warehouse) -> DataFrame:
    """Keep the last loaded fact of each month, carrier and airport, and move the others to the archive table.

    The last loaded fact has the largest id. Facts without a month, carrier or
    airport all stay. Only months with surplus facts are read again and
    written. Both tables change together, so at any moment they hold each fact
    exactly once between them; a run that finds no surplus changes neither.
    Returns the fact table after the repair.
    """
    facts = warehouse.read("ot_delay_fact")
    warehouse.ensure(ARCHIVE, FACT_SCHEMA)
    counts = facts.dropna(subset=GRAIN).groupBy(*GRAIN).agg(F.max("id").alias("_last"), F.count("*").alias("_facts"))
    repeated = materialize(counts.filter("_facts > 1").drop("_facts"), "repeated")
    # At most one value per reporting month.
    months = [r["time_id"] for r in repeated.select("time_id").distinct().collect()]
    if months:
        marked = facts.filter(F.col("time_id").isin(months)).join(repeated, GRAIN, "left").withColumn("_surplus", F.coalesce(F.col("id") < F.col("_last"), F.lit(False)))
        marked = materialize(marked.drop("_last"), "marked")
        with warehouse.all_or_nothing():
            warehouse.append(ARCHIVE, marked.filter("_surplus").select(*FACT_SCHEMA.names))
            warehouse.overwrite_partitions("ot_delay_fact", marked.filter("NOT _surplus").drop("_surplus"), months)
    return warehouse.read("ot_delay_fact")
