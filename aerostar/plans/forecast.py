"""A forecast of the share of arrivals that are late, per carrier, airport and month.

The forecast starts from the overall share and adds what the season, the
carrier, the airport and the carrier at that airport have deviated from it.
Each deviation is drawn towards zero as far as chance could explain it: little
for an airport with a million flights, much for one with ten. How far the sum
can be trusted for months to come is measured on the last training year, which
a first fit does not see.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.functions.expressions import month_index
from aerostar.session import materialize

#: What a deviation can belong to, in the order in which they are measured.
FACTORS = {"season": ["month"], "carrier": ["carrier_code"], "airport": ["airport_code"], "carrier at airport": ["carrier_code", "airport_code"]}
_KEYS = ["month", "carrier_code", "airport_code"]


def usable_facts(facts: DataFrame) -> DataFrame:
    """Facts with a full key, arrivals and a count of late arrivals, with their ``late_share`` and calendar ``month``."""
    named = facts.filter("time_id IS NOT NULL AND carrier_code IS NOT NULL AND airport_code IS NOT NULL")
    known = named.filter("arr_del15 IS NOT NULL AND arr_flights > 0")
    share = F.col("arr_del15").cast("double") / F.col("arr_flights").cast("double")
    return known.select("id", "time_id", "carrier_code", "airport_code", (F.col("time_id") % 100).alias("month"), F.col("arr_flights").cast("double").alias("flights"), share.alias("late_share"))


def split_last_year(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``facts`` before, and within, the twelve calendar months that end with the latest one."""
    index = month_index("time_id")
    last = facts.agg(F.max(index)).first()[0] or 0
    return facts.filter(index <= last - 12), facts.filter(index > last - 12)


def _with_effects(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` with ``deviation``, the sum of all effects of the model that apply to them; unknown keys add nothing."""
    for i, (factor, keys) in enumerate(FACTORS.items()):
        rows = rows.join(model.filter(F.col("factor") == factor).select(*keys, F.col("effect").alias(f"_e{i}")), keys, "left")
    total = reduce(Column.__add__, [F.coalesce(f"_e{i}", F.lit(0.0)) for i in range(len(FACTORS))])
    return rows.withColumn("deviation", total).drop(*[f"_e{i}" for i in range(len(FACTORS))])


def _fit_effects(facts: DataFrame) -> tuple[float, DataFrame]:
    """The overall late share of ``facts``, and the effect of every value of each factor: ``factor, month, carrier_code, airport_code, effect``."""
    late = F.col("flights") * F.col("late_share")
    sums = [F.sum("flights").alias("flights"), F.sum(late).alias("late"), F.sum(late * F.col("late_share")).alias("squares"), F.count("*").alias("facts")]
    cells = materialize(facts.filter(~F.isnan("late_share")).groupBy(*_KEYS).agg(*sums), "cells")
    overall = cells.agg(F.try_divide(F.sum("late"), F.sum("flights"))).first()[0] or 0.0
    cells = cells.withColumn("expected", F.lit(overall))
    effects = []
    for factor, keys in FACTORS.items():
        expected = F.col("expected")
        groups = materialize(cells.groupBy(*keys).agg(F.sum("flights").alias("flights"), F.sum(F.col("late") - expected * F.col("flights")).alias("over")), "groups")
        spread = F.sum(F.col("squares") - 2 * expected * F.col("late") + expected * expected * F.col("flights"))
        rows = cells.agg(spread.alias("spread"), F.sum("facts").alias("facts")).first()
        found = groups.agg(F.sum(F.col("over") * F.col("over") / F.col("flights")).alias("spread"), F.count("*").alias("groups"), F.sum("flights").alias("flights")).first()
        # The variance that a fact with one flight has by chance, and the variance between the factor's values beyond it.
        chance = (rows["spread"] - found["spread"]) / (rows["facts"] - found["groups"]) if found["groups"] and rows["facts"] > found["groups"] else 0.0
        between = (found["spread"] - found["groups"] * chance) / found["flights"] if found["groups"] else 0.0
        if between <= 0 or chance <= 0:
            continue
        own = groups.select(*keys, (F.col("over") / (F.col("flights") + chance / between)).alias("effect"))
        effects.append(own.select(F.lit(factor).alias("factor"), *[(F.col(k) if k in keys else F.lit(None)).cast(facts.schema[k].dataType).alias(k) for k in _KEYS], "effect"))
        cells = materialize(cells.join(own, keys).withColumn("expected", expected + F.col("effect")).drop("effect"), "cells")
    none = facts.select(F.lit("").alias("factor"), *_KEYS, F.lit(0.0).alias("effect")).limit(0)
    return overall, reduce(DataFrame.unionByName, effects, none)


def train_late_shares(facts: DataFrame) -> DataFrame:
    """Learn from :func:`usable_facts`; the model is a table of effects, with the overall share as factor ``overall``.

    Without facts the overall share is 0.
    """
    earlier, last_year = split_last_year(facts)
    overall, effects = _fit_effects(earlier)
    tried = _with_effects(last_year, effects).filter(~F.isnan("late_share"))
    gain = F.sum(F.col("flights") * F.col("deviation") * (F.col("late_share") - overall))
    trust = tried.agg(F.try_divide(gain, F.sum(F.col("flights") * F.col("deviation") * F.col("deviation")))).first()[0] or 0.0
    overall, effects = _fit_effects(facts)
    whole = facts.sparkSession.createDataFrame([("overall", overall)], "factor string, effect double")
    return effects.withColumn("effect", F.col("effect") * min(max(trust, 0.0), 1.0)).unionByName(whole, allowMissingColumns=True)


def predict_late_shares(facts: DataFrame, model: DataFrame) -> DataFrame:
    """``facts`` (``month``, ``carrier_code``, ``airport_code``) with a ``predicted_share`` from 0 to 1.

    Carriers and airports that the model has not seen are taken as average.
    """
    overall = model.filter("factor = 'overall'").first()["effect"]
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("deviation") + overall))
    return _with_effects(facts, model).withColumn("predicted_share", share).drop("deviation")


def forecast_errors(predicted: DataFrame, overall: float) -> DataFrame:
    """One row: the facts tested, and the mean squared errors, weighted by flights, of the forecast and of the overall share."""
    error = lambda guess: F.try_divide(F.sum(F.col("flights") * (F.col("late_share") - guess) ** 2), F.sum("flights"))
    return predicted.agg(F.count("*").alias("facts"), error(F.col("predicted_share")).alias("forecast_error"), error(F.lit(overall)).alias("overall_error"))


def late_share_forecast(spark: SparkSession, facts: DataFrame, root: str) -> DataFrame:
    """Train on all months but the last twelve and predict each fact of those.

    The model is stored in ``<root>/model`` for later months and its error,
    beside that of the overall share, in ``<root>/errors``.
    """
    known = usable_facts(facts)
    training, test = split_last_year(known)
    train_late_shares(training).write.parquet(f"{root}/model")
    model = spark.read.parquet(f"{root}/model")
    predicted = predict_late_shares(test, model)
    forecast_errors(predicted, model.filter("factor = 'overall'").first()["effect"]).write.parquet(f"{root}/errors")
    return predicted.select("id", "time_id", "carrier_code", "airport_code", "late_share", "predicted_share")
