"""The warehouse: a folder of Parquet tables forming the star schema.

Every write goes to a new folder and takes effect when the warehouse's list of
current folders changes (see :mod:`aerostar.sinks.published`). An append or a
merge therefore writes only its own rows, and a load that changes several
tables changes them all at once. One writer at a time can publish.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.operators import loading
from aerostar.schemas import STAR_TABLES
from aerostar.session import new_run_folder
from aerostar.sinks import lake
from aerostar.sinks.published import publish, read_published
from aerostar.sources.lake import table_path

# Physical layout: the fact table is partitioned by month, so a load appends
# to, and a merge rewrites, only the months its batch holds.
PARTITIONING = {"ot_delay_fact": ["time_id"]}


_PART = "_part"
_UPSTREAM = "upstream"


class Warehouse:
    """Star-schema tables stored as Parquet folders under ``root``.

    A warehouse may sit over an ``upstream`` folder of read-only tables (one
    ``<name>.parquet`` each), such as a published snapshot, which is never
    written. Until a table is replaced, its rows are those of upstream and
    those written here.

    A table consists of parts, one per write. Each part has a list of
    partition values that later writes have replaced, whose rows no longer
    count. :meth:`compact` turns many parts into one.
    """

    def __init__(self, spark: SparkSession, root: str, upstream: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.upstream = upstream.rstrip("/") if upstream else None
        self._open: dict | None = None

    @classmethod
    def over(cls, spark: SparkSession, upstream: str, root: str | None = None) -> Warehouse:
        """A warehouse at ``root`` (default: a fresh folder under the checkpoint folder) over ``upstream`` tables."""
        return cls(spark, root or new_run_folder(spark, "warehouse"), upstream)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Publish all writes made inside the block together at its end; if it fails, none takes effect."""
        if self._open is not None:
            yield
            return
        number, self._open = read_published(self.spark, self.root)
        before = dict(self._open)
        try:
            yield
            if self._open != before:
                publish(self.spark, self.root, number, self._open)
        finally:
            self._open = None

    def _parts(self, name: str) -> dict[str, list]:
        """The parts of a table, each with its replaced partition values."""
        tables = read_published(self.spark, self.root)[1] if self._open is None else self._open
        up = self.upstream and lake.path_exists(self.spark, table_path(self.upstream, name))
        return tables.get(name, {_UPSTREAM: []} if up else {})

    def exists(self, name: str) -> bool:
        return bool(self._parts(name)) or lake.path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table; star tables are read with their declared schema and column order."""
        parts = self._parts(name)
        schema = STAR_TABLES[name][0] if name in STAR_TABLES else None
        frames = []
        if _UPSTREAM in parts:
            up = self.spark.read.schema(schema) if schema else self.spark.read
            frames.append(self._still_valid(name, up.parquet(table_path(self.upstream, name)), parts[_UPSTREAM]))
        own = {part: gone for part, gone in parts.items() if part != _UPSTREAM}
        if own or not parts:
            reader = self.spark.read.option("basePath", self.path(name))
            if schema:
                reader = reader.schema(T.StructType([*schema.fields, T.StructField(_PART, T.StringType())]))
            rows = reader.parquet(*[f"{self.path(name)}/{_PART}={part}" for part in own] or [self.path(name)])
            for part, gone in own.items():
                if gone:
                    rows = self._still_valid(name, rows, gone, F.col(_PART) == part)
            frames.append(rows.drop(_PART))
        frames = [f.select(*schema.names) for f in frames] if schema else frames
        return reduce(DataFrame.unionByName, frames)

    def _still_valid(self, name: str, rows: DataFrame, gone: list, where: F.Column | None = None) -> DataFrame:
        """``rows`` without those whose partition value is in ``gone`` (of the part that ``where`` names)."""
        if not gone:
            return rows
        column = F.col(self.partitioning(name)[0])
        replaced = F.coalesce(column.isin([g for g in gone if g is not None]), F.lit(None in gone))
        return rows.filter(~(replaced if where is None else where & replaced))

    def partitioning(self, name: str) -> list[str] | None:
        return PARTITIONING.get(name)

    def _laid_out(self, name: str, df: DataFrame) -> DataFrame:
        """Group rows by the table's partition columns before writing.

        The ``rebalance`` hint lets adaptive execution cluster each partition
        value into few tasks (few files per month) while still splitting a
        value that holds a large share of the rows over several tasks.
        """
        cols = self.partitioning(name)
        return df.hint("rebalance", *cols) if cols else df

    def _write_part(self, name: str, df: DataFrame, kept: dict[str, list]) -> None:
        """Write ``df`` as a new part of table ``name``, which then consists of it and the ``kept`` parts."""
        part = f"p{uuid.uuid4().hex}"
        writer = self._laid_out(name, df).write
        if cols := self.partitioning(name):
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{self.path(name)}/{_PART}={part}")
        with self.all_or_nothing():
            self._open[name] = {**kept, part: []}

    def ensure(self, name: str, schema=None) -> None:
        """Create table ``name`` empty if it exists neither in ``root`` nor upstream."""
        if not self._parts(name):
            self._write_part(name, self.spark.createDataFrame([], schema or STAR_TABLES[name][0]), {})

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` in table ``name``'s column order and types, matched by name; absent columns are typed NULLs."""
        schema = STAR_TABLES[name][0]
        cols = []
        for f in schema.fields:
            if f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        extra = [c for c in df.columns if c not in schema.names]
        if extra:
            raise ValueError(f"{name} has no column(s) {extra}")
        return df.select(*cols)

    def import_table(self, name: str, df: DataFrame) -> None:
        """Publish ``df`` as table ``name``, replacing any current version."""
        self.replace(name, self.conform(name, df) if name in STAR_TABLES else df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df``, which may be computed from the table itself, its whole contents."""
        self._write_part(name, df, {})

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df``; only they are written."""
        self._write_part(name, self.conform(name, df) if name in STAR_TABLES else df, self._parts(name))

    def overwrite_partitions(self, name: str, df: DataFrame, values: list) -> None:
        """Replace the partitions ``values`` of table ``name`` by ``df``; all other partitions stay where they are."""
        gone = {part: [*old, *[v for v in values if v not in old]] for part, old in self._parts(name).items()}
        self._write_part(name, self.conform(name, df), gone)

    def compact(self, name: str) -> None:
        """Rewrite a table that many loads have added to as one part."""
        self.replace(name, self.read(name))

    def upsert(self, name: str, batch: DataFrame) -> DataFrame:
        """Merge ``batch`` into dimension ``name`` on its key, publish it and return it read back."""
        self.ensure(name)
        key = STAR_TABLES[name][1]
        merged = loading.upsert(self.read(name), self.conform(name, batch), key)
        self.replace(name, merged)
        return self.read(name)

    def append_facts(self, facts: DataFrame) -> None:
        """Append facts with fresh ids following the fact table's largest id."""
        self.ensure("ot_delay_fact")
        start = loading.max_id(self.read("ot_delay_fact"))
        numbered = loading.assign_ids(self.conform("ot_delay_fact", facts), start)
        self.append("ot_delay_fact", numbered)

    def read_as(self, name: str, like: str) -> DataFrame:
        """Read table ``name`` with the schema of star table ``like``."""
        schema = STAR_TABLES[like][0]
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)

    def append_by_name(self, name: str, like: str, batch: DataFrame) -> None:
        """Append ``batch`` to table ``name`` shaped like star table ``like``, matching columns by name.

        Columns the batch lacks are NULL; an empty batch changes nothing.
        """
        schema = STAR_TABLES[like][0]
        cols = [
            (F.col(f.name).cast(f.dataType) if f.name in batch.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
        extra = [c for c in batch.columns if c not in schema.names]
        if extra:
            raise ValueError(f"{like} has no column(s) {extra}")
        lake.append_path(batch.select(*cols), self.path(name))

    def describe_staging(self, names: dict[str, str]) -> DataFrame:
        """One row per staging column: ``target, column_name, data_type, position, rows``."""
        parts = []
        for target, staged in names.items():
            table = self.spark.read.parquet(self.path(staged))
            rows = table.count()
            meta = self.spark.createDataFrame(
                [(target, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(table.schema.fields)],
                "target string, column_name string, data_type string, position int",
            )
            parts.append(meta.withColumn("rows", F.lit(rows).cast("long")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def ensure_tables(self, tables: dict[str, object]) -> DataFrame:
        """Create every table of ``tables`` (name to schema) that does not exist yet, and describe them all.

        Returns one row per column: ``table_name, column_name, data_type, position, rows``.
        """
        parts = []
        for name, schema in tables.items():
            self.ensure(name, schema)
            table = self.read(name).select(*schema.names)
            rows = table.count()
            meta = self.spark.createDataFrame(
                [(name, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(table.schema.fields)],
                "table_name string, column_name string, data_type string, position int",
            )
            parts.append(meta.withColumn("rows", F.lit(rows).cast("long")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @contextmanager
    def staging(self, targets: list[str]):
        """Empty staging copies of ``targets`` under names unique to this load, dropped afterwards.

        Each copy takes the table's columns and types, without keys, checks or
        partitioning.
        Yields a mapping of target name to staging table name. The staging
        tables are removed when the block ends, whether it succeeds or fails;
        they were created by this call, so nothing else is touched.
        """
        run = uuid.uuid4().hex[:12]
        names = {t: f"_staging/{t}_{run}" for t in targets}
        made = []
        try:
            for target, staged in names.items():
                schema = self.read(target).schema if self.exists(target) else STAR_TABLES[target][0]
                lake.create_if_absent(self.spark, self.path(staged), schema)
                made.append(staged)
            yield names
        finally:
            for staged in made:
                lake.remove_own_folder(self.spark, self.path(staged))
