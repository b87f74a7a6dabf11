"""Projections, filters, renames and casts applied to landed data.

Every function maps DataFrames to DataFrames and stays inside Catalyst, so
filters and column choices reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.functions.expressions import utc_text
from aerostar.schemas import DELAY_COLUMNS, DELAY_FILE_SCHEMA, MEASURES


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Raise a clear error when ``df`` lacks any of ``columns`` (names compare exactly)."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")


def delay_project(df: DataFrame) -> DataFrame:
    """Keep the 21 delay file columns in file order; a missing column is an error."""
    require_columns(df, DELAY_COLUMNS, "delay file")
    return df.select(*[F.col(f"`{c}`").cast(DELAY_FILE_SCHEMA[c].dataType).alias(c) for c in DELAY_COLUMNS])


def complete_rows(df: DataFrame, columns: list[str] | None = None, nan_columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in ``columns`` or a NaN in ``nan_columns``; '' is a value and stays."""
    columns = columns if columns is not None else df.columns
    nan_columns = nan_columns if nan_columns is not None else [
        f.name for f in df.schema.fields if f.name in columns and isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    for c in nan_columns:
        cond = cond & ~F.isnan(F.col(c))
    return df.filter(cond)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Project the 21 delay columns, then drop rows with any NULL or NaN among them."""
    return complete_rows(delay_project(df), DELAY_COLUMNS, MEASURES)


def clean_delays(df: DataFrame) -> DataFrame:
    """The cleaned delay rows every warehouse load starts from (same as :func:`drop_incomplete`)."""
    return drop_incomplete(df)


def clean_delays_keep(df: DataFrame, extra: list[str]) -> DataFrame:
    """Cleaned delay rows that also keep ``extra`` lake columns (such as ``loaded_at``).

    Only the 21 file columns decide whether a row is complete.
    """
    require_columns(df, DELAY_COLUMNS + extra, "delay file")
    projected = df.select(*DELAY_COLUMNS, *extra)
    return complete_rows(projected, DELAY_COLUMNS, MEASURES)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches, not even a NULL value."""
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    if value is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL; '' and the text 'None' are values and pass."""
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    return df.filter(F.col(column).isNotNull())


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by whole column name only; names that merely contain a key keep their names."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def cast_all_string(df: DataFrame) -> DataFrame:
    """Every column as a string; NULL stays NULL and timestamps become UTC text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(utc_text(c).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(c)
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)


_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _conversion(c, dtype: T.DataType):
    """The converted value and a flag that is true when a non-NULL value cannot convert exactly."""
    if isinstance(dtype, T.StringType):
        return c.cast("string"), F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        value = c.try_cast(dtype)
        return value, c.isNotNull() & value.isNull()
    text = c.cast("string")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        pattern = _INT_TEXT
    else:
        pattern = _DECIMAL_TEXT
    value = text.try_cast(dtype)
    bad = text.isNotNull() & (~text.rlike(pattern) | value.isNull())
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        bad = bad | (text.isNotNull() & F.isnan(value))
        bad = bad | (text.isNotNull() & ((value == float("inf")) | (value == float("-inf"))))
    return value, bad


def conform_schema(df: DataFrame, target: T.StructType, eager: bool = False) -> DataFrame:
    """Convert text columns to ``target``'s types; one bad value rejects the whole batch.

    Values convert by their decimal text: surrounding spaces, words and
    fractions for integer columns are rejected. Target columns the input lacks
    become typed NULLs.

    By default the check runs in the same pass as the conversion: a filter
    that raises on the first bad value, which Spark keeps however the result
    is projected, so any action or write over the result fails as a whole and
    nothing is committed. With ``eager`` the batch is checked first by one
    aggregation pass and a ``ValueError`` listing the bad counts per column is
    raised before anything is returned.
    """
    values, flags = [], []
    for f in target.fields:
        if f.name in df.columns:
            value, bad = _conversion(F.col(f"`{f.name}`"), f.dataType)
            values.append(value.alias(f.name))
            flags.append((f.name, bad))
        else:
            values.append(F.lit(None).cast(f.dataType).alias(f.name))
    if eager:
        if flags:
            counts = df.agg(*[F.count_if(bad).alias(name) for name, bad in flags]).first().asDict()
            rejected = {k: v for k, v in counts.items() if v}
            if rejected:
                raise ValueError(f"batch rejected, values that do not convert: {rejected}")
        return df.select(*values)
    guard = F.lit(True)
    for name, bad in reversed(flags):
        message = F.concat(F.lit(f"batch rejected: column {name} holds a value that does not convert: "), F.col(f"`{name}`").cast("string"))
        guard = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(guard)
    return df.filter(guard).select(*values)


def preview(df: DataFrame, rows: int = 20) -> DataFrame:
    """A small unordered sample: ``rows`` rows, or all rows when there are fewer."""
    return df.limit(rows)


__all__ = [
    "cast_all_string",
    "clean_delays",
    "clean_delays_keep",
    "complete_rows",
    "conform_schema",
    "delay_project",
    "drop_incomplete",
    "filter_equals",
    "filter_not_null",
    "preview",
    "rename_columns",
    "require_columns",
]
