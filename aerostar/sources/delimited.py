"""Reading delimited text: the monthly delay CSV and raw CSV landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.operators.cleaning import require_columns
from aerostar.schemas import DELAY_COLUMNS, DELAY_FILE_SCHEMA
from aerostar.sinks.lake import CSV_READ_OPTIONS, replace_path, restore_null_marker

# Text values that pandas' CSV reader turns into a missing value by default,
# compared exactly and case-sensitively.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def read_csv_text(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Read a CSV with a header, every column as text, by header name (no schema inference pass)."""
    opts = dict(CSV_READ_OPTIONS)
    opts.update(options or {})
    return spark.read.options(**opts).csv(path)


def csv_scan(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Read the delay CSV with its declared types.

    Columns are found by header name, so their order in the file does not
    matter; a header lacking one of the 21 columns is an error. Values are
    cast with ANSI casts, so a value that does not fit its type fails the
    read instead of turning into NULL. NULL, '', NaN, quotes, line breaks and
    padding survive when the file was written with the options in
    :mod:`aerostar.sinks.lake`.
    """
    text = restore_null_marker(read_csv_text(spark, path, options))
    require_columns(text, DELAY_COLUMNS, "delay CSV header")
    return text.select(*[F.col(f"`{c}`").cast(DELAY_FILE_SCHEMA[c].dataType).alias(c) for c in DELAY_COLUMNS])


def blank_null_tokens(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Replace every string value equal (exactly) to one of ``tokens`` by NULL; padded tokens are kept."""
    tokens = NULL_TOKENS if tokens is None else tokens
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string":
            out.append(F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def csv_land(spark: SparkSession, path: str, lake_path: str, tokens: list[str] | None = None, options: dict | None = None) -> DataFrame:
    """Copy a raw CSV into the lake as text, turning the usual null tokens into NULL.

    Every field is read as text; only ``tokens`` decide what is missing (the
    reader's own null marker is set to a control character that text never
    holds), and numbers are not reformatted. The landed copy is written to
    ``lake_path`` as Parquet and returned read back.
    """
    opts = {"nullValue": "\u0000", "emptyValue": ""}
    opts.update(options or {})
    landed = blank_null_tokens(read_csv_text(spark, path, opts), tokens)
    replace_path(spark, landed, lake_path, "parquet")
    return spark.read.parquet(lake_path)
