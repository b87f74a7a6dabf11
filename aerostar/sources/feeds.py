"""Stored feed responses and airline snapshot exports, turned into rows.

Responses are JSON envelopes ``{"version": N, "rows": [records]}`` kept with
their HTTP status. Where only the column list matters, Spark's own JSON
reader does the work (:func:`feed_rows`). Two jobs need the exact text of
each value, which Spark's reader re-spells (``1e-05`` becomes ``1.0E-5``):
landing keeps the JSON text and :func:`stringify_feed` spells values the way
Python prints them. For those, a small Arrow-batched Python helper parses each
body inside ``mapInPandas``; Spark still filters, partitions and writes.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_FIELDS = ["Name", "Code", "ICAO", "Country"]

# A record literal whose keys and values are all quoted strings, without \\x escapes.
_QUOTED = r"""(?:'(?:[^'\\]++|\\[^x])*+'|"(?:[^"\\]++|\\[^x])*+")"""
_RECORD = rf"(?s)\A\s*\{{\s*(?:{_QUOTED}\s*:\s*{_QUOTED}\s*(?:,\s*(?=['\"])|(?=\}})))*+\}}\s*\z"

# The parsing helpers below run on executors; shipping them by value means
# executors need only pyspark and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ok_responses(responses: DataFrame, feeds: list[str]) -> DataFrame:
    """Responses of ``feeds`` with HTTP status 200."""
    return responses.filter(F.col("feed").isin(feeds) & (F.col("http_status") == 200))


def _whole_value(column: str, kind: str, options: dict | None = None) -> F.Column:
    """The JSON value that ``column`` holds, NULL unless the whole text is one such value.

    Spark's parser stops at the end of the first value. Inside an object, text
    after it is an error unless it reads as further members, and inside a list
    unless it reads as further elements; only a single value passes both.
    """
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"} | (options or {})
    parsed = F.from_json(F.concat(F.lit('{"r":'), F.col(column), F.lit("}")), f"r {kind}, _corrupt string", opts)
    listed = F.from_json(F.concat(F.lit('{"r":['), F.col(column), F.lit("]}")), "r array<string>, _corrupt string", opts)
    return F.when(parsed["_corrupt"].isNull() & listed["_corrupt"].isNull() & (F.size(listed["r"]) == 1), parsed["r"])


def listed_records(responses: DataFrame, list_key: str, columns: list[str]) -> DataFrame:
    """One row per element of each body's list ``list_key``: the response's own columns but ``body``, ``pos`` and ``columns`` as strings.

    Keys match case-sensitively; a missing key or JSON null gives NULL; other
    keys are dropped; objects and lists are given as JSON text. An element that
    is not an object gives a row of NULLs. Bodies without such a list, or that
    are not valid JSON from end to end, give no rows.
    """
    record = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    own = [c for c in responses.columns if c != "body"]
    parsed = responses.select(*own, _whole_value("body", f"struct<`{list_key}`: array<string>>").alias("_env"))
    exploded = parsed.select(*own, F.posexplode(f"_env.`{list_key}`").alias("pos", "_text"))
    exploded = exploded.withColumn("_rec", F.from_json("_text", record, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}))
    return exploded.select(*own, "pos", *[F.col(f"_rec.`{c}`").alias(c) for c in columns])


def feed_rows(responses: DataFrame, columns: list[str], feed: str = "airlines") -> DataFrame:
    """One row per element of each envelope's ``rows`` list: ``response_id, pos`` and ``columns`` as strings.

    See :func:`listed_records`. Failed responses, ``{}`` and empty lists give no rows.
    """
    return listed_records(ok_responses(responses, [feed]).select("response_id", "body"), "rows", columns)


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _load_keeping_numbers(text: str):
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_Number)


def _compact_json(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Number):
        return str.__str__(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_compact_json(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact_json(v) for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def json_value_text(value) -> str | None:
    """A parsed JSON value as landed text: NULL for null, strings as written, numbers as their JSON text,
    ``true``/``false``, and compact JSON for objects and lists."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Number):
        return str.__str__(value)
    if isinstance(value, str):
        return value
    return _compact_json(value)


def _envelope_records(body: str, keep_number_text: bool):
    """The ``rows`` list of an envelope body, or None when the body is not such an object."""
    try:
        doc = _load_keeping_numbers(body) if keep_number_text else json.loads(body)
    except (ValueError, TypeError, RecursionError):
        return None
    if not isinstance(doc, dict):
        return None
    rows = doc.get("rows")
    return rows if isinstance(rows, list) else None


LANDED_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _landed_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"feed": [], "response_id": [], "pos": [], "field": [], "value": []}
        for feed, rid, body in zip(batch["feed"], batch["response_id"], batch["body"]):
            records = _envelope_records(body, keep_number_text=True) if body is not None else None
            if not records:
                continue
            first = records[0]
            keys = list(first.keys()) if isinstance(first, dict) else []
            for pos, rec in enumerate(records):
                for key in keys:
                    value = rec.get(key) if isinstance(rec, dict) else None
                    out["feed"].append(feed)
                    out["response_id"].append(int(rid))
                    out["pos"].append(pos)
                    out["field"].append(key)
                    out["value"].append(json_value_text(value))
        if out["pos"]:
            yield pd.DataFrame(out).astype({"response_id": "int64", "pos": "int32"})


def landed_fields(responses: DataFrame, feeds: tuple[str, ...] = ("airports", "airlines")) -> DataFrame:
    """Long-form rows of each successful response: ``feed, response_id, pos, field, value``.

    Columns of a response are the keys of its first record; a record lacking
    a key, or holding JSON null, gives NULL. Responses that fail, are empty
    or do not parse give no rows.
    """
    ok = ok_responses(responses, list(feeds)).select("feed", "response_id", "body")
    return ok.mapInPandas(_landed_fields, LANDED_FIELDS_SCHEMA)


def python_text(value) -> str:
    """How Python's ``str`` prints a parsed JSON value (``None``, ``True``, ``1e-05``, single-quoted dicts)."""
    return str(value)


STRINGIFIED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _stringified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"response_id": [], "pos": [], "field": [], "value": []}
        for rid, body in zip(batch["response_id"], batch["body"]):
            records = _envelope_records(body, keep_number_text=False) if body is not None else None
            for pos, rec in enumerate(records or []):
                if not isinstance(rec, dict):
                    continue
                for key, value in rec.items():
                    out["response_id"].append(int(rid))
                    out["pos"].append(pos)
                    out["field"].append(key)
                    out["value"].append(python_text(value))
        if out["pos"]:
            yield pd.DataFrame(out).astype({"response_id": "int64", "pos": "int32"})


def stringify_feed(responses: DataFrame, feed: str = "airports") -> DataFrame:
    """Every value of every record of ``feed``'s successful responses, spelled as Python prints it.

    One row per record and key present in it: ``response_id, pos, field, value``.
    """
    ok = ok_responses(responses, [feed]).select("response_id", "body")
    return ok.mapInPandas(_stringified, STRINGIFIED_SCHEMA)


def snapshot_scan(snapshots: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Parse snapshot lines of record literals into ``version``, the fields and ``corrupt_record``.

    Keys and values are single- or double-quoted strings. A line that is not
    such a literal from end to end, is truncated, or holds a bare ``None``, ``True``/``False`` or a
    ``\\x`` escape is reported: its fields are NULL and ``corrupt_record``
    holds the whole line. Keys match case-sensitively; absent keys are NULL.
    """
    fields = fields or SNAPSHOT_FIELDS
    record = T.StructType([T.StructField(c, T.StringType()) for c in fields])
    options = {
        "allowSingleQuotes": "true",
        "allowUnquotedFieldNames": "false",
        "allowBackslashEscapingAnyCharacter": "false",
        "allowNonNumericNumbers": "false",
    }
    parsed = snapshots.select("version", "rows", _whole_value("rows", record.simpleString(), options).alias("_r"))
    bad = F.col("_r").isNull() | ~F.col("rows").rlike(_RECORD)
    cols = [F.when(~bad, F.col(f"_r.`{c}`")).alias(c) for c in fields]
    return parsed.select("version", *cols, F.when(bad, F.col("rows")).alias("corrupt_record"))


def infer_json_schema(df: DataFrame, column: str = "body") -> T.DataType | None:
    """The merged schema of every JSON document in ``column``, found in one distributed aggregate.

    Each document is parsed to a variant and the per-row schemas are merged
    by ``schema_of_variant_agg`` (partially in each task). Object keys come
    out sorted by name. Returns None when no document parses.
    """
    text = df.agg(F.schema_of_variant_agg(F.try_parse_json(F.col(column)))).first()[0]
    if not text:
        return None
    ddl = text.replace("OBJECT<", "STRUCT<")
    return df.sparkSession.createDataFrame([], f"doc {ddl}").schema["doc"].dataType


def flattened_columns(dtype: T.DataType, source: str, prefix: str = "") -> list:
    """Select expressions for the leaves of ``dtype``: nested objects become dot-named columns, lists stay whole.

    A leaf whose type differs between documents becomes its JSON text.
    """
    if not isinstance(dtype, T.StructType):
        return [F.col(source).alias(prefix or "value")]
    cols = []
    for f in dtype.fields:
        name = f"{prefix}.{f.name}" if prefix else f.name
        path = f"{source}.`{f.name}`"
        if isinstance(f.dataType, T.StructType):
            cols.extend(flattened_columns(f.dataType, path, name))
        elif isinstance(f.dataType, T.VariantType):
            # A key holding values of different types across documents is kept as its JSON text.
            cols.append(F.to_json(F.col(path)).alias(name))
        else:
            cols.append(F.col(path).alias(name))
    return cols


def json_flatten(responses: DataFrame, feed: str, record_path: str | None = None) -> DataFrame:
    """Successful responses of ``feed`` flattened into columns.

    Without ``record_path`` each response gives one row: nested objects
    become dot-named columns (``links.next``) and lists stay whole. With
    ``record_path`` (a top-level list such as ``airports``) each element of
    that list gives one row, flattened the same way, with ``pos`` its
    position. Responses whose body is not a JSON object give no rows.
    """
    ok = ok_responses(responses, [feed]).select("response_id", "body")
    is_object = F.coalesce(F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT"), F.lit(False))
    ok = ok.filter(is_object)
    schema = infer_json_schema(ok, "body")
    if not isinstance(schema, T.StructType):
        return ok.sparkSession.createDataFrame([], "response_id bigint")
    parsed = ok.select("response_id", F.from_json("body", schema).alias("_doc"))
    if record_path is None:
        return parsed.select("response_id", *flattened_columns(schema, "_doc"))
    field = schema[record_path].dataType
    if not isinstance(field, T.ArrayType):
        raise ValueError(f"{record_path!r} is not a list in the {feed} responses")
    records = parsed.select("response_id", F.posexplode(f"_doc.`{record_path}`").alias("pos", "_rec"))
    return records.select("response_id", F.col("pos").cast("int"), *flattened_columns(field.elementType, "_rec"))
