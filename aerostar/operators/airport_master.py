"""One current record per airport from differently shaped sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostar.sources.feeds import listed_records, ok_responses

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_TYPES = {"name": "string", "icao": "string", "country": "string", "latitude": "double", "longitude": "double", "altitude": "double", "utc_offset": "int"}


def _number(text: Column) -> Column:
    """The number that a text spells, NULL if it spells none (``NaN`` and the like included)."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def _sightings(rows: DataFrame, code: str, seen: str, **values: str) -> DataFrame:
    """``rows`` in common columns: code, time seen, and every described column, NULL where this source has none."""
    columns = [F.expr(values.get(name, "CAST(NULL AS STRING)")).cast("string").alias(name) for name in _TYPES]
    return rows.select(F.col(code).alias("airport_code"), F.col(seen).alias("seen_at"), *columns)


def airport_sightings(airports: DataFrame, responses: DataFrame) -> DataFrame:
    """Every record of an airport in the landed feed, the stored feed responses and the stored directory responses."""
    feed = listed_records(ok_responses(responses, ["airports"]), "rows", ["name", "iata", "icao", "lat", "lon", "country", "alt", "timezone"])
    directory = listed_records(ok_responses(responses, ["airport_directory"]), "airports", ["name", "code_iata", "airport_code", "country_name", "location"])
    place = F.from_json("location", "latitude string, longitude string, elevation string")
    same = {"name": "name", "icao": "icao", "country": "country", "latitude": "lat", "longitude": "lon", "altitude": "alt"}
    landed = _sightings(airports, "iata", "fetched_at", **same)
    feed = _sightings(feed.withColumn("zone", F.from_json("timezone", "offset string")), "iata", "requested_at", **same, utc_offset="zone.offset")
    directory = _sightings(
        directory.withColumn("place", place), "code_iata", "requested_at", name="name", icao="airport_code", country="country_name",
        latitude="place.latitude", longitude="place.longitude", altitude="place.elevation",
    )
    return landed.unionByName(feed).unionByName(directory)


def airport_master(airports: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per airport code, each column with the value last seen in any source.

    NULL, ``''`` and ``'None'`` are never values, nor is text without a number
    in a numeric column. Of values seen at the same time the greatest counts.
    Each task reduces its records to one per airport before the exchange.
    """
    seen = airport_sightings(airports, responses)
    code = F.col("airport_code")
    last = []
    for name, kind in _TYPES.items():
        value = F.col(name) if kind == "string" else _number(F.col(name)).try_cast(kind)
        known = value.isNotNull() & ~F.col(name).isin("", "None")
        last.append(F.max(F.when(known, F.struct("seen_at", value.alias("value")))).alias(name))
    found = seen.filter(code.isNotNull() & ~code.isin("", "None")).groupBy("airport_code").agg(*last)
    return found.select("airport_code", *[F.col(f"{name}.value").alias(name) for name in _TYPES])
