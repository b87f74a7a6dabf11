"""Small hand-built cases for projections, casts, marts and feed dimensions."""

import math

import pytest
from pyspark.sql import functions as F

from aerostar.functions.expressions import count_ratio, is_calendar_date, month_key, to_int_checked, utc_text
from aerostar.operators import cleaning, marts
from aerostar.plans.feeds import feed_airport_pairs, feed_carrier_pairs
from aerostar.schemas import AIRPORT_FEED_TYPES, DELAY_COLUMNS, MEASURES


def delay_row(**over):
    row = {"year": 2023, "month": 1, "carrier": "AA", "carrier_name": "Alpha", "airport": "JFK", "airport_name": "Kennedy"}
    row.update({m: 1.0 for m in MEASURES})
    row.update(over)
    return row


DELAY_DDL = "year int, month int, carrier string, carrier_name string, airport string, airport_name string, " + ", ".join(
    f"{m} double" for m in MEASURES
)


def delays(spark, rows, extra_ddl=""):
    ddl = DELAY_DDL + (", " + extra_ddl if extra_ddl else "")
    names = [c.split()[0] for c in ddl.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def test_drop_incomplete_keeps_empty_strings_only(spark):
    rows = [
        delay_row(carrier_name=None),
        delay_row(arr_delay=float("nan")),
        delay_row(carrier_name=""),
    ]
    out = cleaning.drop_incomplete(delays(spark, rows)).collect()
    assert [r.carrier_name for r in out] == [""]


def test_projection_comes_before_the_null_check(spark):
    rows = [dict(delay_row(), note=None)]
    out = cleaning.drop_incomplete(delays(spark, rows, "note string"))
    assert out.columns == DELAY_COLUMNS
    assert out.count() == 1


def test_missing_delay_column_is_an_error(spark):
    df = delays(spark, [delay_row()]).drop("weather_ct")
    with pytest.raises(ValueError, match="weather_ct"):
        cleaning.delay_project(df)


def test_rename_by_whole_name_only(spark):
    df = delays(spark, [delay_row()])
    out = cleaning.rename_columns(df, {"carrier": "carrier_code", "airport": "airport_code"})
    assert out.columns[:6] == ["year", "month", "carrier_code", "carrier_name", "airport_code", "airport_name"]
    assert "carrier_ct" in out.columns and "carrier_delay" in out.columns


def test_filter_equals_is_exact_and_never_matches_null(spark):
    df = spark.createDataFrame([("X",), ("x",), (" X",), ("",), (None,)], "country string")
    assert [r.country for r in cleaning.filter_equals(df, "country", "X").collect()] == ["X"]
    assert [r.country for r in cleaning.filter_equals(df, "country", "").collect()] == [""]
    assert cleaning.filter_equals(df, "country", None).count() == 0
    with pytest.raises(ValueError):
        cleaning.filter_equals(df, "nation", "X")


def test_filter_not_null_keeps_empty_and_none_text(spark):
    df = spark.createDataFrame([("",), ("None",), (None,), ("JFK",)], "iata string")
    assert sorted(r.iata for r in cleaning.filter_not_null(df, "iata").collect()) == ["", "JFK", "None"]


def test_cast_all_string_keeps_null(spark):
    df = spark.createDataFrame([(True, None, 1.5)], "flag boolean, empty string, x double")
    row = cleaning.cast_all_string(df).first()
    assert row.flag == "true" and row.empty is None and row.x == "1.5"


def test_utc_text_drops_zero_fraction(spark):
    df = spark.sql("SELECT TIMESTAMP'2024-01-03 04:15:00' AS a, TIMESTAMP'2024-01-03 04:15:00.5' AS b")
    row = df.select(utc_text("a").alias("a"), utc_text("b").alias("b")).first()
    assert (row.a, row.b) == ("2024-01-03 04:15:00", "2024-01-03 04:15:00.5")


def test_conform_schema_converts_and_rejects(spark):
    good = spark.createDataFrame(
        [("n", "JFK", "KJFK", "40.6", "-73.7", "US", "13", None)],
        "name string, iata string, icao string, lat string, lon string, country string, alt string, fetched_at timestamp",
    )
    row = cleaning.conform_schema(good, AIRPORT_FEED_TYPES).first()
    assert (row.lat, row.lon, row.alt) == (40.6, -73.7, 13)
    for bad_lat, bad_alt in ((" 40.6", "13"), ("north", "13"), ("40.6", "12.5"), ("40.6", "99999999999")):
        bad = good.withColumn("lat", F.lit(bad_lat)).withColumn("alt", F.lit(bad_alt))
        with pytest.raises(ValueError, match="rejected"):
            cleaning.conform_schema(bad, AIRPORT_FEED_TYPES, eager=True)
        with pytest.raises(Exception, match="rejected"):
            cleaning.conform_schema(bad, AIRPORT_FEED_TYPES).collect()
        with pytest.raises(Exception, match="rejected"):
            cleaning.conform_schema(bad, AIRPORT_FEED_TYPES).select("name").collect()


def test_conform_schema_fills_absent_columns(spark):
    df = spark.createDataFrame([("n",)], "name string")
    out = cleaning.conform_schema(df, AIRPORT_FEED_TYPES)
    assert out.schema == AIRPORT_FEED_TYPES
    assert out.first().alt is None


def test_month_key(spark):
    df = spark.createDataFrame([(2023, 1), (2023, 12), (23, 5), (2020, 13), (None, 1)], "year int, month int")
    keys = [r.k for r in df.select(month_key().alias("k")).collect()]
    assert keys == [202301, 202312, 2305, 202013, None]


def test_count_ratio_and_checked_narrowing(spark):
    df = spark.createDataFrame([(3, 2), (1, None), (5, 0)], "a long, b long")
    assert [r.r for r in df.select(count_ratio("a", "b").alias("r")).collect()] == [1.5, None, None]
    big = spark.createDataFrame([(2147483648,)], "c long")
    with pytest.raises(Exception, match="32-bit"):
        big.select(to_int_checked("c", "count")).collect()


def test_calendar_dates(spark):
    df = spark.createDataFrame(
        [(2024, 2, 29), (2023, 2, 29), (2023, 4, 31), (2023, 13, 1), (None, 1, 1), (2023, 1, 0)], "y int, m int, d int"
    )
    assert [r.ok for r in df.select(is_calendar_date("y", "m", "d").alias("ok")).collect()] == [
        True, False, False, False, False, False
    ]


@pytest.fixture()
def feeds(spark):
    airports = spark.createDataFrame(
        [("a1", "AAA", "X"), ("a2", "BBB", "X"), ("a3", "CCC", "Y"), ("a4", "DDD", None)],
        "name string, iata string, country string",
    ).select("name", "iata", F.lit(None).cast("string").alias("icao"), F.lit("1").alias("lat"), F.lit("2").alias("lon"),
             "country", F.lit(None).cast("string").alias("alt"), F.current_timestamp().alias("fetched_at"))
    airlines = spark.createDataFrame(
        [("l1", "X"), ("l2", "X"), ("l3", "X"), ("l4", "Z"), ("l5", None)], "name string, country string"
    ).select("name", F.lit("").alias("code"), F.col("name").alias("icao"), "country", F.current_timestamp().alias("fetched_at"))
    return airports, airlines


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_country_counts(feeds):
    airports, airlines = feeds
    assert as_dict(marts.airports_per_country(airports), "country", "count") == {"X": 2, "Y": 1, None: 1}
    assert as_dict(marts.airlines_per_country(airlines), "country", "count") == {"X": 3, "Z": 1, None: 1}
    ratio = marts.avg_airlines_per_airport(airlines, airports).collect()
    assert [(r.country, r.airlines_count, r.airports_count, r.avg_airlines_per_airport) for r in ratio] == [("X", 3, 2, 1.5)]


def test_pairs_are_the_product_per_country(feeds):
    airports, airlines = feeds
    assert marts.airline_airport_pairs(airlines, airports).count() == 6
    assert marts.airline_airport_pairs(airlines, airports, pairs_per_task=1).count() == 6


def test_hot_country_pairs_are_complete(spark):
    # One country holds most rows on both sides.
    airports = spark.range(300).select(
        F.col("id").cast("string").alias("name"), F.lit("I").alias("iata"), F.lit(None).cast("string").alias("icao"),
        F.lit("0").alias("lat"), F.lit("0").alias("lon"), F.when(F.col("id") < 250, "HOT").otherwise("COLD").alias("country"),
        F.lit(None).cast("string").alias("alt"), F.current_timestamp().alias("fetched_at"),
    )
    airlines = spark.range(120).select(
        F.col("id").cast("string").alias("name"), F.lit("").alias("code"), F.lit("C").alias("icao"),
        F.when(F.col("id") < 100, "HOT").otherwise("COLD").alias("country"), F.current_timestamp().alias("fetched_at"),
    )
    assert marts.airline_airport_pairs(airlines, airports, pairs_per_task=1000).count() == 250 * 100 + 50 * 20


def test_top_countries_order_and_ties(feeds, spark):
    airports, airlines = feeds
    out = marts.top_countries(airlines, airports).orderBy("mart", "position").collect()
    ap = [(r.position, r.country, r.metric) for r in out if r.mart == "airports_per_country"]
    assert ap == [(1, "X", 2.0), (2, "Y", 1.0), (3, None, 1.0)]


def test_sort_desc_puts_null_last_among_ties(feeds):
    airports, _ = feeds
    rows = marts.sort_desc(marts.airports_per_country(airports), "count").collect()
    assert [r.country for r in rows] == ["X", "Y", None]


def test_feed_dimensions_keep_empty_and_drop_null_codes(spark):
    airports = spark.createDataFrame(
        [(None, "n0"), ("", "n1"), ("AAA", "same"), ("AAA", "same")], "iata string, name string"
    )
    rows = sorted((r.airport_code, r.airport_name) for r in feed_airport_pairs(airports).collect())
    assert rows == [("", "n1"), ("AAA", "same")]
    airlines = spark.createDataFrame([(None, "n"), ("ZZZ", "z")], "icao string, name string")
    assert [r.carrier_code for r in feed_carrier_pairs(airlines).collect()] == ["ZZZ"]


def test_mart_casts_overflow_raises(spark):
    df = spark.createDataFrame([("X", 2147483648, 1, 1.0)], "country string, airlines_count long, airports_count long, avg_airlines_per_airport double")
    with pytest.raises(Exception):
        marts.mart_casts(df).collect()


def test_nan_is_not_null(spark):
    df = spark.createDataFrame([(float("nan"),)], "x double")
    assert math.isnan(df.first().x)


def test_utc_text_does_not_depend_on_the_session_zone(spark):
    epoch = 1720000000  # 2024-07-03 09:46:40 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = []
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.range(1).select(F.timestamp_seconds(F.lit(epoch)).alias("ts"))
            texts.append(df.select(utc_text("ts").alias("a")).first().a)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert texts == ["2024-07-03 09:46:40"] * 3


def test_clock_minutes_cross_midnight(spark):
    from aerostar.operators.flights import flight_block_times

    # Clock times made up for the test, including a midnight crossing and bad values.
    df = spark.createDataFrame(
        [
            ("A", "B", "23:30", "01:00", 60.0),
            ("A", "B", "10:00", "24:00", None),
            ("A", "B", "10:00", "", 50.0),
            ("A", "B", None, "11:00", 50.0),
            ("A", "B", "25:00", "11:00", 50.0),
        ],
        "origin string, destination string, dep_time string, arr_time string, air_time double",
    )
    row = flight_block_times(df).first()
    assert row.timed_flights == 2
    assert row.avg_clock_minutes == (90 + 840) / 2
    assert row.avg_air_time == 60.0
