"""Values and rows that must survive: odd JSON and CSV text, months out of range, time zones. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from aerostar import jobs
from aerostar.functions.expressions import utc_text
from aerostar.operators import cleaning, star
from aerostar.plans import delays as delay_plans
from aerostar.plans.warehouse import Warehouse
from aerostar.sinks import lake
from aerostar.sources import feeds
from test_loading_and_checks import delay_row, delays


def responses(spark, *bodies):
    return spark.createDataFrame([(i, "airlines", 200, b) for i, b in enumerate(bodies)], "response_id long, feed string, http_status int, body string")


def test_feed_rows_need_valid_json_from_end_to_end(spark):
    good = '{"rows": [{"Name": "A"}, 5]}'
    rows = feeds.feed_rows(responses(spark, good, good + " junk", "{'rows': [{'Name': 'B'}]}"), ["Name"]).collect()
    assert sorted((r.response_id, r.pos, r.Name) for r in rows) == [(0, 0, "A"), (0, 1, None)]


def test_snapshot_lines_with_more_than_a_record_are_reported(spark):
    lines = ["{'Name': 'A'}", "{'Name': 'A'} junk", "{'Name': 'A'} {'Name': 'B'}"]
    out = feeds.snapshot_scan(spark.createDataFrame([(1, x) for x in lines], "version long, rows string")).collect()
    assert [(r.Name, r.corrupt_record) for r in out] == [("A", None), (None, lines[1]), (None, lines[2])]


def test_text_like_the_null_marker_survives_csv(spark, scratch):
    values = [None, "", "\\N", "\\\\N", "N", "\\N "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    lake.lake_export(spark, df, scratch + "/t", "csv")
    back = {r.i: r.v for r in lake.read_export(spark, scratch + "/t", df.schema, "csv").collect()}
    assert [back[i] for i in range(len(values))] == values


def test_number_with_a_line_break_is_rejected(spark):
    df = spark.createDataFrame([("12\n",)], "a string")
    with pytest.raises(ValueError):
        cleaning.conform_schema(df, spark.createDataFrame([], "a int").schema, eager=True)


def test_utc_text_when_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT timestamp_micros(1730615400000000) AS ts")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_text("ts").alias("t")).first().t == "2024-11-03 06:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_months_with_one_id_give_one_row(spark):
    months = spark.createDataFrame([(2020, 12), (2019, 112), (2020, 1)], "year int, month int")
    assert sorted(map(tuple, star.months_by_id(months).collect())) == [(202001, 2020, 1), (202012, 2020, 12)]


def stamped(spark, months):
    rows = []
    for year, month, file, loaded in months:
        rows.append(delay_row(year=year, month=month) | {"source_file": file, "loaded_at": loaded})
    return delays(spark, rows, "source_file string, loaded_at string").withColumn("loaded_at", F.to_timestamp("loaded_at"))


def test_merge_load_stores_what_it_does_not_load(spark, scratch):
    df = stamped(spark, [(2024, 1, "a", "2024-02-01"), (2024, 13, "a", "2024-02-01"), (24, 2, "b", "2024-03-01")])
    warehouse = Warehouse(spark, scratch + "/wh")
    for _ in range(2):
        assert delay_plans.delays_merge_load(warehouse, df).count() == 1
        stored = spark.read.parquet(warehouse.path("delay_quarantine"))
        assert sorted((r.source_file, r.year, r.month) for r in stored.collect()) == [("a", 2024, 13), ("b", 24, 2)]


def test_reconciliation_accounts_for_every_row(spark, sf001):
    out = jobs.delivery_reconciliation(spark, sf001)
    parts = F.col("rows_dropped") + F.col("rows_quarantined") + F.col("facts_loaded")
    assert out.filter(F.col("rows_received") != parts).isEmpty()
    assert out.agg(F.sum("rows_received")).first()[0] == jobs._t(spark, sf001, "delay_causes").count()
