"""Physical plans keep filters and column choices at the scan and stay in the JVM; sketches meet their bounds."""

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from aerostar import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scan_section(plan: str, table: str) -> str:
    for block in plan.split("\n\n"):
        if "Scan parquet" in block and table in block:
            return block
    raise AssertionError(f"no scan of {table} in plan")


def test_route_traffic_prunes_columns_and_pushes_filters(spark, sf001):
    plan = plan_text(jobs.route_traffic(spark, sf001))
    scan = scan_section(plan, "flights")
    assert "IsNotNull(origin)" in scan and "IsNotNull(destination)" in scan
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "flight_number" not in read_schema and "airline_name" not in read_schema


def test_cleaning_filters_reach_the_scan(spark, sf001):
    scan = scan_section(plan_text(jobs.drop_incomplete(spark, sf001)), "delay_causes")
    assert "IsNotNull(carrier_name)" in scan and "IsNotNull(late_aircraft_delay)" in scan
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "source_file" not in read_schema


@pytest.mark.parametrize(
    "name",
    ["delay_latest_version", "check_unique", "monthly_delay_trend", "airline_airport_pairs", "delay_restatements",
     "carrier_yearly_performance", "airport_daily_departures", "feed_rows", "snapshot_scan"],
)
def test_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_version_aggregates_partially_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.delay_latest_version(spark, sf001))
    assert "partial_max" in plan


def test_marts_count_before_joining(spark, sf001):
    plan = plan_text(jobs.avg_airlines_per_airport(spark, sf001))
    assert plan.count("partial_count") >= 2


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r.carrier: r.airports_estimate for r in jobs.approx_distinct_airports_per_carrier(spark, sf001).collect()}
    exact = {
        r.carrier: r.n
        for r in spark.read.parquet(sf001 + "/delay_causes.parquet")
        .filter("carrier IS NOT NULL AND airport IS NOT NULL")
        .groupBy("carrier").agg(F.count_distinct("airport").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for carrier, n in exact.items():
        assert abs(est[carrier] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    facts = spark.read.parquet(sf001 + "/ot_delay_fact.parquet").filter(
        "airport_code IS NOT NULL AND arr_delay IS NOT NULL AND arr_flights > 0"
    ).selectExpr("airport_code", "CAST(arr_delay AS DOUBLE) / CAST(arr_flights AS DOUBLE) AS v")
    values = {}
    for r in facts.collect():
        values.setdefault(r.airport_code, []).append(r.v)
    for r in jobs.approx_delay_quantiles(spark, sf001).collect():
        vs = values[r.airport_code]
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in vs or any(math.isclose(got, v) for v in vs)
            at_or_below = sum(1 for v in vs if v <= got)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1
