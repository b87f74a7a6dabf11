"""Publishing several tables at once, repairs, audits and the late-share forecast, on small made-up tables."""

import ast
import random

import pytest
from pyspark.sql import functions as F

from aerostar import jobs
from aerostar.operators.airport_master import airport_master
from aerostar.operators.flights import route_delay_risk
from aerostar.plans import delays as delay_plans
from aerostar.plans import forecast, repair
from aerostar.plans.audit import warehouse_lake_audit
from aerostar.plans.warehouse import Warehouse
from aerostar.schemas import DELAY_COLUMNS, FACT_SCHEMA, MEASURES
from aerostar.sinks import lake
from aerostar.sinks.published import read_published
from aerostar.sources import feeds
from aerostar.sources.lake import parquet_scan
from compare_rows import diff, table_folder


def facts(spark, rows):
    """Facts from (id, time_id, carrier, airport, value), all measures equal to the value."""
    return spark.createDataFrame([(i, t, c, a, *[v] * len(MEASURES)) for i, t, c, a, v in rows], FACT_SCHEMA)


def keys(df):
    return sorted(((r.id, r.time_id, r.carrier_code, r.airport_code, r.arr_delay) for r in df.collect()), key=repr)


# Publishing -------------------------------------------------------------------


def test_a_replacement_that_stopped_half_way_is_finished(spark, scratch, monkeypatch):
    path = scratch + "/lake/obj"
    lake.parquet_overwrite(spark, spark.range(3), path)

    class Stopped(Exception):
        pass

    real, calls = lake.filesystem, []

    class StopsAtTheSecondRename:
        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            return getattr(self.fs, name)

        def rename(self, old, new):
            calls.append(old)
            if len(calls) == 2:
                raise Stopped
            return self.fs.rename(old, new)

    def stopping(session, p):
        fs, hpath = real(session, p)
        return StopsAtTheSecondRename(fs), hpath

    monkeypatch.setattr(lake, "filesystem", stopping)
    with pytest.raises(Stopped):
        lake.replace_path(spark, spark.range(10, 15), path)
    monkeypatch.undo()
    assert sorted(r.id for r in parquet_scan(spark, path).collect()) == [10, 11, 12, 13, 14]
    assert parquet_scan(spark, scratch + "/lake/other", optional=True) is None


def test_a_failed_load_changes_no_table(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.replace("time_dim", spark.createDataFrame([(202401, 2024, 1)], "id int, year int, month int"))
    before = read_published(spark, wh.root)
    with pytest.raises(ZeroDivisionError), wh.all_or_nothing():
        wh.replace("time_dim", spark.createDataFrame([(202402, 2024, 2)], "id int, year int, month int"))
        assert wh.read("time_dim").first().id == 202402
        1 / 0
    assert wh.read("time_dim").first().id == 202401 and read_published(spark, wh.root) == before


def test_two_loads_at_once_do_not_lose_rows(spark, scratch):
    one, other = (Warehouse(spark, scratch + "/wh") for _ in range(2))
    one.append("ot_delay_fact", facts(spark, [(1, 202401, "AA", "JFK", 1.0)]))
    with pytest.raises(RuntimeError, match="another job"), one.all_or_nothing():
        one.append("ot_delay_fact", facts(spark, [(2, 202401, "AA", "JFK", 1.0)]))
        other.append("ot_delay_fact", facts(spark, [(3, 202401, "AA", "JFK", 1.0)]))
    assert sorted(r.id for r in one.read("ot_delay_fact").collect()) == [1, 3]


def test_a_list_cut_off_while_being_written_is_passed_over(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    wh.append("ot_delay_fact", facts(spark, [(1, 202401, "AA", "JFK", 1.0)]))
    with open(scratch + "/wh/_published/000000000002.json", "w") as f:
        f.write('{"ot_delay_fact": {')
    assert wh.read("ot_delay_fact").count() == 1
    wh.append("ot_delay_fact", facts(spark, [(2, None, "AA", "JFK", 1.0)]))
    assert wh.read("ot_delay_fact").count() == 2


def test_writes_over_upstream_tables_hold_only_new_rows(spark, scratch):
    old = facts(spark, [(i, 202401 + i % 3, "AA", "JFK", 1.0) for i in range(300)] + [(300, None, "AA", "JFK", 1.0)])
    old.write.parquet(scratch + "/up/ot_delay_fact.parquet")
    wh = Warehouse.over(spark, scratch + "/up", scratch + "/wh")
    wh.append_facts(facts(spark, [(None, 202401, "DL", "JFK", 2.0)]).drop("id"))
    written = lambda: spark.read.option("recursiveFileLookup", "true").parquet(wh.path("ot_delay_fact")).count()
    assert written() == 1 and wh.read("ot_delay_fact").count() == 302
    assert wh.read("ot_delay_fact").filter("carrier_code = 'DL'").first().id == 301
    wh.overwrite_partitions("ot_delay_fact", facts(spark, [(7, 202401, "UA", "LGA", 3.0)]), [202401])
    assert written() == 2
    left = wh.read("ot_delay_fact")
    assert left.count() == 202 and [r.carrier_code for r in left.filter("time_id = 202401").collect()] == ["UA"]
    wh.overwrite_partitions("ot_delay_fact", facts(spark, []), [None])
    assert wh.read("ot_delay_fact").count() == 201
    wh.compact("ot_delay_fact")
    assert wh.read("ot_delay_fact").count() == 201


# Repairs and audits -----------------------------------------------------------


def test_repair_keeps_the_last_fact_and_archives_the_others(spark, scratch):
    rows = [(1, 202401, "AA", "JFK", 1.0), (5, 202401, "AA", "JFK", None), (3, 202401, "AA", "JFK", 3.0), (2, 202402, "AA", "JFK", 1.0)]
    rows += [(6, None, "AA", "JFK", 1.0), (7, None, "AA", "JFK", 1.0), (8, 202401, None, "JFK", 1.0), (9, 202401, None, "JFK", 1.0), (10, 202401, "aa", "JFK", 1.0)]
    wh = Warehouse(spark, scratch + "/wh")
    wh.import_table("ot_delay_fact", facts(spark, rows))
    left = keys(repair.repair_facts(wh))
    archived = keys(wh.read(repair.ARCHIVE))
    assert [r[0] for r in archived] == [1, 3]
    assert sorted(left + archived, key=repr) == keys(facts(spark, rows))
    before = read_published(spark, wh.root)
    assert keys(repair.repair_facts(wh)) == left and read_published(spark, wh.root) == before


def test_audit_of_null_and_nan_measures(spark):
    row = lambda airport, value, loaded: (2024, 1, "AA", "Alpha", airport, "Name", *[value] * len(MEASURES), loaded)
    delivered = [row("SAME", 1.1, "2024-02-01"), row("OLD", 1.0, "2024-02-01"), row("OLD", 2.0, "2024-03-01"), row("NULL", 1.0, "2024-02-01"), row("NAN", 1.0, "2024-02-01"), row("GONE", 1.0, "2024-02-01"), row("TWICE", 1.0, "2024-02-01")]
    ddl = "year int, month int, carrier string, carrier_name string, airport string, airport_name string, " + ", ".join(f"{m} double" for m in MEASURES)
    lake_rows = spark.createDataFrame(delivered, ddl + ", loaded_at string")
    assert lake_rows.columns[:21] == DELAY_COLUMNS
    held = [("SAME", 1.1), ("OLD", 1.0), ("OLD", 2.0), ("NULL", None), ("NAN", float("nan")), ("TWICE", 1.0), ("TWICE", 1.0), ("MORE", 1.0), (None, 1.0), (None, 2.0)]
    out = warehouse_lake_audit(lake_rows, facts(spark, [(i, 202401, "AA", a, v) for i, (a, v) in enumerate(held)]))
    assert {r.airport_code: (r.status, r.facts, r.outdated_facts) for r in out.collect()} == {
        "OLD": ("outdated", 2, 1), "NULL": ("outdated", 1, 1), "NAN": ("outdated", 1, 1), "GONE": ("missing", 0, 0),
        "TWICE": ("repeated", 2, 0), "MORE": ("unsupported", 1, None), None: ("unsupported", 2, None),
    }


def test_empty_file_names_are_accounted_for(spark, scratch, sf001):
    delays = spark.read.parquet(sf001 + "/delay_causes.parquet").limit(3000)
    odd = delays.withColumn("source_file", F.when(F.col("year") % 2 == 0, "").otherwise(F.col("source_file"))).withColumn("month", F.when(F.col("year") % 3 == 0, 13).otherwise(F.col("month")))
    out = delay_plans.reconcile_deliveries(spark, odd, scratch + "/files")
    parts = F.col("rows_dropped") + F.col("rows_quarantined") + F.col("facts_loaded")
    assert out.filter(F.col("rows_received") != parts).isEmpty() and out.filter("source_file = '' AND rows_quarantined > 0").count() == 1
    loaded = delay_plans.delays_resume_load(spark, odd, scratch + "/facts", scratch + "/ledger")
    assert loaded.filter("source_file IS NULL").isEmpty() and not loaded.filter("source_file = ''").isEmpty()


# Airports, routes and snapshots -------------------------------------------------


def test_airport_master_takes_each_column_from_where_it_was_last_seen(spark):
    landed = [("Old", "JFK", "KJFK", "1", "2", "US", "NaN", "2024-01-01"), (" New ", "JFK", "", "x", "None", "", None, "2024-03-01"), ("B", "JFK", None, None, None, None, None, "2024-03-01"), ("n", "None", "X", "1", "1", "X", "1", "2024-03-01")]
    airports = spark.createDataFrame(landed, "name string, iata string, icao string, lat string, lon string, country string, alt string, fetched_at string")
    bodies = [
        ("airports", 200, '{"rows": [{"iata": "JFK", "lat": 40.5, "timezone": {"offset": -18000}, "Country": "no"}, {"iata": "LGA", "timezone": "x"}, 5, null]}'),
        ("airport_directory", 200, '{"airports": [{"code_iata": "JFK", "airport_code": "DIR", "location": {"elevation": 13}}, {"code_iata": "EWR", "location": null}]}'),
        ("airports", 503, '{"rows": [{"iata": "JFK", "lat": 99}]}'),
        ("airports", 200, '{"rows": [{"iata": "JFK", "lat": 98}]'),
    ]
    responses = spark.createDataFrame([(i, f, "2024-02-01", s, b) for i, (f, s, b) in enumerate(bodies)], "response_id long, feed string, requested_at string, http_status int, body string")
    out = {r.airport_code: tuple(r)[1:] for r in airport_master(airports, responses).collect()}
    assert out == {"JFK": ("B", "DIR", "US", 40.5, 2.0, 13.0, -18000), "LGA": (None,) * 7, "EWR": (None,) * 7}


def test_unrated_flights_do_not_change_the_risk(spark):
    record = facts(spark, [(1, 202401, "AA", "LGA", 1.0), (2, 202402, "AA", "LGA", None)]).withColumn("arr_flights", F.col("arr_flights") * 4)
    flown = [("AA1", 2024, "JFK", "LGA", "10:00"), ("AA2", 2023, "JFK", "LGA", "10:00"), ("AA3", 2024, "JFK", "LGA", None), ("A1B7", 2024, "JFK", "LGA", "10:00"), ("AA1", 2024, "LGA", "JFK", "10:00")]
    flights = spark.createDataFrame(flown, "flight_number string, year int, origin string, destination string, dep_time string")
    out = {(r.origin, r.carrier_code): (r.flights, r.rated_flights, r.late_risk) for r in route_delay_risk(flights, record).collect()}
    assert out == {("JFK", "AA"): (2, 1, 0.25), ("JFK", "A1B"): (1, 0, None), ("LGA", "AA"): (1, 0, None)}


def test_values_that_are_not_quoted_strings_are_reported(spark):
    bad = ["{'Name': 5}", "{'Name': ['x']}", "{'Name': null}", "{'Name': 'A'}, 'z': {}", "{'Name': 'A'", "{'Name' 'A'}", "{'Name': 'A' 'Code': 'B'}"]
    good = ["{'Name': 'A'}", "{}", "{'Name': \"O'Hara\", 'ICAO': ''}", " { 'Name' : 'A, B: {C}' , 'Code':'x'} ", "{'Name': '" + "é" * 20_000 + "'}"]
    rows = feeds.snapshot_scan(spark.createDataFrame([(i, x) for i, x in enumerate(bad + good)], "version long, rows string")).orderBy("version").collect()
    assert [r.corrupt_record for r in rows] == bad + [None] * len(good)
    assert rows[-2].Name == "A, B: {C}"


def test_bodies_with_more_than_one_value_give_no_rows(spark):
    bodies = ['{"rows":[{"Name":"A"}]},"z":1', '{"rows":[{"Name":"A"}]},{"rows":[]}', '{"rows":[{"Name":"A"}]}],"r":[{}', '{"rows":[{"Name":"B"}]} ']
    df = spark.createDataFrame([(i, "airlines", 200, b) for i, b in enumerate(bodies)], "response_id long, feed string, http_status int, body string")
    assert [(r.response_id, r.Name) for r in feeds.feed_rows(df, ["Name"]).collect()] == [(3, "B")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_history_matches_a_literal_parser(spark, data_root, folder):
    base = table_folder(data_root, folder)
    spans = {}
    for version, text in spark.read.parquet(base + "/airline_snapshots.parquet").select("version", "rows").collect():
        try:
            record = ast.literal_eval(text)
        except (SyntaxError, ValueError):
            continue
        if isinstance(record, dict) and "\\x" not in text and all(isinstance(v, str) for v in record.values()) and "ICAO" in record:
            for key in ("Name", "Code", "Country"):
                if key in record:
                    low, high = spans.get(k := (record["ICAO"], key.lower(), record[key]), (version, version))
                    spans[k] = (min(low, version), max(high, version))
    expected = [(*k, *v) for k, v in spans.items()]
    found = jobs.airline_snapshot_history(spark, base).collect()
    assert diff(found, expected) is None, diff(found, expected)


# Forecast ---------------------------------------------------------------------


def monthly(spark, seed=1, last_year=lambda share: share):
    """Made-up facts of three years in which airports differ in their late share."""
    rng, rows = random.Random(seed), []
    for month in range(36):
        for airport in range(30):
            share = 0.1 + 0.4 * (airport % 3 == 0) + rng.uniform(-0.05, 0.05)
            share = last_year(share) if month >= 24 else share
            rows.append((len(rows), (2020 + month // 12) * 100 + month % 12 + 1, f"C{airport % 4}", f"A{airport}", 200.0, 200 * share))
    df = spark.createDataFrame(rows, "id long, time_id int, carrier_code string, airport_code string, arr_flights double, arr_del15 double")
    return df.union(spark.createDataFrame([(9000, 202212, "new", "new", 10.0, 1.0), (9001, 202212, None, "A1", 10.0, 1.0), (9002, 202212, "C1", "A1", 0.0, 0.0)], df.schema))


def test_forecast_learns_from_earlier_months_only(spark, scratch):
    out = {r.id: r for r in forecast.late_share_forecast(spark, monthly(spark), scratch + "/a").collect()}
    assert len(out) == 361 and min(r.time_id for r in out.values()) == 202201
    errors = spark.read.parquet(scratch + "/a/errors").first()
    assert errors.facts == 361 and errors.forecast_error < 0.1 * errors.overall_error
    assert abs(out[9000].predicted_share - 0.233) < 0.03
    other = forecast.late_share_forecast(spark, monthly(spark, last_year=lambda share: 1 - share), scratch + "/b")
    assert {r.id: round(r.predicted_share, 9) for r in other.collect()} == {i: round(r.predicted_share, 9) for i, r in out.items()}
    model = spark.read.parquet(scratch + "/a/model")
    later = spark.createDataFrame([(1, "C0", "A0"), (1, "C1", "A1")], "month int, carrier_code string, airport_code string")
    bad, good = (r.predicted_share for r in forecast.predict_late_shares(later, model).orderBy("airport_code").collect())
    assert bad > 0.4 and good < 0.2


@pytest.mark.parametrize("rows", [[], [(1, 202401, "AA", "JFK", 1.0)], [(1, 202301, "AA", "JFK", 1.0), (2, 202401, "AA", "JFK", float("nan"))]])
def test_forecast_of_very_few_facts(spark, scratch, rows):
    out = forecast.late_share_forecast(spark, facts(spark, rows), scratch + "/f").collect()
    assert len(out) == min(len(rows), 1) and all(0 <= r.predicted_share <= 1 for r in out)


def test_forecast_is_no_worse_than_the_overall_share(spark, scratch, sf001):
    forecast.late_share_forecast(spark, spark.read.parquet(sf001 + "/ot_delay_fact.parquet"), scratch + "/f").count()
    errors = spark.read.parquet(scratch + "/f/errors").first()
    assert errors.forecast_error <= 1.05 * errors.overall_error
