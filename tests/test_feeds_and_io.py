"""Feed parsing, snapshot literals, CSV round trips and lake writes."""

import pytest
from pyspark.sql import functions as F

from aerostar.schemas import FLIGHT_SCHEMA
from aerostar.sinks import lake
from aerostar.sources import delimited, feeds
from aerostar.sources.lake import parquet_scan
from aerostar.plans import feeds as feed_plans
from compare_rows import table_folder

RESP_DDL = "response_id long, feed string, requested_at timestamp, http_status int, body string"


def responses(spark, rows):
    return spark.createDataFrame([(i + 1, f, None, s, b) for i, (f, s, b) in enumerate(rows)], RESP_DDL)


def test_feed_rows_fixed_columns(spark):
    df = responses(spark, [
        ("airlines", 200, '{"version": 1, "rows": [{"Name": "A", "Code": "", "ICAO": "X", "Extra": 1}, {"Name": "B", "ICAO": null}, {"name": "c"}]}'),
        ("airlines", 200, "{}"),
        ("airlines", 200, '{"rows": []}'),
        ("airlines", 503, '{"rows": [{"Name": "down"}]}'),
        ("airlines", 200, '{"rows": [{"Name": "trunc'),
        ("airports", 200, '{"rows": [{"Name": "other feed"}]}'),
    ])
    out = [tuple(r) for r in feeds.feed_rows(df, ["Name", "Code", "ICAO", "Country"]).orderBy("pos").collect()]
    assert out == [(1, 0, "A", "", "X", None), (1, 1, "B", None, None, None), (1, 2, None, None, None, None)]


def test_landed_fields_keep_json_text(spark):
    body = ('{"rows": [{"a": 1e-05, "b": true, "c": {"n": "Z", "o": -3600}, "d": null, "e": " s ", "f": [1, 2]},'
            ' {"a": 10000000.0, "z": 1}]}')
    df = responses(spark, [("airports", 200, body), ("airlines", 200, '{"rows": []}'), ("airports", 429, body)])
    rows = {(r.pos, r.field): r.value for r in feeds.landed_fields(df).collect()}
    assert rows[(0, "a")] == "1e-05"
    assert rows[(0, "b")] == "true"
    assert rows[(0, "c")] == '{"n":"Z","o":-3600}'
    assert rows[(0, "d")] is None
    assert rows[(0, "e")] == " s "
    assert rows[(0, "f")] == "[1,2]"
    assert rows[(1, "a")] == "10000000.0"
    assert rows[(1, "b")] is None
    assert (1, "z") not in rows
    assert len(rows) == 12


def test_stringify_spells_python_values(spark):
    body = '{"rows": [{"a": null, "b": true, "c": 0.00001, "d": 1e7, "e": 41.9786, "f": {"name": "Zone/Ab", "offset": -3600}, "g": 7}, {"a": "x"}]}'
    df = responses(spark, [("airports", 200, body)])
    rows = {(r.pos, r.field): r.value for r in feeds.stringify_feed(df).collect()}
    assert rows == {
        (0, "a"): "None", (0, "b"): "True", (0, "c"): "1e-05", (0, "d"): "10000000.0", (0, "e"): "41.9786",
        (0, "f"): "{'name': 'Zone/Ab', 'offset': -3600}", (0, "g"): "7", (1, "a"): "x",
    }


def test_snapshot_scan_reports_corrupt_records(spark):
    # Record literals made up for the test, in the export's single-quoted style.
    lines = [
        "{'Name': 'Plain Air', 'Code': '', 'ICAO': 'AAA'}",
        "{'Name': \"Bob's Air\", 'Code': 'BB', 'ICAO': 'BBB', 'Country': 'X'}",
        "{'Name': 'Null Air', 'Code': None, 'ICAO': 'CCC'}",
        "{'Name': 'Bell\\x07 Air', 'Code': 'DD', 'ICAO': 'DDD'}",
        "{'Name': 'Flag Air', 'Code': 'EE', 'ICAO': 'EEE', 'Active': True}",
        "{'Name': 'Cut Air', 'Code': 'FF', 'IC",
        "{'Name': 'Plain Air', 'Code': '', 'ICAO': 'AAA'}",
    ]
    df = spark.createDataFrame([(1700000000, s) for s in lines], "version long, rows string")
    out = feeds.snapshot_scan(df).collect()
    assert len(out) == 7
    good = [r for r in out if r.corrupt_record is None]
    assert sorted((r.Name, r.Code, r.ICAO, r.Country) for r in good) == [
        ("Bob's Air", "BB", "BBB", "X"), ("Plain Air", "", "AAA", None), ("Plain Air", "", "AAA", None)
    ]
    bad = [r for r in out if r.corrupt_record is not None]
    assert len(bad) == 4
    assert all(r.Name is None and r.ICAO is None for r in bad)


def test_parquet_scan_optional_missing_path(spark, scratch):
    assert parquet_scan(spark, scratch + "/nothing", optional=True) is None
    with pytest.raises(Exception):
        parquet_scan(spark, scratch + "/nothing", optional=False)
    with open(scratch + "/broken.parquet", "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        parquet_scan(spark, scratch + "/broken.parquet", optional=True).collect()


def test_csv_round_trip_keeps_values(spark, scratch):
    # Awkward names made up for the test.
    rows = [
        ("AB1", 2023, 1, 1, "10:00", "12:00", "A, B", 'say "hi"', 1.5, float("nan"), "line\nbreak"),
        ("", None, None, None, None, "", "  padded  ", "é", None, 2.0, None),
        ("AB1", 2023, 1, 1, "10:00", "12:00", "A, B", 'say "hi"', 1.5, float("nan"), "line\nbreak"),
    ]
    df = spark.createDataFrame(rows, FLIGHT_SCHEMA)
    path = scratch + "/flights_csv"
    lake.lake_export(spark, df, path, "csv")
    back = lake.read_export(spark, path, FLIGHT_SCHEMA, "csv").collect()
    def norm(r):
        return tuple("NaN" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(norm, back), key=repr) == sorted(map(norm, df.collect()), key=repr)


def test_lake_export_refuses_unknown_format(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        lake.lake_export(spark, df, scratch + "/out", "json")
    assert not lake.path_exists(spark, scratch + "/out")


def test_csv_scan_reads_by_header_and_requires_columns(spark, scratch, sf001):
    delays = spark.read.parquet(sf001 + "/delay_causes.parquet").limit(50)
    path = scratch + "/delays_csv"
    lake.lake_export(spark, delays.drop("source_file", "loaded_at"), path, "csv")
    assert delimited.csv_scan(spark, path).count() == 50
    lake.lake_export(spark, delays.drop("weather_ct"), scratch + "/short", "csv")
    with pytest.raises(ValueError, match="weather_ct"):
        delimited.csv_scan(spark, scratch + "/short")


def test_csv_land_blanks_exact_tokens_only(spark, scratch):
    path = scratch + "/raw.csv"
    with open(path, "w") as f:
        f.write('name,code,alt\n"NA","n/a","12.50"\n" NA","None",\n"ok","null","-nan"\n')
    out = delimited.csv_land(spark, path, scratch + "/lake/raw").collect()
    assert [tuple(r) for r in out] == [(None, None, "12.50"), (" NA", None, None), ("ok", None, None)]


def test_parquet_overwrite_from_its_own_rows(spark, scratch):
    path = scratch + "/lake/obj"
    lake.parquet_overwrite(spark, spark.range(5), path)
    out = lake.parquet_overwrite(spark, spark.read.parquet(path).filter("id > 1"), path)
    assert sorted(r.id for r in out.collect()) == [2, 3, 4]


def test_failed_overwrite_keeps_old_contents(spark, scratch):
    path = scratch + "/lake/obj"
    lake.parquet_overwrite(spark, spark.range(3), path)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        lake.parquet_overwrite(spark, failing, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_feeds_to_lake_keeps_earlier_output_for_empty_payloads(spark, scratch):
    path = scratch + "/lake/feeds"
    first = responses(spark, [("airports", 200, '{"rows": [{"a": 1}]}')])
    feed_plans.feeds_to_lake(spark, first, path)
    empty = responses(spark, [("airports", 200, '{"rows": []}')])
    out = feed_plans.feeds_to_lake(spark, empty, path).collect()
    assert [(r.response_id, r.field, r.value) for r in out] == [(1, "a", "1")]


def test_lake_to_staging_with_one_feed_absent(spark, scratch):
    from aerostar.plans.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh")
    airlines = spark.createDataFrame([("n", "C1", "ICA", None)], "name string, code string, icao string, country string").withColumn(
        "fetched_at", F.to_timestamp(F.lit("2024-01-03 04:15:00"))
    )
    out = feed_plans.lake_to_staging(wh, None, airlines).collect()
    assert [(r.table_name, r.icao, r.iata, r.fetched_at) for r in out] == [("airlines", "ICA", None, "2024-01-03 04:15:00")]
    feed_plans.lake_to_staging(wh, None, airlines)
    assert wh.read("airlines").count() == 2
    assert feed_plans.lake_to_staging(wh, None, None).count() == 0


def test_lake_to_dimensions_all_or_nothing(spark, scratch):
    from aerostar.plans.warehouse import Warehouse

    wh = Warehouse(spark, scratch + "/wh")
    wh.import_table("airport_dim", spark.createDataFrame([("JFK", "Kennedy")], "airport_code string, airport_name string"))
    wh.import_table("carrier_dim", spark.createDataFrame([("AAL", "American")], "carrier_code string, carrier_name string"))
    airports = spark.createDataFrame([("LGA", "Kennedy"), (None, "x")], "iata string, name string")
    bad = feed_plans.lake_to_dimensions(wh, airports, None).collect()
    assert [(r.check, r.value, r.rows) for r in bad] == [("unique", "Kennedy", 2)]
    assert wh.read("airport_dim").count() == 1
    airports = spark.createDataFrame([("LGA", "LaGuardia"), ("JFK", "JFK Intl")], "iata string, name string")
    assert feed_plans.lake_to_dimensions(wh, airports, None).count() == 0
    assert sorted(map(tuple, wh.read("airport_dim").collect())) == [("JFK", "JFK Intl"), ("LGA", "LaGuardia")]


def test_landed_fields_with_only_null_values(spark):
    df = responses(spark, [("airports", 200, '{"rows": [{"a": null}, {"a": null}]}')])
    assert [(r.pos, r.value) for r in feeds.landed_fields(df).orderBy("pos").collect()] == [(0, None), (1, None)]


def test_json_flatten_without_record_path(spark):
    df = responses(spark, [("airport_directory", 200, '{"items": [{"a": 1}], "links": {"next": "u"}}'),
                           ("airport_directory", 200, "not json")])
    out = feeds.json_flatten(df, "airport_directory")
    assert out.columns == ["response_id", "items", "links.next"]
    rows = out.collect()
    assert len(rows) == 1
    assert rows[0]["links.next"] == "u" and [r.a for r in rows[0]["items"]] == [1]


def test_json_flatten_matches_a_python_walk(spark, sf001):
    import json

    resp = spark.read.parquet(sf001 + "/api_responses.parquet")
    out = feeds.json_flatten(resp, "airport_directory", "airports").collect()
    expected = {}
    for r in resp.filter("feed = 'airport_directory' AND http_status = 200").collect():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        for pos, rec in enumerate(doc.get("airports") or []):
            expected[(r.response_id, pos)] = rec
    assert {(r.response_id, r.pos) for r in out} == set(expected)
    for r in out:
        rec = expected[(r.response_id, r.pos)]
        assert r.airport_code == rec.get("airport_code")
        loc = rec.get("location") or {}
        lat = r["location.latitude"]
        assert (lat is None and loc.get("latitude") is None) or float(lat) == loc.get("latitude")
        assert len(r.runways or []) == len(rec.get("runways") or [])


def test_flatten_filter_save_keeps_one_country(spark, scratch, sf001):
    resp = spark.read.parquet(sf001 + "/api_responses.parquet")
    flat = feeds.json_flatten(resp, "airport_directory", "airports")
    country = flat.filter("country_name IS NOT NULL").first().country_name
    out = feed_plans.flatten_filter_save(spark, resp, scratch + "/lake", "airport_directory", "airports", "country_name", country)
    assert out.count() == flat.filter(F.col("country_name") == country).count()
    assert {r.country_name for r in out.collect()} == {country}


def test_ensure_tables_creates_missing_ones_once(spark, scratch, sf001):
    from aerostar.plans.warehouse import Warehouse
    from aerostar.schemas import WAREHOUSE_TABLES

    wh = Warehouse.over(spark, sf001, scratch + "/wh")
    first = wh.ensure_tables(WAREHOUSE_TABLES).collect()
    second = wh.ensure_tables(WAREHOUSE_TABLES).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    tables = {r.table_name: r.rows for r in first}
    assert set(tables) == set(WAREHOUSE_TABLES)
    assert tables["flight_data"] == 0 and tables["airports_per_country"] == 0
    assert tables["ot_delay_fact"] == spark.read.parquet(sf001 + "/ot_delay_fact.parquet").count()


def _literal_record(line):
    """Brute-force reading of one snapshot line with Python's literal parser."""
    import ast

    if "\\x" in line:
        return None
    try:
        value = ast.literal_eval(line)
    except (ValueError, SyntaxError):
        return None
    if not isinstance(value, dict) or not all(isinstance(k, str) for k in value):
        return None
    if any(v is None or isinstance(v, bool) for v in value.values()):
        return None
    return tuple(None if value.get(k) is None else str(value.get(k)) for k in ("Name", "Code", "ICAO", "Country"))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_snapshot_scan_matches_a_literal_parser(spark, data_root, folder):
    snaps = spark.read.parquet(table_folder(data_root, folder) + "/airline_snapshots.parquet")
    got = sorted(
        ((r.version, r.Name, r.Code, r.ICAO, r.Country, r.corrupt_record) for r in feeds.snapshot_scan(snaps).collect()),
        key=repr,
    )
    expected = []
    for r in snaps.collect():
        rec = _literal_record(r.rows)
        expected.append((r.version, *rec, None) if rec else (r.version, None, None, None, None, r.rows))
    assert got == sorted(expected, key=repr)


def test_json_flatten_keeps_mixed_types_as_json_text(spark):
    df = responses(spark, [("d", 200, '{"n": 5, "a": {"x": 1}}'), ("d", 200, '{"n": "five", "a": {"x": "y"}}')])
    rows = {r.response_id: (r.n, r["a.x"]) for r in feeds.json_flatten(df, "d").collect()}
    assert rows == {1: ("5", "1"), 2: ('"five"', '"y"')}
