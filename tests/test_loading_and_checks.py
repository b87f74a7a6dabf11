"""Upserts, fact ids, checks and the warehouse loads."""

import pytest
from pyspark.sql import functions as F

from aerostar import jobs
from aerostar.operators import loading, quality, star
from aerostar.plans import delays as delay_plans
from aerostar.plans.warehouse import Warehouse
from aerostar.schemas import FACT_SCHEMA, MEASURES
from test_cleaning_and_marts import delay_row, delays


def test_upsert_replaces_inserts_keeps_and_is_idempotent(spark):
    target = spark.createDataFrame([("A", "old"), ("B", "kept")], "carrier_code string, carrier_name string")
    batch = spark.createDataFrame([("A", "new"), ("C", "added")], "carrier_code string, carrier_name string")
    once = loading.upsert(target, batch, "carrier_code")
    twice = loading.upsert(once, batch, "carrier_code")
    expected = [("A", "new"), ("B", "kept"), ("C", "added")]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


def test_batch_value_wins_even_when_empty(spark):
    target = spark.createDataFrame([("A", "old")], "carrier_code string, carrier_name string")
    batch = spark.createDataFrame([("A", "")], "carrier_code string, carrier_name string")
    assert loading.upsert(target, batch, "carrier_code").collect()[0].carrier_name == ""


def test_latest_name_per_code_breaks_ties_by_greatest_name(spark):
    rows = spark.createDataFrame(
        [("A", "x", "2024-01-01"), ("A", "y", "2024-02-01"), ("A", "z", "2024-02-01"), ("B", "b", "2020-01-01")],
        "carrier string, carrier_name string, loaded_at string",
    ).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    out = {r.carrier: r.carrier_name for r in loading.latest_name_per_code(rows, "carrier", "carrier_name").collect()}
    assert out == {"A": "z", "B": "b"}


def test_assign_ids_twice_gives_one_to_four(spark):
    batch = spark.createDataFrame([("a",), ("b",)], "x string")
    first = loading.assign_ids(batch, 0)
    second = loading.assign_ids(batch, loading.max_id(first))
    ids = sorted(r.id for r in first.unionByName(second).collect())
    assert ids == [1, 2, 3, 4]


def test_assign_ids_is_dense_over_many_partitions(spark):
    batch = spark.range(0, 5000, 1, 13).withColumn("x", F.col("id") * 2).drop("id")
    ids = [r.id for r in loading.assign_ids(batch, 100).collect()]
    assert sorted(ids) == list(range(101, 5101))


def test_key_violations_report_repeats_and_null(spark):
    frame = spark.createDataFrame([("A", "one"), ("A", "two"), ("B", "b"), (None, "n")], "code string, name string")
    out = {(r.code, r.rows) for r in quality.key_violations(frame, "code", "carrier_dim").collect()}
    assert out == {("A", 2), (None, 1)}


def test_name_violations_ignore_null_names(spark):
    target = spark.createDataFrame([("A", "same")], "carrier_code string, carrier_name string")
    batch = spark.createDataFrame([("B", "same"), ("C", None), ("D", None)], "carrier_code string, carrier_name string")
    merged = loading.replace_codes(target, batch, "carrier_code")
    out = quality.name_violations(merged, "carrier_code", "carrier_name", "carrier_dim").collect()
    assert [(r.name, r.codes) for r in out] == [("same", 2)]


def test_range_violations(spark):
    months = spark.createDataFrame(
        [(2020, 0), (2020, 1), (2020, 12), (2020, 13), (2020, None), (999, 5), (1000, 5), (9999, 5), (10000, 5)],
        "year int, month int",
    )
    out = sorted((r.year, r.month) for r in quality.range_violations(months).collect())
    assert out == [(999, 5), (2020, 0), (2020, 13), (10000, 5)]


def test_foreign_key_violations_skip_null(spark):
    facts = spark.createDataFrame([(1, "ZZ", "X"), (2, None, "X"), (1, "AA", None), (2, "AA", "X")], "time_id int, carrier_code string, airport_code string")
    carriers = spark.createDataFrame([("AA",)], "carrier_code string")
    airports = spark.createDataFrame([("X",)], "airport_code string")
    months = spark.createDataFrame([(1,)], "id int")
    out = quality.batch_foreign_key_violations(facts, carriers, airports, months).collect()
    assert {(r.column_name, r.value, r.rows) for r in out} == {("carrier_code", "ZZ", 1), ("time_id", "2", 2)}


@pytest.mark.parametrize("check", ["check_primary_key", "check_unique", "check_foreign_key", "dimension_name_history"])
def test_delay_table_is_read_once(spark, sf001, check):
    plan = getattr(jobs, check)(spark, sf001)._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("|")
    assert plan.count("source_file") == 1


def test_star_split_joins_back_to_the_cleaned_rows(spark):
    rows = [delay_row(), delay_row(carrier="BB", carrier_name="Beta"), delay_row()]
    clean = delays(spark, rows)
    split = star.star_split(clean)
    facts = split.filter("frame = 'fact'")
    carriers = split.filter("frame = 'carrier'").select("carrier", F.col("carrier_name").alias("cn"))
    airports = split.filter("frame = 'airport'").select("airport", F.col("airport_name").alias("an"))
    months = split.filter("frame = 'time'").select("id", F.col("year").alias("y"), F.col("month").alias("m"))
    back = facts.drop("carrier_name", "airport_name", "year", "month").join(carriers, "carrier").join(airports, "airport").join(months, "id")
    assert back.count() == 3
    assert split.filter("frame = 'carrier'").count() == 2


def fresh_warehouse(spark, scratch, dims=None, facts=None):
    wh = Warehouse(spark, scratch + "/wh")
    wh.import_table("carrier_dim", dims[0] if dims else spark.createDataFrame([], "carrier_code string, carrier_name string"))
    wh.import_table("airport_dim", dims[1] if dims else spark.createDataFrame([], "airport_code string, airport_name string"))
    wh.import_table("time_dim", spark.createDataFrame([], "id int, year int, month int"))
    wh.import_table("ot_delay_fact", facts if facts is not None else spark.createDataFrame([], FACT_SCHEMA))
    return wh


def with_loaded_at(df, ts="2024-01-01 00:00:00"):
    return df.withColumn("source_file", F.lit("f1.csv")).withColumn("loaded_at", F.to_timestamp(F.lit(ts)))


def test_delays_to_warehouse_loads_and_reruns_append(spark, scratch):
    wh = fresh_warehouse(spark, scratch)
    batch = with_loaded_at(delays(spark, [delay_row(), delay_row(airport="LGA", airport_name="LaGuardia")]))
    assert delay_plans.delays_to_warehouse(wh, batch).count() == 0
    assert delay_plans.delays_to_warehouse(wh, batch).count() == 0
    facts = wh.read("ot_delay_fact").collect()
    assert sorted(r.id for r in facts) == [1, 2, 3, 4]
    assert sorted(r.carrier_code for r in wh.read("carrier_dim").collect()) == ["AA"]
    assert [r.id for r in wh.read("time_dim").collect()] == [202301]


def test_delays_to_warehouse_writes_nothing_on_violation(spark, scratch):
    wh = fresh_warehouse(spark, scratch)
    batch = with_loaded_at(delays(spark, [delay_row(), delay_row(carrier_name="Other"), delay_row(month=13)]))
    out = delay_plans.delays_to_warehouse(wh, batch).collect()
    checks = sorted((r.check, r.table_name, r.value) for r in out)
    assert ("primary_key", "carrier_dim", "AA") in checks
    assert ("range", "time_dim", "202313") in checks
    assert wh.read("ot_delay_fact").count() == 0
    assert wh.read("carrier_dim").count() == 0


def test_delays_merge_load_updates_in_place_and_is_rerunnable(spark, scratch):
    existing = spark.createDataFrame(
        [(7, 202301, "AA", "JFK", *([0.0] * 15)), (8, 202301, "AA", "JFK", *([0.0] * 15)), (9, 202302, "AA", "JFK", *([5.0] * 15))],
        FACT_SCHEMA,
    )
    wh = fresh_warehouse(spark, scratch, facts=existing)
    rows = [delay_row(arr_flights=2.0), delay_row(airport="LGA", airport_name="LaGuardia"), delay_row(month=13)]
    batch = with_loaded_at(delays(spark, rows))
    first = sorted(map(tuple, delay_plans.delays_merge_load(wh, batch).collect()), key=lambda r: r[0])
    second = sorted(map(tuple, delay_plans.delays_merge_load(wh, batch).collect()), key=lambda r: r[0])
    assert first == second
    ids = [r[0] for r in first]
    assert ids == [7, 8, 9, 10]
    by_id = {r[0]: r for r in first}
    assert by_id[7][4] == 2.0 and by_id[8][4] == 2.0 and by_id[9][4] == 5.0
    assert by_id[10][3] == "LGA"


def test_resume_load_replaces_partly_written_files(spark, scratch):
    rows = []
    for i, f in enumerate(["f1.csv", "f2.csv", "f3.csv"]):
        for j in range(3):
            r = delay_row(airport=f"A{j}", airport_name=f"n{j}", arr_flights=float(i * 10 + j))
            r["source_file"] = f
            r["loaded_at"] = f"2024-0{i + 1}-01 00:00:00"
            rows.append(r)
    rows.append(dict(rows[0]))  # a repeated line stays repeated
    df = delays(spark, rows, "source_file string, loaded_at string").withColumn("loaded_at", F.to_timestamp("loaded_at"))
    out, ledger = scratch + "/facts", scratch + "/ledger"
    # A first run that stopped after f1 was recorded and while f2 was half written.
    delay_plans.delays_resume_load(spark, df.filter("source_file = 'f1.csv'"), out, ledger)
    partial = star.fact_batch(df.filter("source_file = 'f2.csv' AND airport = 'A0'"), ["source_file"])
    partial.select("*", delay_plans.file_key()).write.mode("append").partitionBy("file_key").parquet(out)
    result = delay_plans.delays_resume_load(spark, df, out, ledger, files_per_batch=1)
    assert result.count() == 10
    assert result.filter("source_file = 'f2.csv'").count() == 3
    again = delay_plans.delays_resume_load(spark, df, out, ledger)
    assert again.count() == 10
    assert sorted(r.source_file for r in spark.read.parquet(ledger).collect()) == ["f1.csv", "f2.csv", "f3.csv"]


def test_fact_batch_keeps_measure_nulls_as_floats(spark):
    df = delays(spark, [delay_row(arr_delay=None)])
    row = star.fact_batch(df).first()
    assert row.arr_delay is None
    assert dict(star.fact_batch(df).dtypes)["arr_flights"] == "float"


def test_bulk_append_zero_rows_changes_nothing(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    with wh.staging(["ot_delay_fact"]) as names:
        staged = names["ot_delay_fact"]
        wh.append_by_name(staged, "ot_delay_fact", spark.createDataFrame([], "time_id int, carrier_code string"))
        assert wh.read_as(staged, "ot_delay_fact").count() == 0
        batch = spark.createDataFrame([(202301, "AA", None)], "time_id int, carrier_code string, arr_delay double")
        wh.append_by_name(staged, "ot_delay_fact", batch)
        row = wh.read_as(staged, "ot_delay_fact").first()
        assert row.id is None and row.arr_delay is None and row.carrier_code == "AA"
    assert not wh.exists(staged)


def test_staging_tables_are_dropped_on_failure(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    with pytest.raises(RuntimeError):
        with wh.staging(["carrier_dim", "time_dim"]) as names:
            assert all(wh.exists(n) for n in names.values())
            raise RuntimeError("load failed")
    assert not any(wh.exists(n) for n in names.values())


def test_measures_are_fifteen():
    assert len(MEASURES) == 15


def test_file_batches_bound_rows_and_keep_order():
    files = [("a", 5), ("b", 5), ("c", 20), ("d", 1), ("e", 1)]
    assert delay_plans.file_batches(files, 10, 100) == [["a", "b"], ["c"], ["d", "e"]]
    assert delay_plans.file_batches(files, 1000, 2) == [["a", "b"], ["c", "d"], ["e"]]
    assert delay_plans.file_batches([], 10, 10) == []


def test_delays_to_warehouse_can_take_the_latest_name(spark, scratch):
    wh = fresh_warehouse(spark, scratch)
    old = with_loaded_at(delays(spark, [delay_row(carrier_name="Old")]), "2024-01-01 00:00:00")
    new = with_loaded_at(delays(spark, [delay_row(carrier_name="New", airport="LGA", airport_name="LaGuardia")]), "2024-03-01 00:00:00")
    batch = old.unionByName(new)
    assert delay_plans.delays_to_warehouse(wh, batch).count() == 1
    assert delay_plans.delays_to_warehouse(wh, batch, latest_names=True).count() == 0
    assert [tuple(r) for r in wh.read("carrier_dim").collect()] == [("AA", "New")]
    assert wh.read("ot_delay_fact").count() == 2


def test_whole_load_over_a_snapshot(spark, scratch, sf001):
    """Load the delay file into a warehouse over the given tables, then merge it again and compare."""
    from aerostar.operators import cleaning

    delays = delay_plans.in_range_months(spark.read.parquet(sf001 + "/delay_causes.parquet"))
    wh = Warehouse.over(spark, sf001, scratch + "/wh")
    before = wh.read("ot_delay_fact").count()
    violations = delay_plans.delays_to_warehouse(wh, delays, latest_names=True, check_names=False)
    assert violations.count() == 0
    clean = cleaning.clean_delays(delays)
    assert wh.read("ot_delay_fact").count() == before + clean.count()
    ids = wh.read("ot_delay_fact").select("id")
    assert ids.distinct().count() == ids.count()
    months = {r.id for r in wh.read("time_dim").collect()}
    assert {r.k for r in clean.selectExpr("year * 100 + month AS k").distinct().collect()} <= months
    merged_once = sorted(map(tuple, delay_plans.delays_merge_load(wh, delays).collect()))
    merged_twice = sorted(map(tuple, delay_plans.delays_merge_load(wh, delays).collect()))
    assert merged_once == merged_twice
    assert len(merged_once) == before + clean.count()


def test_name_history_ignores_spelling_and_leaves_no_gaps(spark):
    from aerostar.operators.history import dimension_name_history

    rows = [
        (2019, 11, "AA", "Alpha", "2020-01-01"),
        (2019, 12, "AA", " ALPHA ", "2020-02-01"),
        (2020, 3, "AA", "Beta", "2020-04-01"),
        (2020, 3, "AA", "Gamma", "2020-03-15"),
        (2020, 4, "AA", "", "2020-05-01"),
        (2021, 1, "AA", "Caf\u00e9", "2021-02-01"),
        (2021, 2, "AA", "Cafe\u0301", "2021-03-01"),
        (2021, 13, "AA", "Bad", "2021-06-01"),
    ]
    df = spark.createDataFrame(rows, "year int, month int, carrier string, carrier_name string, loaded_at string")
    df = df.withColumn("loaded_at", F.to_timestamp("loaded_at")).withColumns({c: F.lit(None).cast("string") for c in ("airport", "airport_name")})
    out = sorted((r.valid_from, r.valid_to, r.name, r.months, r.is_current) for r in dimension_name_history(df).collect())
    assert out == [(201911, 202002, " ALPHA ", 2, False), (202003, 202012, "Beta", 1, False), (202101, 202102, "Cafe\u0301", 2, True)]


def test_carrier_code_crosswalk_statuses(spark):
    from aerostar.operators.quality import carrier_code_crosswalk

    delays_df = spark.createDataFrame([("AA",), ("BB",), ("CC",), ("AA",), (None,)], "carrier string")
    airlines = spark.createDataFrame(
        [("AA", "AAL"), ("AA", "AAL"), ("BB", "BBA"), ("BB", "BBB"), ("", "XXX"), ("CC", None)], "code string, icao string"
    )
    out = sorted(tuple(r) for r in carrier_code_crosswalk(delays_df, airlines).collect())
    assert out == [("AA", 1, "AAL", "one"), ("BB", 2, None, "several"), ("CC", 0, None, "none")]
