"""Jobs that choose ids: rows match their SQL statement apart from new ids, and new ids are fresh and unique."""

import pytest

from aerostar import jobs
from aerostar.reference_sql import rows_sql_files
from compare_rows import diff, duck, table_folder

NAMES = sorted(rows_sql_files())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_rows_and_fresh_ids(spark, data_root, name, folder):
    base = table_folder(data_root, folder)
    con = duck(base)
    expected = con.execute(rows_sql_files()[name].read_text()).fetchall()
    got = [tuple(r) for r in getattr(jobs, name)(spark, base).collect()]
    start = con.execute("SELECT coalesce(max(id), 0) FROM ot_delay_fact").fetchone()[0]
    kept_ids = {r[0] for r in expected if r[0] is not None}
    if name == "assign_fact_ids":
        kept_ids = set()
    new_rows = [r for r in got if r[0] not in kept_ids]
    new_ids = [r[0] for r in new_rows]
    assert len(set(new_ids)) == len(new_ids)
    assert all(i > start for i in new_ids)
    if name == "assign_fact_ids":
        assert sorted(new_ids) == list(range(start + 1, start + len(got) + 1))
    as_expected = [(None,) + r[1:] if r[0] not in kept_ids else r for r in got]
    assert diff(as_expected, expected) is None, diff(as_expected, expected)


def test_preview_returns_twenty_existing_rows(spark, sf001):
    from collections import Counter

    out = Counter(tuple(r) for r in jobs.preview(spark, sf001).collect())
    table = Counter(tuple(r) for r in spark.read.parquet(sf001 + "/flights.parquet").collect())
    assert sum(out.values()) == min(20, sum(table.values()))
    assert all(table[row] >= n for row, n in out.items())


def test_stage_batch_describes_empty_copies(spark, sf001):
    rows = jobs.stage_batch(spark, sf001).collect()
    targets = {r.target for r in rows}
    assert targets == {"carrier_dim", "airport_dim", "time_dim", "ot_delay_fact"}
    assert all(r.rows == 0 for r in rows)
    fact = sorted((r.position, r.column_name, r.data_type) for r in rows if r.target == "ot_delay_fact")
    assert fact[:4] == [(1, "id", "bigint"), (2, "time_id", "int"), (3, "carrier_code", "string"), (4, "airport_code", "string")]
    assert all(t == "float" for _, _, t in fact[4:]) and len(fact) == 19
