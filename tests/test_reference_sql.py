"""Every job with an SQL statement of its result returns the same rows as that statement.

Run over the sf0.01 tables and over the small table set with nulls, repeated
rows and repeated keys.
"""

import pytest

from aerostar import jobs
from aerostar.reference_sql import reference_sql_files
from compare_rows import diff, duck, table_folder

NAMES = sorted(reference_sql_files())


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(data_root):
    return duck(table_folder(data_root, "odd"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck_sf, name):
    rows = getattr(jobs, name)(spark, sf001).collect()
    ref = duck_sf.execute(reference_sql_files()[name].read_text()).fetchall()
    assert diff(rows, ref) is None, diff(rows, ref)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, duck_odd, name):
    odd = table_folder(data_root, "odd")
    try:
        ref = duck_odd.execute(reference_sql_files()[name].read_text()).fetchall()
    except Exception as err:  # the SQL statement itself refuses the input
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, odd).collect()
        pytest.skip(f"the SQL statement rejects the odd input: {err}")
    rows = getattr(jobs, name)(spark, odd).collect()
    assert diff(rows, ref) is None, diff(rows, ref)
