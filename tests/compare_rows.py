"""Compare a Spark result with a DuckDB result as multisets of rows (test helper)."""

from __future__ import annotations

import datetime
import decimal
import math
from pathlib import Path

import duckdb
import pytest

def table_folder(data_root: Path, folder: str) -> str:
    """A table set under the data root; tests over a set that is not there are skipped."""
    path = data_root / folder
    if not path.is_dir():
        pytest.skip(f"no {folder} tables under {data_root}")
    return str(path)


TABLES = [
    "delay_causes", "flights", "airports", "airlines", "airline_snapshots", "api_responses",
    "carrier_dim", "airport_dim", "time_dim", "ot_delay_fact",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    a, b = normalize(spark_rows), normalize(duck_rows)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return f"row counts differ: spark {len(a)} vs sql {len(b)}; only spark {list(sa - sb)[:limit]}; only sql {list(sb - sa)[:limit]}"
    bad = []
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"column counts differ: {len(x)} vs {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                    bad.append((x, y))
                    break
            elif u != v:
                bad.append((x, y))
                break
        if len(bad) >= limit:
            break
    return None if not bad else f"{len(bad)}+ rows differ, e.g. {bad[:limit]}"
