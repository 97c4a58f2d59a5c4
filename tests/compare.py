"""Compare a Spark result with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "export_bookings", "export_tickets", "export_segments", "export_passengers", "export_ticket_segments",
    "export_ticket_passengers", "export_files", "fx_rates", "partners",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("f", round(v, 4), v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if v is None:
        return ("", "")
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal row multisets; doubles compare with a relative tolerance of 1e-9."""
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x[0] == "f" and y[0] == "f":
                if not math.isclose(x[2], y[2], rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only={only_a}\nsql-only={only_b}\nsizes spark={len(a)} sql={len(b)}"
