"""Deterministic keys: version ids for histories and surrogate keys for bridges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_key(key: Column | str, valid_from: Column | str) -> Column:
    """Lower-case hex MD5 of ``key|valid_from`` with the time in epoch microseconds."""
    micros = F.unix_micros(_col(valid_from)).cast("string")
    return F.md5(F.concat(_col(key), F.lit("|"), micros))


def json_pair_key(a: Column | str, b: Column | str) -> Column:
    """Lower-case hex MD5 of the compact JSON array ``["a","b"]`` of two ids.

    The key depends only on the two values, so it is stable across rebuilds.
    """
    return F.md5(F.to_json(F.array(_col(a), _col(b))))
