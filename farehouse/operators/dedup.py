"""Keep one row per key.

``latest_per_key`` is a grouped ``max`` over a struct that leads with the ordering
columns.  Unlike ``row_number`` over a window, the aggregate is combined map-side
before the shuffle, so a key holding a large share of the rows (a NULL key, a
re-exported booking) is reduced to one row per input partition instead of being
sorted in a single task.  Struct comparison orders NULL below any value, which is
exactly "a NULL counts as older".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.session import stored, work_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], wide: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form one group): the row that is
    greatest by ``order_by`` compared left to right, NULL lowest.  Remaining ties are
    broken by the other columns, so the result does not depend on row order.

    ``wide`` names large columns at the end of ``df``.  Each is picked by an aggregate of
    its own, which Spark drops, with the scan of the column, where nobody reads it."""
    keys, order_by = list(keys), list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    narrow = order_by + [c for c in rest if c not in wide]
    picked = [F.max(F.struct(*narrow)).alias("_row")]
    picked += [F.max(F.struct(*order_by, *rest[:rest.index(c) + 1])).alias(f"_row_{c}") for c in wide]
    return (
        df.groupBy(*keys)
        .agg(*picked)
        .select(*keys, *[F.col("_row")[c].alias(c) for c in narrow], *[F.col(f"_row_{c}")[c].alias(c) for c in wide])
        .select(*df.columns)
    )


def split_repeated_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` occurs once and those whose key repeats.

    Only the keys are counted and shuffled.  Those that repeat are stored, so Spark knows how
    many there are: few are sent to all tasks, and the rows themselves stay where they are.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_occurrences"))
    found = stored(counts.filter("_occurrences > 1").select(F.col(key).alias("_repeated")), work_dir(df.sparkSession, "repeated-keys"), key)
    same = df[key].eqNullSafe(found["_repeated"])
    return df.join(found, same, "left_anti"), df.join(found, same, "left_semi")
