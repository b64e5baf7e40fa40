"""Set-based merges: upsert and insert-if-absent.

Parquet has no row-level update, so a merge is a join that produces the whole
new table, written to a fresh folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulametrics.operators.keys import assign_keys, max_key
from aulametrics.session import stored


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str,
                   first: bool = False) -> DataFrame:
    """One row per key: the one with the highest (or, with ``first``, lowest) ``order_by``."""
    pick = F.min_by if first else F.max_by
    others = [c for c in df.columns if c not in keys and c != order_by]
    extreme = F.min if first else F.max
    return df.groupBy(*keys).agg(*[pick(c, order_by).alias(c) for c in others],
                                 extreme(order_by).alias(order_by)).select(*df.columns)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str], order_by: str | None = None,
           key_col: str | None = None, key_order: Sequence[str] | None = None,
           ordered_keys: bool = True, materialize: bool = False,
           buckets: int | None = None, key_start: int | None = None) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` of matched ones, NULLs included.

    Columns of the target not listed in ``update_cols`` keep their value on a
    match.  When ``order_by`` is given the source row with the highest value
    wins per key.  When ``key_col`` is given new rows get surrogate keys above
    the target's maximum, in ``key_order`` (or in no order when
    ``ordered_keys`` is false).  An empty source leaves the target unchanged.
    With ``materialize`` the joined table is stored once before new keys
    are numbered, so the join is not recomputed for each use.  ``key_start``
    overrides the largest key in use (when the target is a slice of a table).
    """
    keys, update_cols = list(keys), list(update_cols)
    if order_by:
        source = latest_per_key(source, keys, order_by)
    cols = target.columns
    s_cols = [c for c in source.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias("_t_" + c) for c in cols if c not in keys],
                      F.lit(True).alias("_t"))
    s = source.select(*keys, *[F.col(c).alias("_s_" + c) for c in s_cols],
                      F.lit(True).alias("_s"))
    j = t.join(s, keys, "full_outer")

    def pick(c: str):
        if c in keys:
            return F.col(c)
        if c in update_cols:
            return F.when(F.col("_s").isNotNull(), F.col("_s_" + c)).otherwise(F.col("_t_" + c))
        if c in s_cols:
            return F.when(F.col("_t").isNotNull(), F.col("_t_" + c)).otherwise(F.col("_s_" + c))
        return F.col("_t_" + c)

    merged = j.select(*[pick(c).alias(c) for c in cols], F.col("_t"))
    if key_col is None:
        return merged.drop("_t")
    if materialize:
        merged = stored(merged, "merged")
    old = merged.filter(F.col("_t").isNotNull()).drop("_t")
    new = merged.filter(F.col("_t").isNull()).drop("_t", key_col)
    start = key_start if key_start is not None else max_key(target, key_col)
    new = assign_keys(new, list(key_order or keys), key_col, start, ordered=ordered_keys,
                      buckets=buckets)
    return old.unionByName(new.select(*cols))


def insert_ignore(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  order_by: str | None = None, key_col: str | None = None,
                  key_order: Sequence[str] | None = None, ordered_keys: bool = True,
                  buckets: int | None = None) -> DataFrame:
    """Append source rows whose key the target lacks; the first row per key wins."""
    keys = list(keys)
    if order_by:
        source = latest_per_key(source, keys, order_by, first=True)
    else:
        source = source.dropDuplicates(keys)
    new = source.join(target.select(*keys), keys, "left_anti")
    if key_col is not None:
        new = assign_keys(new.drop(key_col) if key_col in new.columns else new,
                          list(key_order or keys), key_col, max_key(target, key_col),
                          ordered=ordered_keys, buckets=buckets)
    return target.unionByName(new.select(*target.columns))
