"""Join helpers: null-safe scope keys, broadcasts behind a size check, and key lookups that leave most rows in place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table, in rows, that is ever shipped whole to every task.
MAX_BROADCAST_ROWS = 500_000


def join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              null_safe: Sequence[str] = ()) -> DataFrame:
    """Equi-join on ``keys``; those listed in ``null_safe`` also match null to null.

    Scope keys such as a department code may be null and still form a scope,
    while entity keys never match when null. The right-hand copies of the
    keys are dropped, so the result keeps the left side's key columns.
    """
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = None
    for k in keys:
        lk, rk = left[k], r[renamed[k]]
        term = lk.eqNullSafe(rk) if k in null_safe else lk == rk
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    return joined.drop(*renamed.values())


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; else leave it to a shuffle join.

    Meant for dimension tables read from storage (gazetteer, zones) whose
    size is not fixed by the schema. The count stops after ``max_rows + 1``
    rows, and beyond the bound the caller's join stays a sort-merge join
    that adaptive execution may still convert at run time. Frames derived
    from an aggregate are better left to adaptive execution, which measures
    them before choosing.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Words of 64 bits in a key filter: the most rows that its broadcast ever has.
FILTER_WORDS = 2 ** 20


def split_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that may have their key in ``keys``, and those that surely have not.

    Each key sets one of 64 million bits by its hash, and the bits are broadcast. So
    the size of the broadcast is bounded however many keys there are, and rows of one
    key always stay together. A few rows without a match are among the first part;
    an exact join or aggregate over that part gives the right result, and wide rows
    of the second part are never shuffled.
    """
    code = F.xxhash64(*[F.col(k).cast("string") for k in on])
    word = F.shiftright(code, 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int"))
    # Never null, so that both parts read the same broadcast.
    bits = keys.groupBy(word.alias("__word")).agg(F.coalesce(F.bit_or(bit), F.lit(0).cast("long")).alias("__bits"))
    marked = df.join(F.broadcast(bits), word == F.col("__word"), "left")
    found = F.coalesce(F.col("__bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)


def without_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``; a key with a null part matches nothing.

    For wide rows of which few have a match: only those are shuffled.
    """
    near, apart = split_by_keys(df, keys, on)
    return apart.unionByName(near.join(keys.select(*on), list(on), "left_anti").select(*df.columns))
