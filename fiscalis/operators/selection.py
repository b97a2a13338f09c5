"""Scopes of the analyses: department, latest year, members, budget types, flags.

Each analysis reads one of four row sets: the whole department over all
years, the selection (one year and chosen members), its main budgets, or its
annex budgets. These operators build them lazily so that Catalyst pushes the
filters down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import is_annex, is_main, is_measure, normalize_flag
from fiscalis.functions.joins import split_by_keys, without_keys


# Mark on the key column of a table without repeated deliveries. It is stored with
# the table (``write_deduplicated_ledger`` sets it), so jobs skip the
# deduplication shuffle for that table only.
UNIQUE = "unique_rows"

# Rows with at least so many columns are wide: copies are looked up by key first.
WIDE_COLUMNS = 16


def mark_unique(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Mark ``df``, which holds one row per ``key``, for storing."""
    return df.withMetadata(key, {UNIQUE: True})


def is_marked_unique(df: DataFrame, key: str = "row_id") -> bool:
    return key in df.columns and bool(df.schema[key].metadata.get(UNIQUE))


def deduplicate(df: DataFrame, key: str = "row_id",
                columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: repeated deliveries of a line are identical copies.

    With ``columns``, only the key and those columns are kept and copies are
    dropped by a hash distinct over them: no sort, map-side combining, and
    filters on those columns run before the shuffle. Without, whole rows
    are kept (one per key). Of wide rows, only those whose key may occur
    again are shuffled and compared; the keys alone tell which. For a table
    stored with the mark of unique rows only the projection remains.
    """
    wanted = None if columns is None else [key, *[c for c in columns if c != key]]
    if is_marked_unique(df, key):
        return df if wanted is None else df.select(*wanted)
    rows = df if wanted is None else df.select(*wanted)
    if len(rows.columns) < WIDE_COLUMNS or rows.isStreaming:
        return rows.dropDuplicates([key]) if wanted is None else rows.distinct()
    repeated = rows.groupBy(key).count().where("count > 1")
    several, single = split_by_keys(rows, repeated, [key])
    if wanted is None:
        return single.unionByName(several.dropDuplicates([key]))
    # Grouping turns -0.0 into 0.0; adding zero does the same for the other rows.
    zeros = {c: F.col(c) + F.lit(0).cast(t) for c, t in single.dtypes if t in ("double", "float")}
    return single.withColumns(zeros).unionByName(several.distinct())


def filter_department(df: DataFrame, code: str | None = config.DEFAULT_DEPARTMENT) -> DataFrame:
    """Keep one department by exact text match; ``None`` keeps every department."""
    if code is None:
        return df
    return df.where(F.col("department_code") == F.lit(code))


def latest_year(df: DataFrame) -> Column:
    """The greatest non-null fiscal year of ``df``, as a scalar subquery column."""
    return df.select(F.max("fiscal_year")).scalar()


def filter_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Keep one fiscal year; by default the latest one present in ``df``."""
    target = F.lit(year) if year is not None else latest_year(df)
    return df.where(F.col("fiscal_year") == target)


def filter_members(df: DataFrame, groups: Sequence[str] | DataFrame = (),
                   entities: Sequence[str] | DataFrame = ()) -> DataFrame:
    """Keep rows whose group and entity are in the given lists.

    An empty list means no filter on that column; a non-empty one drops rows
    whose value is null. A list may also be a one-column DataFrame, which is
    applied as a semi join so that long selections never pass through the
    driver.
    """
    for column, chosen in (("group_name", groups), ("entity_code", entities)):
        if isinstance(chosen, DataFrame):
            key = chosen.select(F.col(chosen.columns[0]).alias("__member")).distinct()
            df = df.join(key, F.col(column) == key["__member"], "left_semi")
        elif len(chosen) > 0:
            df = df.where(F.col(column).isin(list(chosen)))
    return df


def main_budgets(df: DataFrame) -> DataFrame:
    return df.where(is_main())


def annex_budgets(df: DataFrame) -> DataFrame:
    return df.where(is_annex())


def filter_measure(df: DataFrame, measure: str) -> DataFrame:
    return df.where(is_measure(measure))


def normalize_flags(df: DataFrame, columns: Sequence[str] = config.FLAG_COLUMNS) -> DataFrame:
    """Strip all white space from the flag columns and upper-case them; empty is null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalize_flag(c) for c in present})


def filter_traits(df: DataFrame, mountain: bool | None = None, rural: bool | None = None,
                  tourist: bool | None = None, priority_district: bool | None = None,
                  yes: str = config.YES, no: str = config.NO) -> DataFrame:
    """Keep rows by their yes/no flags; ``None`` ignores a flag.

    Flags are compared after normalisation, so ' oui ' is yes and an empty
    or null flag is neither yes nor no.
    """
    wanted = {"mountain": mountain, "rural": rural, "tourist": tourist,
              "priority_district": priority_district}
    for column, value in wanted.items():
        if value is None:
            continue
        token = yes if value else no
        df = df.where(normalize_flag(column) == F.lit(token))
    return df


def department_rows(ledger: DataFrame, department: str | None = config.DEFAULT_DEPARTMENT,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Every deduplicated row of a department, all years."""
    return deduplicate(filter_department(ledger, department), columns=columns)


def selection(ledger: DataFrame, department: str | None = config.DEFAULT_DEPARTMENT,
              year: int | None = None, groups: Sequence[str] | DataFrame = (),
              entities: Sequence[str] | DataFrame = (),
              columns: Sequence[str] | None = None) -> DataFrame:
    """The department's rows of one year (the latest by default) for chosen members.

    The year is taken over the department before the member filter, and
    filters run before the deduplication so the shuffle carries only the
    rows that survive them (copies are identical, so the order is safe).
    """
    dept = filter_department(ledger, department)
    chosen = filter_members(filter_year(dept, year), groups, entities)
    return deduplicate(chosen, columns=columns)


LEDGER_KEY = ("fiscal_year", "entity_code", "budget_id", "measure")


def union_ledgers(frames: Sequence[DataFrame], replace: bool = False,
                  key: Sequence[str] = LEDGER_KEY) -> DataFrame:
    """Append cleaned ledgers by column name; missing columns become null.

    With ``replace``, for each (year, entity, budget, measure) only the rows
    of the last frame that has that key are kept. Rows with a null key part
    have no counterpart that could replace them. Later frames are read once
    for their keys and once for their rows, so frames that are dear to
    compute should be written first.
    """
    if not frames:
        raise ValueError("union_ledgers needs at least one frame")
    kept = []
    for i, frame in enumerate(frames):
        later = [f.select(*key) for f in frames[i + 1:]] if replace else []
        kept.append(without_keys(frame, reduce(DataFrame.unionByName, later), key) if later else frame)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kept)
