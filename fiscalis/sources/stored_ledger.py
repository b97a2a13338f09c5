"""A ledger on disk that grows by deliveries of extract files.

Each delivery gets a number once, which makes the identity of its rows stable:
``row_id`` is the delivery's number times 2^36 plus the row's position in it. A
file that was loaded before, with the same lines, is skipped.

Layout under the ledger's path::

    load=<id>/fiscal_year=2021/   the rows of 2021 as that load left them
    _deliveries/<id>/             the files that the load brought, with their numbers
    _entries/3                    after the third load: the folder of every year, and all deliveries

A load writes only the years that its files touch. It counts once its entry in
``_entries`` appears, which happens in one step; nothing is overwritten or removed.
So a failed load leaves the ledger as it was, and running jobs keep reading the
state they started from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fiscalis import config
from fiscalis.functions.joins import without_keys
from fiscalis.operators.rankings import positions
from fiscalis.operators.selection import LEDGER_KEY, deduplicate, mark_unique, normalize_flags
from fiscalis.sources import extracts, published
from fiscalis.sources.tables import materialize

BASE = "ledger"  # source of the rows that the ledger started with
DELIVERY_BITS = 36
_DELIVERIES = "file_name string, content long, lines long, status string, bad_lines long, number long"


def _state(spark: SparkSession, path: str) -> tuple[int, dict[str, str], list[str]]:
    """Number of the last load (0: none), the load that holds each year's folder, and all loads with deliveries."""
    last, entry = published.last_entry(spark, path)
    return last, entry.get("years", {}), entry.get("deliveries", [])


def is_stored_ledger(spark: SparkSession, path: str) -> bool:
    """Whether a ledger built by :func:`add_extracts` lies at ``path``."""
    return published.has_entries(spark, path)


def _schema(spark: SparkSession) -> StructType:
    types = {c: "double" for c in config.NUMERIC_COLUMNS} | {c: "int" for c in config.INTEGER_COLUMNS} | {"row_id": "long", "published_at": "timestamp"}
    ledger = StructType.fromDDL(", ".join(f"{c} {types.get(c, 'string')}" for c in config.LEDGER_COLUMNS))
    return StructType([StructField("source", StringType()), StructField("position", LongType()), *ledger.fields])


def _read_years(spark: SparkSession, path: str, years: dict[str, str]) -> DataFrame:
    schema = _schema(spark)
    if not years:
        return spark.createDataFrame([], schema)
    folders = [f"{path.rstrip('/')}/load={load}/{year}" for year, load in sorted(years.items())]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def read_stored_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger as its last load left it: the ledger's columns after ``source`` and ``position``.

    Rows carry the mark of unique rows, so analyses don't deduplicate them again.
    """
    return mark_unique(_read_years(spark, path, _state(spark, path)[1]))


def deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Every file delivered so far: its content's hash, line count, status, damaged lines and number.

    Rejected files have no number; sent again unchanged, they stay rejected.
    """
    loads = _state(spark, path)[2]
    if not loads:
        return spark.createDataFrame([], _DELIVERIES)
    return spark.read.schema(_DELIVERIES).parquet(*[f"{path.rstrip('/')}/_deliveries/{load}" for load in loads])


def _has_key():
    return F.least(*[F.col(k).isNotNull() for k in LEDGER_KEY])


def add_extracts(spark: SparkSession, path: str, lines: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Load the extract files in ``lines`` into the ledger at ``path`` and return the ledger.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. New files are numbered by
    name, after all earlier ones. For each (year, entity, budget, measure) only the
    rows of the latest delivery that has it stay; rows without a complete key
    always stay. Damaged files are rejected whole and listed by :func:`deliveries`.

    ``base`` gives the rows of a ledger that does not exist yet (repeated
    ``row_id`` count once); otherwise it is ignored. A file counts as loaded
    before when its name and all its lines are the same; the same name with
    other lines is a later delivery. When two loads run at once, the second
    one to finish fails and can be repeated.
    """
    last, years, loads = _state(spark, path)
    files = lines.groupBy("file_name").agg(F.bit_xor(F.xxhash64("line_no", "line")).alias("content"),
                                           F.count(F.lit(1)).alias("lines"))
    known = deliveries(spark, path)
    fresh = files.join(known, ["file_name", "content", "lines"], "left_anti")
    if last and fresh.isEmpty():
        return read_stored_ledger(spark, path)

    first = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    report = extracts.extract_file_report(lines).select("file_name", "status", "bad_lines")
    numbered = positions(fresh.join(report, "file_name"), ["status"], ["file_name"])
    number = F.when(F.col("status") == "accepted", F.col("position") + first).cast("long")
    files = materialize(numbered.select("file_name", "content", "lines", "status", "bad_lines", number.alias("number")), "delivered-files")

    accepted = files.where("number is not null").select("file_name", "number")
    rows = extracts.ingest_extracts(lines.join(accepted, "file_name", "left_semi")).join(accepted, "file_name")
    new = materialize(rows.select(
        F.col("file_name").alias("source"), F.col("line_no").cast("long").alias("position"),
        (F.shiftleft("number", DELIVERY_BITS) + F.col("line_no")).alias("row_id"),
        *extracts.INGEST_COLUMNS, F.current_timestamp().alias("published_at")), "delivered-rows")

    key, delivery = list(LEDGER_KEY), F.shiftright("row_id", DELIVERY_BITS)
    latest = new.where(_has_key()).groupBy(*key).agg(F.max(delivery).alias("_latest"))
    arrived = new.join(latest, key, "left").where(F.col("_latest").isNull() | (F.col("_latest") == delivery))
    if last:
        touched = {f"fiscal_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
                   for (year,) in new.select("fiscal_year").distinct().collect()}  # a few dozen years
        old = _read_years(spark, path, {year: load for year, load in years.items() if year in touched})
    elif base is not None:
        old = normalize_flags(deduplicate(base, columns=config.LEDGER_COLUMNS)) \
            .withColumns({"source": F.lit(BASE), "position": F.col("row_id")})
    else:
        old = _read_years(spark, path, {})
    columns = _schema(spark).names
    merged = without_keys(old.select(*columns), latest, key).unionByName(arrived.select(*columns))

    load = uuid.uuid4().hex
    out = f"{path.rstrip('/')}/load={load}"
    merged.write.partitionBy("fiscal_year").parquet(out)
    files.write.parquet(f"{path.rstrip('/')}/_deliveries/{load}")
    written = {name: load for name in published.names(spark, out) if name.startswith("fiscal_year=")}
    published.publish(spark, path, last + 1, {"years": years | written, "deliveries": [*loads, load]})
    return read_stored_ledger(spark, path)
