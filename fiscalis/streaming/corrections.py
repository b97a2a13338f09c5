"""Streams whose results stay right when rows or corrections arrive late.

* periods held back until all their days have closed, and emitted again when late rows change them;
* headline figures that follow corrections by signed differences;
* savings findings of every municipality, revised when an earlier year arrives;
* new alerts, looked up in those already stored instead of in ever-growing state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fiscalis import config
from fiscalis.functions.columns import is_main, is_measure, savings_severity, savings_state
from fiscalis.operators import digests
from fiscalis.operators.history import EXACT
from fiscalis.operators.revisions import KEY, winning_revisions
from fiscalis.operators.selection import deduplicate
from fiscalis.streaming.batches import BatchTables
from fiscalis.streaming.monitoring import ALERT_KEY, ingest_stream, run

# ---- periods -------------------------------------------------------------------------------------------------------

PERIODS = {"week": "interval 7 days", "month": "interval 1 month", "quarter": "interval 3 months"}
_FIGURES = ["rows_received", "danger_alerts", "positive_alerts", "savings_total", "revenue_total"]
_PERIOD = ("period string, period_start timestamp, rows_received long, danger_alerts long, positive_alerts long, "
           "savings_total double, revenue_total double")


def _period_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("period", "period_start").agg(*[F.sum(c).alias(c) for c in _FIGURES], F.max("newest").alias("newest"))


def period_tables(spark: SparkSession, path: str) -> BatchTables:
    """Running totals of every period, and each emission of a closed one with its batch."""
    return BatchTables(spark, path, {"totals": f"{_PERIOD}, newest timestamp", "emitted": f"{_PERIOD}, batch_id long"},
                       {"totals": _period_totals})


def roll_up_closed_periods(stream: DataFrame, path: str, checkpoint: str, delay: str = "7 days",
                           thresholds: config.Thresholds = config.Thresholds()) -> None:
    """Emit weeks, months and quarters once their days have closed, and again whenever late rows change them.

    A day closes when the newest publication lies ``delay`` behind its end. A
    watermark would drop the rows behind it, so the totals of all periods, a few
    rows per month, are kept beside the stream; no row is ever too late.
    """
    tables = period_tables(stream.sparkSession, path)
    wait = F.expr(f"interval {delay}")

    def emit(batch: DataFrame, batch_id: int) -> None:
        if tables.counted(batch_id):
            return
        daily = batch.withColumns(digests.digest_columns(thresholds)).groupBy(F.date_trunc("day", "published_at").alias("day")) \
            .agg(*digests.digest_aggregates(), F.max("published_at").alias("newest"))
        periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "day").alias("period_start")) for p in PERIODS])
        folder, added = tables.write("totals", _period_totals(daily.select("*", F.inline(periods))))
        before = _period_totals(tables.read("totals"))
        after = _period_totals(tables.read("totals").unionByName(added))
        end = F.coalesce(*[F.when(F.col("period") == p, F.col("period_start") + F.expr(length)) for p, length in PERIODS.items()])
        closed_before = F.coalesce(end <= before.agg(F.max("newest")).scalar() - wait, F.lit(False))
        closed = after.where(end <= after.agg(F.max("newest")).scalar() - wait)
        touched = added.select("period", "period_start", F.lit(True).alias("touched"))
        due = closed.join(touched, ["period", "period_start"], "left").where(F.col("touched") | ~closed_before)
        tables.publish(batch_id, {"totals": folder, "emitted": tables.write("emitted", due.withColumn("batch_id", F.lit(batch_id).cast("long")))[0]})

    run(ingest_stream(stream).writeStream.foreachBatch(emit), checkpoint)


def closed_periods(spark: SparkSession, path: str) -> DataFrame:
    """The last emission of every closed period."""
    emitted = period_tables(spark, path).read("emitted")
    last = emitted.groupBy("period", "period_start").agg(F.max_by(F.struct(*_FIGURES), "batch_id").alias("f"))
    return last.select("period", "period_start", "f.*")


# ---- headline figures ----------------------------------------------------------------------------------------------

_CELL = ["department_code", "fiscal_year", "entity_code", "population"]
_MEASURES = {"savings": config.SAVINGS, "revenue": config.REVENUE, "financing": config.FINANCING}
_SUMS = ["n", *[f"{m}_{part}" for m in _MEASURES for part in ("amount", "rows", "per_head", "values")]]
_VERSION = ["published_at", "revision_id", "department_code", "budget_type", "amount", "population", "per_capita"]


def _cells(rows: DataFrame) -> DataFrame:
    """Main-budget rows, each with its ``sign``, added up per entity and population value."""
    sign = F.col("sign")
    exact = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,9)")
    signed = lambda m, c: F.when(is_measure(m), F.when(sign > 0, F.col(c).cast(EXACT)).otherwise(-F.col(c).cast(EXACT)))
    sums = [F.sum("sign").alias("n")]
    for name, m in _MEASURES.items():
        sums += [exact(signed(m, "amount")).alias(f"{name}_amount"), F.sum(F.when(is_measure(m), sign).otherwise(0)).alias(f"{name}_rows"),
                 exact(signed(m, "per_capita")).alias(f"{name}_per_head"),
                 F.sum(F.when(is_measure(m) & F.col("per_capita").isNotNull(), sign).otherwise(0)).alias(f"{name}_values")]
    return rows.where(is_main() & F.col("fiscal_year").isNotNull()).groupBy(*_CELL).agg(*sums)


def _cell_totals(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_CELL).agg(*[F.sum(c).alias(c) for c in _SUMS])


def kpi_tables(spark: SparkSession, path: str) -> BatchTables:
    """Signed sums per entity and population value, and every revision that once won its key."""
    kinds = {"amount": "decimal(38,9)", "rows": "long", "per_head": "decimal(38,9)", "values": "long", "n": "long"}
    cells = "department_code string, fiscal_year int, entity_code string, population double, " + \
        ", ".join(f"{c} {kinds[c.split('_', 1)[-1]]}" for c in _SUMS)
    winners = ("fiscal_year int, entity_code string, budget_id string, measure string, published_at timestamp, revision_id long, "
               "department_code string, budget_type string, amount double, population double, per_capita double")
    return BatchTables(spark, path, {"cells": cells, "winners": winners}, {"cells": _cell_totals, "winners": _last_winners})


def _last_winners(winners: DataFrame) -> DataFrame:
    best = winners.groupBy(*KEY).agg(F.max(F.struct(*_VERSION)).alias("v"))
    return best.select(*KEY, "v.*")


def follow_corrections(ledger: DataFrame, revisions: DataFrame, path: str, checkpoint: str) -> None:
    """Keep every department's figures right while ``revisions``, a stream, corrects the stored ``ledger``.

    The ledger is added up once. Each batch then takes back what its keys counted
    until now (the ledger's rows, or the revision that won before) and adds the new
    winners. A revision that is older than its key's winner, or comes again,
    changes nothing. Sums are exact decimals, so what is taken back leaves no trace.
    """
    tables = kpi_tables(ledger.sparkSession, path)
    rows = deduplicate(ledger, columns=("row_id", *KEY, "department_code", "budget_type", "amount", "population", "per_capita"))
    if not tables.counted(-1):
        tables.publish(-1, {"cells": tables.write("cells", _cells(rows.withColumn("sign", F.lit(1))))[0]})

    def correct(batch: DataFrame, batch_id: int) -> None:
        if tables.counted(batch_id):
            return
        known = _last_winners(tables.read("winners"))
        rank = lambda side: F.struct(F.col(f"{side}.published_at"), F.col(f"{side}.revision_id"))
        best, old = winning_revisions(batch).alias("new"), known.alias("old")
        newer = best.join(old, [F.col(f"new.{k}") == F.col(f"old.{k}") for k in KEY], "left") \
            .where(F.col("old.revision_id").isNull() | (rank("new") > rank("old"))).select("new.*")
        folder, changed = tables.write("winners", newer)
        replaced = known.join(changed.select(*KEY), KEY, "left_semi")
        first = changed.select(*KEY).join(known.select(*KEY), KEY, "left_anti")
        columns = [*KEY, "department_code", "budget_type", "amount", "population", "per_capita"]
        signed = changed.select(*columns, F.lit(1).alias("sign")) \
            .unionByName(replaced.select(*columns, F.lit(-1).alias("sign"))) \
            .unionByName(rows.join(first, KEY, "left_semi").select(*columns, F.lit(-1).alias("sign")))
        tables.publish(batch_id, {"winners": folder, "cells": tables.write("cells", _cells(signed))[0]})

    run(revisions.writeStream.foreachBatch(correct), checkpoint)


def corrected_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Headline figures and yearly means per department and year, from the sums as they stand now."""
    cells = _cell_totals(kpi_tables(spark, path).read("cells")).where("n > 0")
    scope = ["department_code", "fiscal_year"]
    entities = cells.groupBy(*scope, "entity_code").agg(*[F.sum(c).alias(c) for c in _SUMS], F.max("population").alias("population"))
    sums = entities.groupBy(*scope).agg(*[F.sum(c).alias(c) for c in _SUMS], F.count("entity_code").alias("entity_count"),
                                        F.coalesce(F.sum("population"), F.lit(0.0)).alias("population"))

    def mean(name: str) -> Column:
        value = F.when(F.col(f"{name}_values") > 0, F.col(f"{name}_per_head").cast("double") / F.col(f"{name}_values"))
        return F.when(F.col(f"{name}_rows") == 0, F.lit(0.0)).otherwise(value).alias(f"{name}_mean")

    return sums.select(*scope, *[(F.col(f"{m}_amount").cast("double") / 1e6).alias(f"{m}_total_m") for m in ("savings", "revenue")],
                       "entity_count", "population", *[mean(m) for m in _MEASURES])


# ---- savings findings ----------------------------------------------------------------------------------------------

_FINDING = ("entity_code string, fiscal_year int, previous_year int, value double, previous_value double, state string, "
            "previous_state string, change_pct double, crossing boolean, significant boolean")


def finding_tables(spark: SparkSession, path: str) -> BatchTables:
    """Each entity's yearly values as of every batch that changed them."""
    return BatchTables(spark, path, {"values": "entity_code string, fiscal_year int, value double, batch_id long"}, {"values": _last_values})


def _last_values(values: DataFrame) -> DataFrame:
    """The values of each entity from the last batch that told them."""
    last = values.groupBy("entity_code").agg(F.max("batch_id").alias("batch_id"))
    return values.join(last, ["entity_code", "batch_id"], "left_semi")


def _remember_years(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add an entity's new rows to its sums per year, kept in state, and tell its yearly means."""
    years, sums, counts = state.get if state.exists else ([], [], [])
    known = {y: [s, n] for y, s, n in zip(years, sums, counts)}
    for rows in batches:
        for year, s, n in rows.groupby("fiscal_year")["per_capita"].agg(["sum", "count"]).itertuples():
            total = known.setdefault(int(year), [0.0, 0])
            total[0] += float(s)
            total[1] += int(n)
    order = sorted(known)
    state.update((order, [known[y][0] for y in order], [known[y][1] for y in order]))
    yield pd.DataFrame({"entity_code": key[0], "fiscal_year": order, "value": [known[y][0] / known[y][1] for y in order]})


def watch_savings(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the yearly mean savings per head of every municipality while ledger rows stream in, in any order.

    State holds one sum and count per entity and year, however many rows there
    are. An entity is told anew, with all its years, whenever a row of it arrives.
    """
    tables = finding_tables(stream.sparkSession, path)
    rows = stream.where(is_main() & is_measure(config.SAVINGS) & F.col("fiscal_year").isNotNull()
                        & F.col("per_capita").isNotNull() & F.col("entity_code").isNotNull())
    values = ingest_stream(rows.select("row_id", "entity_code", "fiscal_year", "per_capita")).groupBy("entity_code").applyInPandasWithState(
        _remember_years, "entity_code string, fiscal_year int, value double", "years array<int>, sums array<double>, counts array<long>",
        "append", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        if not tables.counted(batch_id):
            tables.publish(batch_id, {"values": tables.write("values", batch.withColumn("batch_id", F.lit(batch_id).cast("long")))[0]})

    run(values.writeStream.foreachBatch(store), checkpoint)


def savings_changes(spark: SparkSession, path: str, thresholds: config.Thresholds = config.Thresholds(),
                    min_pct: float = 50.0) -> DataFrame:
    """Years in which savings crossed a threshold or changed significantly against the previous year with a value."""
    order = Window.partitionBy("entity_code").orderBy("fiscal_year")
    steps = _last_values(finding_tables(spark, path).read("values")).select(
        "entity_code", "fiscal_year", F.lag("fiscal_year").over(order).alias("previous_year"), "value", F.lag("value").over(order).alias("previous_value"))
    states = steps.where(F.col("previous_year").isNotNull()).withColumns({
        "state": savings_state("value", thresholds), "previous_state": savings_state("previous_value", thresholds),
        "change_pct": F.when(F.col("previous_value") != 0, (F.col("value") - F.col("previous_value")) / F.abs("previous_value") * 100)})
    return states.withColumns({
        "crossing": (F.col("state") != "normal") & (F.col("state") != F.col("previous_state")),
        "significant": F.coalesce(F.abs(F.round("change_pct", 6)) >= min_pct, F.lit(False))}).where("crossing or significant")


# ---- new alerts ----------------------------------------------------------------------------------------------------

def alert_tables(spark: SparkSession, path: str) -> BatchTables:
    return BatchTables(spark, path, {"alerts": "fiscal_year int, entity_code string, budget_id string, severity string"})


def raise_new_alerts(stream: DataFrame, sent: DataFrame, path: str, checkpoint: str,
                     thresholds: config.Thresholds = config.Thresholds()) -> None:
    """Store each new savings alert once, leaving out those in ``sent``.

    The alerts stored so far are the only memory: each batch looks its few alerts up
    in them. Nothing is kept in streaming state, and however late a row repeats
    an alert, it does not fire twice.
    """
    tables = alert_tables(stream.sparkSession, path)
    alerting = stream.where(is_measure(config.SAVINGS) & F.col("fiscal_year").isNotNull()) \
        .withColumn("severity", savings_severity("per_capita", thresholds)).where(F.col("severity").isNotNull()).select(*ALERT_KEY)

    def store(batch: DataFrame, batch_id: int) -> None:
        if not tables.counted(batch_id):
            new = batch.distinct().join(sent, ALERT_KEY, "left_anti").join(tables.read("alerts"), ALERT_KEY, "left_anti")
            tables.publish(batch_id, {"alerts": tables.write("alerts", new)[0]})

    run(alerting.writeStream.foreachBatch(store), checkpoint)
