"""Streams over a ledger delivered as one file per year: batch agreement and restarts."""

import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fiscalis import config
from fiscalis.operators import digests, selection as sel
from fiscalis.plans import upkeep
from fiscalis.streaming import monitoring as mon

import golden


def _write_by_year(table, folder):
    os.makedirs(folder, exist_ok=True)
    years = sorted({y for y in table.column("fiscal_year").to_pylist() if y is not None})
    parts = [(str(y), pc.equal(table.column("fiscal_year"), y)) for y in years]
    parts.append(("none", pc.is_null(table.column("fiscal_year"))))
    stamp = time.time() - 1000
    for i, (name, mask) in enumerate(parts):
        path = os.path.join(folder, f"ledger_{name}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (stamp + i, stamp + i))
    return len(parts)


@pytest.fixture(scope="module")
def source(spark, sf0001):
    from conftest import local_work_path
    folder = local_work_path(spark, "stream-source")
    table = pq.read_table(os.path.join(sf0001, "budget_ledger.parquet"))
    _write_by_year(table, folder)
    return folder, table


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ingest_stream_equals_batch_and_restart_adds_nothing(spark, source, sf0001, scratch):
    folder, table = source
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    mon.write_ledger_stream(mon.ledger_stream(spark, folder, max_files_per_trigger=1), out, cp)
    got = spark.read.parquet(out)
    want = upkeep.deduplicate_ledger(spark, sf0001)
    assert got.count() == want.count()
    assert got.select("row_id").distinct().count() == got.count()
    # The same rows delivered again in a new file after a restart add nothing.
    pq.write_table(table.slice(0, 500), os.path.join(folder, "ledger_again.parquet"))
    mon.write_ledger_stream(mon.ledger_stream(spark, folder, max_files_per_trigger=1), out, cp)
    assert spark.read.parquet(out).count() == want.count()
    os.remove(os.path.join(folder, "ledger_again.parquet"))


def test_alert_stream_equals_batch(spark, source, sf0001, scratch):
    folder, _ = source
    sent = spark.read.parquet(os.path.join(sf0001, "sent_alerts.parquet"))
    keys = mon.alert_keys_stream(mon.ledger_stream(spark, folder, max_files_per_trigger=1), sent)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    mon.write_alert_stream(keys, out, cp)
    ledger = spark.read.parquet(os.path.join(sf0001, "budget_ledger.parquet"))
    want = upkeep.current_alert_keys(ledger).join(sent.select(*mon.ALERT_KEY), mon.ALERT_KEY,
                                                 "left_anti")
    got = spark.read.parquet(out)
    assert _rows(got, mon.ALERT_KEY) == _rows(want, mon.ALERT_KEY)
    # A restart with nothing new emits nothing.
    mon.write_alert_stream(
        mon.alert_keys_stream(mon.ledger_stream(spark, folder, max_files_per_trigger=1), sent),
        out, cp)
    assert spark.read.parquet(out).count() == got.count()


def test_digest_stream_counts_late_rows_like_batch(spark, source, sf0001, scratch):
    folder, _ = source
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    mon.digest_partials_stream(mon.ledger_stream(spark, folder, max_files_per_trigger=1), out, cp)
    got = mon.read_digest(spark, out)
    ledger = sel.deduplicate(spark.read.parquet(os.path.join(sf0001, "budget_ledger.parquet")))
    want = digests.period_digest(ledger, "day")
    cols = ["period_start", "rows_received", "danger_alerts", "positive_alerts"]
    assert _rows(got, cols) == _rows(want, cols)
    monthly = mon.read_digest(spark, out, "month")
    assert _rows(monthly, cols) == _rows(digests.period_digest(ledger, "month"), cols)


def test_closed_day_digest_emits_only_passed_days(spark, source, scratch):
    folder, _ = source
    stream = mon.ledger_stream(spark, folder, max_files_per_trigger=1)
    q = (mon.closed_day_digest_stream(stream, "7 days").writeStream.format("parquet")
         .outputMode("append").option("checkpointLocation", f"{scratch}/cp")
         .trigger(availableNow=True).start(f"{scratch}/out"))
    q.awaitTermination()
    days = spark.read.parquet(f"{scratch}/out")
    assert days.count() > 0
    assert days.select("period_start").distinct().count() == days.count()


def test_threshold_rule_is_withdrawn_by_later_rows(spark, scratch):
    # Invented budget: savings 0 and revenue 2500 per head break high_spending;
    # a later savings row raises the savings mean to 500, spending to 2000.
    schema = golden.SCHEMA
    base = dict(department_code="974", group_name="G", entity_code="E", entity_name="E",
                budget_id="B1", budget_label="E", budget_type=config.MAIN_BUDGET,
                amount=None, population=100.0)

    def row(row_id, measure, value, hour):
        d = dict(base, row_id=row_id, fiscal_year=2023, measure=measure, per_capita=value,
                 published_at=dt.datetime(2024, 1, 1, hour))
        return tuple(d[f.name] for f in schema.fields)

    src = f"{scratch}/src"
    first = spark.createDataFrame([row(1, config.SAVINGS, 0.0, 1),
                                   row(2, config.REVENUE, 2500.0, 1)], schema)
    first.coalesce(1).write.parquet(f"{src}/a")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    mon.write_budget_means(mon.ledger_stream(spark, f"{src}/a", schema=schema), out, cp)
    rules = {r.rule for r in mon.read_threshold_alerts(spark, out).collect()}
    assert rules == {"high_spending"}
    second = spark.createDataFrame([row(3, config.SAVINGS, 1000.0, 2),
                                    row(1, config.SAVINGS, 0.0, 1)], schema)
    second.coalesce(1).write.mode("append").parquet(f"{src}/a")
    mon.write_budget_means(mon.ledger_stream(spark, f"{src}/a", schema=schema), out, cp)
    assert mon.read_threshold_alerts(spark, out).count() == 0


def test_alert_state_can_expire_behind_a_watermark(spark, source, sf0001, scratch):
    folder, _ = source
    keys = mon.alert_keys_stream(mon.ledger_stream(spark, folder), delay="3650 days")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    mon.write_alert_stream(keys, out, cp)
    ledger = spark.read.parquet(os.path.join(sf0001, "budget_ledger.parquet"))
    want = upkeep.current_alert_keys(ledger)
    assert _rows(spark.read.parquet(out), mon.ALERT_KEY) == _rows(want, mon.ALERT_KEY)


def test_late_row_counts_in_partials_but_not_in_emitted_day(spark, scratch):
    # Invented ledger rows, one per day; a late row for an emitted day comes later.
    schema = golden.SCHEMA

    def row(row_id, day):
        return (row_id, 2023, "974", "G", "E", "E", "B", "E", config.MAIN_BUDGET,
                config.SAVINGS, 10.0, 1.0, 10.0, dt.datetime(2024, 1, day, 12))

    src = f"{scratch}/src"
    spark.createDataFrame([row(i, i) for i in range(1, 21)], schema).coalesce(1) \
        .write.parquet(f"{src}")
    closed_out, closed_cp = f"{scratch}/closed", f"{scratch}/closed_cp"
    part_out, part_cp = f"{scratch}/parts", f"{scratch}/parts_cp"

    def run_both():
        stream = mon.ledger_stream(spark, src, schema=schema)
        q = (mon.closed_day_digest_stream(stream, "1 day").writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation", closed_cp)
             .trigger(availableNow=True).start(closed_out))
        q.awaitTermination()
        mon.digest_partials_stream(mon.ledger_stream(spark, src, schema=schema), part_out,
                                   part_cp)

    run_both()
    day5 = dt.datetime(2024, 1, 5)
    emitted = {r.period_start: r.rows_received for r in spark.read.parquet(closed_out).collect()}
    assert emitted[day5] == 1
    spark.createDataFrame([row(100, 5)], schema).coalesce(1).write.mode("append").parquet(src)
    run_both()
    emitted = {r.period_start: r.rows_received for r in spark.read.parquet(closed_out).collect()}
    assert emitted[day5] == 1
    totals = {r.period_start: r.rows_received for r in mon.read_digest(spark, part_out).collect()}
    assert totals[day5] == 2


def test_streams_run_on_the_rocksdb_state_store(spark, sf0001):
    from fiscalis.plans import streams
    from fiscalis.session import DEFAULT_CONF
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, DEFAULT_CONF[key])
    try:
        got = streams.stream_ledger_ingest(spark, sf0001)
        assert got.count() == upkeep.deduplicate_ledger(spark, sf0001).count()
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
