"""The stored ledger and the streams that correct earlier results, on small rows made up for these tests."""

import datetime as dt
import random

import pytest

from fiscalis import config
from fiscalis.operators import history
from fiscalis.plans import national
from fiscalis.sources import stored_ledger
from fiscalis.sources.tables import read_table
from fiscalis.streaming import batches, corrections
from fiscalis.streaming import monitoring as mon

HEADER = "Exercice;Code Insee 2024 Département;Code Insee 2024 Commune;Siret Budget;Type de budget;Agrégat;Montant en € par habitant"
LINES = "file_name string, line_no int, line binary"


def extract(name, *rows):
    """Lines of a made-up extract; each row is (year, entity, savings per head)."""
    lines = [HEADER, *[f"{y};974;{e};B{e};Budget principal;{config.SAVINGS};{v}" for y, e, v in rows]]
    return [(name, i, line.encode()) for i, line in enumerate(lines, 1)]


def load(spark, path, *files):
    return stored_ledger.add_extracts(spark, path, spark.createDataFrame([line for f in files for line in f], LINES))


def values(ledger):
    return sorted((r.source, r.fiscal_year or 0, r.entity_code, r.per_capita) for r in ledger.collect())


def test_separate_loads_keep_every_row_and_repeats_change_nothing(spark, scratch):
    path = f"{scratch}/budget_ledger.parquet"
    a = extract("a.csv", (2021, "E1", 10), (2021, "E2", 20), ("", "E3", 1))
    b = extract("b.csv", (2022, "E1", 30), (2021, "E2", 25))
    first = load(spark, path, a)
    assert values(first) == [("a.csv", 0, "E3", 1.0), ("a.csv", 2021, "E1", 10.0), ("a.csv", 2021, "E2", 20.0)]
    second = load(spark, path, b)
    want = [("a.csv", 0, "E3", 1.0), ("a.csv", 2021, "E1", 10.0), ("b.csv", 2021, "E2", 25.0), ("b.csv", 2022, "E1", 30.0)]
    assert values(second) == want
    assert second.select("row_id").distinct().count() == 4
    before = second.inputFiles()
    again = load(spark, path, a, b)
    assert values(again) == want and sorted(again.inputFiles()) == sorted(before)
    # Rows read before the second load are still there.
    assert first.count() == 3


def test_only_touched_years_are_rewritten(spark, scratch):
    path = f"{scratch}/budget_ledger.parquet"
    files = load(spark, path, extract("a.csv", (2021, "E1", 10), (2022, "E1", 10))).inputFiles()
    kept = [f for f in files if "fiscal_year=2021" in f]
    after = load(spark, path, extract("b.csv", (2022, "E2", 5))).inputFiles()
    assert kept and set(kept) <= set(after)
    assert not {f for f in files if "fiscal_year=2022" in f} & set(after)


def test_changed_file_is_a_later_delivery_and_damaged_ones_are_listed(spark, scratch):
    path = f"{scratch}/budget_ledger.parquet"
    load(spark, path, extract("a.csv", (2021, "E1", 10), (2021, "E2", 20)))
    bad = [*extract("bad.csv", (2021, "E9", 1)), ("bad.csv", 3, b"one;field;too;few")]
    ledger = load(spark, path, extract("a.csv", (2021, "E1", 11)), bad)
    assert values(ledger) == [("a.csv", 2021, "E1", 11.0), ("a.csv", 2021, "E2", 20.0)]
    status = {(r.file_name, r.status, r.number) for r in stored_ledger.deliveries(spark, path).collect()}
    assert status == {("a.csv", "accepted", 1), ("a.csv", "accepted", 2), ("bad.csv", "rejected", None)}


def test_stored_ledger_serves_analyses_and_starts_empty(spark, scratch):
    assert not stored_ledger.is_stored_ledger(spark, f"{scratch}/budget_ledger.parquet")
    load(spark, f"{scratch}/budget_ledger.parquet", extract("a.csv"))
    assert read_table(spark, scratch, "budget_ledger").count() == 0
    load(spark, f"{scratch}/budget_ledger.parquet", extract("b.csv", (2021, "E1", 10)))
    assert [r.savings_mean for r in national.national_trends(spark, scratch).collect()] == [10.0]


# ---- streams in several batches ------------------------------------------------------------------------------------

ROW = ("row_id long, fiscal_year int, department_code string, entity_code string, budget_id string, budget_type string, "
       "measure string, amount double, population double, per_capita double, published_at timestamp")


def ledger_rows(seed, n=120):
    """Made-up ledger rows over three years, some repeated, in random order."""
    chance = random.Random(seed)
    rows = []
    for i in range(n):
        entity = chance.randrange(6)
        rows.append((i, chance.choice([2020, 2021, 2022, None]), chance.choice(["974", None]), f"E{entity}", f"B{entity}{chance.randrange(2)}",
                     chance.choice([config.MAIN_BUDGET, config.MAIN_BUDGET, config.ANNEX_BUDGET]),
                     chance.choice([config.SAVINGS, config.REVENUE]), chance.choice([None, 10.25, 99.5]), chance.choice([None, 5.0, 7.0]),
                     chance.choice([None, -150.0, 20.0, 400.5]), dt.datetime(2024, 1, 1) + dt.timedelta(hours=chance.randrange(24 * 200))))
    rows += rows[:10]
    chance.shuffle(rows)
    return rows


def feed(spark, folder, rows, schema, parts, run):
    """Write rows in parts, each followed by a run of the stream, which restarts every time."""
    step = -(-len(rows) // parts)
    for i in range(0, len(rows), step):
        spark.createDataFrame(rows[i:i + step], schema).coalesce(1).write.mode("append").parquet(folder)
        run()


def same(a, b):
    key = lambda r: tuple((x is not None, x) for x in r)
    norm = lambda df: sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in df.select(*a.columns).collect()), key=key)
    return norm(a) == norm(b)


@pytest.fixture
def folded(monkeypatch):
    monkeypatch.setattr(batches, "FOLD_AFTER", 2)


def test_periods_are_held_back_and_corrected(spark, scratch, folded):
    rows = ledger_rows(1)
    stream = lambda src: mon.ledger_stream(spark, src)
    feed(spark, f"{scratch}/src", rows, ROW, 4,
         lambda: corrections.roll_up_closed_periods(stream(f"{scratch}/src"), f"{scratch}/out", f"{scratch}/cp"))
    spark.createDataFrame(rows, ROW).write.parquet(f"{scratch}/all")
    corrections.roll_up_closed_periods(stream(f"{scratch}/all"), f"{scratch}/once", f"{scratch}/cp2")
    got = corrections.closed_periods(spark, f"{scratch}/out")
    assert same(got, corrections.closed_periods(spark, f"{scratch}/once"))
    newest = max(r[-1] for r in rows)
    ends = {"week": lambda s: s + dt.timedelta(7), "month": lambda s: (s + dt.timedelta(32)).replace(day=1),
            "quarter": lambda s: (s + dt.timedelta(95)).replace(day=1)}
    for r in got.collect():
        assert ends[r.period](r.period_start) <= newest - dt.timedelta(7)
    distinct = {r[0]: r for r in rows}.values()
    january = [r for r in distinct if r[-1].month == 1]
    assert got.where("period = 'month' and month(period_start) = 1").first().rows_received == len(january)
    emitted = corrections.period_tables(spark, f"{scratch}/out").read("emitted")
    assert emitted.count() > got.count()  # some periods were emitted again


def test_late_year_corrects_the_changes_after_it(spark, scratch, folded):
    row = lambda i, year, value: (i, year, "974", "E1", "B1", config.MAIN_BUDGET, config.SAVINGS, 1.0, 1.0, value, dt.datetime(2024, 1, 1))
    run = lambda: corrections.watch_savings(mon.ledger_stream(spark, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/cp")
    found = lambda: {(r.fiscal_year, r.previous_year, r.crossing, r.significant) for r in corrections.savings_changes(spark, f"{scratch}/out").collect()}
    add = lambda *rows: spark.createDataFrame(list(rows), ROW).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    add(row(1, 2019, 10.0), row(2, 2021, 400.0))
    run()
    assert found() == {(2021, 2019, True, True)}
    add(row(3, 2020, 390.0), row(2, 2021, 400.0))  # 2020 arrives late; 2021 is delivered again
    run()
    assert found() == {(2020, 2019, True, True)}
    run()
    assert found() == {(2020, 2019, True, True)}


def test_no_alert_fires_twice(spark, scratch, folded):
    rows = ledger_rows(7)
    sent = spark.createDataFrame([(2021, "E1", "B10", "danger")], "fiscal_year int, entity_code string, budget_id string, severity string")
    feed(spark, f"{scratch}/src", rows, ROW, 5, lambda: corrections.raise_new_alerts(
        mon.ledger_stream(spark, f"{scratch}/src"), sent, f"{scratch}/out", f"{scratch}/cp"))
    got = [tuple(r) for r in corrections.alert_tables(spark, f"{scratch}/out").read("alerts").collect()]
    want = {(r[1], r[3], r[4], "danger" if r[9] < 0 else "positive") for r in rows if r[1] and r[6] == config.SAVINGS and r[9] in (-150.0, 400.5)}
    assert sorted(got) == sorted(want - {(2021, "E1", "B10", "danger")})


def test_repeated_batch_counts_once(spark, scratch):
    tables = batches.BatchTables(spark, scratch, {"t": "x int"})
    one = spark.createDataFrame([(1,)], "x int")
    tables.write("t", one)  # left behind by a failed run
    tables.publish(0, {"t": tables.write("t", one)[0]})
    assert tables.counted(0) and not tables.counted(1) and tables.read("t").count() == 1
    with pytest.raises(Exception):
        tables.publish(0, {"t": tables.write("t", one)[0]})


def test_each_key_has_one_valid_version_at_any_instant(spark):
    rows = ledger_rows(11)
    ledger = spark.createDataFrame(rows, ROW)
    revisions = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(ledger_rows(11)[:40])], ROW.replace("row_id", "revision_id"))
    versions = history.ledger_history(ledger, revisions).collect()
    keys = {}
    for v in versions:
        keys.setdefault((v.fiscal_year, v.entity_code, v.budget_id, v.measure), []).append(v)
    assert keys
    for found in keys.values():
        found.sort(key=lambda v: v.valid_from)
        assert [v.valid_to for v in found] == [v.valid_from for v in found[1:]] + [None]
        ties = {(r[-1]) for r in rows}
        assert all(v.valid_from in ties for v in found)
