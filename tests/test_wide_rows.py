"""Wide rows are compared by key first: only those that may have a match are moved between tasks."""

from collections import Counter

from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.joins import without_keys
from fiscalis.operators import selection as sel
from fiscalis.streaming import monitoring as mon


def _ledger(spark, ids):
    """Made-up ledger rows, in the order of ``ids``, in one partition."""
    texts = {c: F.concat(F.lit(c), F.col("row_id").cast("string")) for c in config.LEDGER_COLUMNS if c != "row_id"}
    return spark.createDataFrame([(i,) for i in ids], "row_id long").coalesce(1).withColumns(texts)


def test_rows_without_copies_stay_in_place(spark):
    ids = [(i * 7919) % 1009 for i in range(1009)]
    for columns in (None, config.LEDGER_COLUMNS):
        got = [r.row_id for r in sel.deduplicate(_ledger(spark, ids + [5, 5, 17]), columns=columns).collect()]
        assert Counter(got) == Counter(ids)
        assert [i for i in got if i not in (5, 17)] == [i for i in ids if i not in (5, 17)]


def test_null_keys_and_differing_copies(spark):
    rows = _ledger(spark, [1, 2, None, None, 2])
    assert Counter(r.row_id for r in sel.deduplicate(rows, columns=config.LEDGER_COLUMNS).collect()) == Counter([1, 2, None])
    other = rows.where("row_id = 2").withColumn("measure", F.lit("other"))
    both = sel.deduplicate(rows.unionByName(other), columns=config.LEDGER_COLUMNS)
    assert both.where("row_id = 2").count() == 2


def test_replaced_rows_leave_and_the_others_stay_in_place(spark):
    ids = [(i * 7919) % 1009 for i in range(1009)]
    keys = spark.createDataFrame([(3, "measure3"), (4, "measure5"), (None, "measure6"), (9, None)], "row_id int, measure string")
    got = [r.row_id for r in without_keys(_ledger(spark, ids), keys, ["row_id", "measure"]).collect()]
    assert Counter(got) == Counter(i for i in ids if i != 3)
    moved = {3}
    assert [i for i in got if i not in moved] == [i for i in ids if i not in moved]


def test_later_ledgers_replace_all_earlier_ones(spark):
    schema = "fiscal_year int, entity_code string, budget_id string, measure string, amount double"
    one = spark.createDataFrame([(2023, "E", "B", "m", 1.0), (2023, "F", "B", "m", 2.0), (None, "E", "B", "m", 3.0)], schema)
    two = spark.createDataFrame([(2023, "E", "B", "m", 4.0), (2023, "E", "B", "m", 5.0), (None, "E", "B", "m", 6.0)], schema)
    three = spark.createDataFrame([(2023, "F", "B", "m", 7.0)], schema)
    kept = sel.union_ledgers([one, two, three], replace=True)
    assert Counter(r.amount for r in kept.collect()) == Counter([3.0, 4.0, 5.0, 6.0, 7.0])


def test_zero_has_one_sign_with_and_without_copies(spark):
    rows = _ledger(spark, [1, 2, 2]).withColumn("amount", F.col("row_id") * F.lit(-0.0))
    assert {str(r.amount) for r in sel.deduplicate(rows, columns=config.LEDGER_COLUMNS).collect()} == {"0.0"}


def test_streamed_rows_stay_in_place_and_are_written_once(spark, scratch):
    ids = [(i * 7919) % 1009 for i in range(1009)]
    source, out = f"{scratch}/source", f"{scratch}/out"
    _ledger(spark, ids).withColumn("fiscal_year", F.lit(2023)).write.parquet(source)
    mon.write_ledger_stream(mon.ledger_stream(spark, source), out, f"{scratch}/first")
    assert [r.row_id for r in spark.read.parquet(out).collect()] == ids
    # Without the first checkpoint every row comes again, and one new one.
    _ledger(spark, [2000, 2000]).withColumn("fiscal_year", F.lit(2023)).write.mode("append").parquet(source)
    mon.write_ledger_stream(mon.ledger_stream(spark, source), out, f"{scratch}/second")
    assert Counter(r.row_id for r in spark.read.parquet(out).collect()) == Counter([*ids, 2000])
