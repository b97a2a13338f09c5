"""What was known when: versions of every ledger figure, reports as of past dates, and the life of alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalis import config
from fiscalis.functions.columns import is_main, is_measure, savings_severity
from fiscalis.operators.revisions import KEY

# Sums that go up and down again are kept as decimals, so that nothing is left of a value taken back.
EXACT = "decimal(28,9)"


def ledger_history(ledger: DataFrame, revisions: DataFrame,
                   columns: Sequence[str] = ("amount", "per_capita")) -> DataFrame:
    """Every published version of each ledger figure, with the time during which it was valid.

    A version is a ledger row or a revision with a complete key (year, entity,
    budget, measure). It is valid from its publication until that of the next
    one; the last one has no end. Of versions published at the same instant a
    revision wins over a ledger row, then the greater id. Repeated deliveries
    count once. All of this is one window per key: a version counts exactly when
    the next one in order was published later.
    """
    def versions(rows: DataFrame, source: str, id_column: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(id_column).cast("long").alias("origin_id"), *KEY, *columns,
                           F.col("published_at").alias("valid_from"))

    both = versions(ledger, "ledger", "row_id").unionByName(versions(revisions, "revision", "revision_id"))
    complete = both.where(F.least(*[F.col(k).isNotNull() for k in (*KEY, "valid_from")]))
    following = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from", "source", "origin_id"))
    return complete.withColumn("valid_to", following) \
        .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))


def _month_from(time: str) -> Column:
    """The first midnight starting a month at or after a time."""
    month = F.date_trunc("month", F.col(time))
    return F.when(month == F.col(time), month).otherwise(month + F.expr("interval 1 month"))


def reports_as_of(versions: DataFrame, last: Column, thresholds: config.Thresholds = config.Thresholds(),
                  benchmarks: config.Benchmarks = config.Benchmarks()) -> DataFrame:
    """Every department's monthly report as it read on its date, from what was known then.

    ``versions`` comes from :func:`ledger_history` with ``department_code``,
    ``budget_type``, ``amount`` and ``per_capita``; ``last`` is the time of the
    latest publication. Reports are dated at midnights that start a month. Each
    covers the greatest year known in the department on that date.

    No version is repeated for every date on which it is valid. It is added at
    the first report after its publication and taken back at the first report
    after its replacement, and running sums of these differences give every
    report, at a cost that does not depend on the number of dates.
    """
    savings, main = is_measure(config.SAVINGS), is_main()
    spans = versions.select("*", _month_from("valid_from").alias("_on"), _month_from("valid_to").alias("_off")) \
        .where(F.col("_off").isNull() | (F.col("_off") > F.col("_on")))
    steps = spans.select("*", F.inline(F.array(
        F.struct(F.col("_on").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_off").alias("at"), F.lit(-1).alias("sign"))))) \
        .where(F.col("at").isNotNull())

    def change(condition: Column, value: str | None = None) -> Column:
        if value is None:
            return F.sum(F.when(condition, F.col("sign")).otherwise(0))
        exact = F.col(value).cast(EXACT)
        return F.coalesce(F.sum(F.when(condition, F.when(F.col("sign") > 0, exact).otherwise(-exact))), F.lit(0).cast("decimal(38,9)"))

    scope = ["department_code", "fiscal_year"]
    entities = steps.groupBy(*scope, "entity_code", "at").agg(
        change(F.lit(True)).alias("known"), change(main).alias("main"),
        change(main & savings, "amount").alias("savings"), change(main & savings, "per_capita").alias("per_head"),
        change(main & savings & F.col("per_capita").isNotNull()).alias("per_head_n"),
        change(savings & savings_severity("per_capita", thresholds).isNotNull()).alias("alerts"))
    so_far = F.sum("main").over(Window.partitionBy(*scope, "entity_code").orderBy("at"))
    present = (so_far > 0).cast("int") - (so_far - F.col("main") > 0).cast("int")
    sums = ["known", "main", "savings", "per_head", "per_head_n", "alerts", "entities"]
    moves = entities.withColumn("entities", present).groupBy(*scope, "at").agg(*[F.sum(c).alias(c) for c in sums])

    order = Window.partitionBy(*scope).orderBy("at")
    until = F.coalesce(F.lead("at").over(order) - F.expr("interval 1 month"), F.col("_last"))
    states = moves.withColumn("_last", last).withColumn("_last", _month_from("_last")) \
        .select(*scope, *[F.sum(c).over(order).alias(c) for c in sums],
                F.sequence(F.col("at"), until, F.expr("interval 1 month")).alias("dates")) \
        .where("known > 0").withColumn("report_date", F.explode("dates")).drop("dates")
    latest = states.groupBy("report_date", "department_code") \
        .agg(F.max_by(F.struct("fiscal_year", *sums), "fiscal_year").alias("r")).select("report_date", "department_code", "r.*")
    per_head = F.when(F.col("per_head_n") > 0, (F.col("per_head") / F.col("per_head_n")).cast("double"))
    return latest.where("main > 0").select(
        "report_date", "department_code", "fiscal_year", F.col("entities").alias("entity_count"),
        (F.col("savings").cast("double") / 1e6).alias("savings_total_m"), per_head.alias("savings_per_head"),
        (per_head - benchmarks.savings).alias("gap"), F.col("alerts").alias("alert_count"))


def alert_episodes(versions: DataFrame, sent: DataFrame, thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Each savings alert from the publication that raised it to the one that ended it.

    An episode is a longest run of successive versions of one figure with the same
    severity; one that returns later is a new episode. ``times_sent`` counts the
    alerts sent while it held.
    """
    order = Window.partitionBy(*KEY).orderBy("valid_from")
    severity = savings_severity("per_capita", thresholds)
    marked = versions.where(is_measure(config.SAVINGS)).withColumn("severity", severity) \
        .withColumn("_new", (~F.col("severity").eqNullSafe(F.lag("severity").over(order))).cast("int")) \
        .withColumn("_run", F.sum("_new").over(order))
    key = ["fiscal_year", "entity_code", "budget_id", "severity"]
    peak = F.when(F.col("severity") == "danger", F.min("per_capita")).otherwise(F.max("per_capita"))
    episodes = marked.where(F.col("severity").isNotNull()).groupBy(*KEY, "severity", "_run") \
        .agg(F.min("valid_from").alias("raised_at"), F.max_by("valid_to", "valid_from").alias("ended_at"), peak.alias("peak_per_capita"))
    e, s = episodes.alias("e"), sent.select(*key, "sent_at").alias("s")
    while_held = (F.col("s.sent_at") >= F.col("e.raised_at")) & (F.col("e.ended_at").isNull() | (F.col("s.sent_at") < F.col("e.ended_at")))
    same = [F.col(f"e.{k}") == F.col(f"s.{k}") for k in key]
    out = [*key, "raised_at", "ended_at", "peak_per_capita"]
    return e.join(s, [*same, while_held], "left").groupBy(*[F.col(f"e.{c}").alias(c) for c in out]).agg(F.count("s.sent_at").alias("times_sent"))


def alert_corrections(ledger: DataFrame, revisions: DataFrame, sent: DataFrame,
                      thresholds: config.Thresholds = config.Thresholds()) -> DataFrame:
    """Savings alerts that the latest corrections raise or withdraw, and whether they had been sent.

    Only budgets with a corrected savings figure can change. For those the winning
    revision replaces all ledger rows, so its own severity is what holds after.
    ``revisions`` are the winning ones, one per key.
    """
    budget = ["fiscal_year", "entity_code", "budget_id"]
    severity = savings_severity("per_capita", thresholds)
    fixed = revisions.where(is_measure(config.SAVINGS)).select(*budget, severity.alias("severity"))
    alerting = ledger.where(is_measure(config.SAVINGS) & severity.isNotNull())
    before = alerting.join(fixed, budget, "left_semi").select(*budget, severity.alias("severity")).distinct()
    key = [*budget, "severity"]
    changed = before.withColumn("change", F.lit("withdrawn")).join(fixed, key, "left_anti") \
        .unionByName(fixed.where("severity is not null").join(before, key, "left_anti").withColumn("change", F.lit("raised")))
    told = sent.select(*key).distinct().withColumn("_sent", F.lit(True))
    return changed.join(told, key, "left").select(*key, "change", F.coalesce("_sent", F.lit(False)).alias("was_sent"))
