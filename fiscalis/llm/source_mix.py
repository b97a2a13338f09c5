"""Mix document sources to target weights.

Every source gets a word budget. Budgets larger than the source repeat it in
complete epochs; the rest is filled by weighted random order (Efraimidis and
Spirakis): each document draws an exponential key divided by its quality
weight, documents are taken in key order, and the one that crosses the budget
is cut there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# The empty spot between a word and the white space that follows it.
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def letter_share(text: Column) -> Column:
    """Quality weight of a text: 0.1 plus the share of its characters that are letters."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.lit(0.1) + F.coalesce(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0),
                   total_share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in
    code-point order, null last, take the ``weights`` in turn and share
    ``total_share`` times all words. No budget exceeds ``max_epochs`` times its
    source; what is cut off goes to the others by weight. Sources with the
    smallest limit per unit of weight are capped first. Going in that order, what
    is left per unit of weight rises while sources are capped and falls
    afterwards, so its highest value is the level that all others share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    w = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    w = w.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * F.lit(float(total_share))
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    w = w.withColumn("level", level)
    common = F.max("level").over(everything)
    return w.select("source", "source_size",
                    F.least("limit", common * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 17,
                weights: Sequence[float] = (3.0, 1.0, 2.0), total_share: float = 1.5,
                max_epochs: float = 2.0, carry: bool = False) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns ``doc_id``, ``text_key`` (a hash of the text), ``source``, ``size``,
    ``source_size``, ``target``, ``epochs`` (complete copies), ``part`` (words of
    one further, cut copy) and ``taken`` (all words taken); with ``carry``, also
    ``row``, the document's own columns as a struct.

    A null or wordless text has size 0 and nothing is taken from it. A null
    source is a source of its own. Repeated rows each count. Keys depend only on
    id, text and seed, so another run gives the same mix. An empty table gives
    an empty result.

    A source may hold most rows: running totals are taken within slices of the
    key range (about the square root of the source's rows in number) and the
    slices' totals are added up separately, so no task sees a whole source.
    """
    weight = letter_share(F.col("text")) if quality is None else quality
    key = F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed))
    uniform = (F.shiftrightunsigned(key, 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    rows = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / weight).alias("draw"), *([F.struct("*").alias("row")] if carry else []))
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(sums.select("source", "source_size"), weights, total_share, max_epochs)
    plan = targets.alias("t").join(sums.select(F.col("source").alias("s"), "source_rows"),
                                   F.col("source").eqNullSafe(F.col("s"))).drop("s")
    plan = plan.withColumnRenamed("source", "plan_source")
    # exp(-draw) falls from 1 to 0 as the draw grows: equal slices of it are slices of the order.
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source") \
        .withColumn("slice", F.floor((1 - F.exp(-F.col("draw"))) * F.ceil(F.sqrt("source_rows"))))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("slice_source"), F.col("slice").alias("slice_no"),
                           F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    rows = rows.join(slices, F.col("source").eqNullSafe(F.col("slice_source")) & (F.col("slice") == F.col("slice_no")))
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "text_key") \
        .rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    return (rows.withColumn("start", start).withColumn("epochs", epochs)
            .withColumn("part", F.greatest(F.lit(0), F.least("size", rest - F.col("start"))).cast("long"))
            .select("doc_id", "text_key", "source", "size", "source_size", "target", "epochs", "part",
                    (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"), *(["row"] if carry else [])))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, WORD_END), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each as often as it is taken, the cut copy shortened.

    Returns the columns of ``docs``; ``n_chars``, if there, follows a cut text.
    Documents of which nothing is taken are left out.
    """
    mix = mix_sources(docs, carry=True, **options)
    copies = F.concat(F.array_repeat("size", F.col("epochs").cast("int")),
                      F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<bigint>")))
    rows = mix.where("taken > 0").select("row", "size", F.explode(copies).alias("words"))
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("row.text"), F.col("words"))).otherwise(F.col("row.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("words") < F.col("size"), F.char_length(text)) \
            .otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return rows.select([changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
