"""Group documents whose word shingles overlap (exact Jaccard join by grouped prefixes).

1. A document's set holds the hashes of its distinct shingles, in one order for
   all documents: rarest first, by a table of shingle counts over the corpus.
   Documents with equal sets count as one set from here on.
2. Two sets of similarity t share a shingle within the first (1 - t) n + 1 of
   each. Sets with the same size and the same such prefix form one group.
3. Groups that share a prefix shingle, and whose sizes and positions allow the
   similarity, are candidates. They are expanded to members, and each pair of
   members is verified on its texts.

Copies and near copies may make up a third of a corpus, so pairs are not listed
within them. The first pass compares every set with one leader of its group and
every group with one leader per prefix shingle: the holder in which it stands
earliest, which has the fewest shingles of its own and so is most like the rest. The second pass lists only pairs
that are not yet connected, until no link is left to find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalis.llm import words as W
from fiscalis.llm.components import connected_components
from fiscalis.sources.tables import materialize

COUNT_BITS = 18  # shingle counts are kept in 2^18 hash buckets; more make rare and common easier to tell apart


def _sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text."""
    data, offsets = W.text_bytes(column)
    for first, last in W.slices(offsets):
        at = offsets[first:last + 1]
        words, ends = W.word_hashes(data[at[0]:at[-1]], at - at[0])
        hashes, ends = W.sequence_hashes(words, ends, length)
        for i in range(last - first):
            yield np.unique(hashes[ends[i]:ends[i + 1]])


def shingle_counts(docs: DataFrame, length: int, bits: int = COUNT_BITS) -> np.ndarray:
    """How many documents hold a shingle of each hash bucket, over all documents.

    The table has 2^bits numbers whatever the corpus, and only orders shingles:
    any table gives right results.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for shingles in _sets(batch.column(0), length):
                np.add.at(total, shingles >> np.uint64(64 - bits), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(W.releasing(count), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << bits, np.int64)
    table[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return table


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _longs(values: list | np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


class _Order:
    """The common order of shingles and the prefixes that it gives."""

    def __init__(self, counts: np.ndarray, threshold: float):
        self.counts, self.threshold = counts, threshold
        self.shift = np.uint64(64 - (len(counts).bit_length() - 1))

    def prefix(self, shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        ordered = shingles[np.argsort(self.counts[shingles >> self.shift], kind="stable")]
        return ordered[:n - int(np.ceil(self.threshold * n - 1e-9)) + 1]


def _key(shingles: np.ndarray, n: int) -> np.uint64:
    """A hash of a set of shingles and of ``n``."""
    return W.mix(W.mix(shingles + np.uint64(n)).sum(dtype=np.uint64, keepdims=True) + np.uint64(n))[0]


def shingle_sets(docs: DataFrame, length: int, order: _Order) -> DataFrame:
    """``doc_id``, ``text_key`` and the set of each document: ``size``, ``key``, ``band``.

    ``key`` is a hash of the whole set, ``band`` one of size and prefix.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _key(s, 0), _key(order.prefix(s), len(s))) for s in _sets(batch.column(2), length)]
            sizes, keys, bands = zip(*sets) if sets else ((), (), ())
            yield _batch({"doc_id": batch.column(0), "text_key": batch.column(1), "size": pa.array(sizes, pa.int64()),
                          "key": _longs(keys), "band": _longs(bands)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        W.releasing(describe), f"doc_id {kind}, text_key long, size long, key long, band long")


def shared_prefixes(docs: DataFrame, length: int, order: _Order, per_task: int = 1_000_000) -> DataFrame:
    """The prefix shingles that more than one band holds: ``shingle``, ``place``, ``band``.

    Prefixes travel as packed numbers, 16 bytes a shingle: 48 bits of its hash
    with its place in the order, and the band. Two shingles that agree in 48
    bits only make a candidate more.
    """
    parts = int(order.counts.sum() * (1 - order.threshold) / per_task) + 1
    low = np.uint64(0xFFFF)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bands = [], []
            for s in _sets(batch.column(0), length):
                prefix = order.prefix(s)
                if len(s):
                    place = np.minimum(np.arange(len(prefix), dtype=np.uint64), low)
                    shingles.append((prefix & ~low) | place)
                    bands.append(np.full(len(prefix), _key(prefix, len(s)), np.uint64))
            if not shingles:
                continue
            shingles, bands = np.concatenate(shingles), np.concatenate(bands)
            part = (shingles >> np.uint64(16)) % np.uint64(parts)
            by_part = np.argsort(part, kind="stable")
            shingles, bands = shingles[by_part], bands[by_part]
            ends = np.searchsorted(part[by_part], np.arange(parts + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(ends))
            yield _batch({"part": pa.array(used.astype(np.int64)),
                          "shingles": pa.array([shingles[ends[i]:ends[i + 1]].tobytes() for i in used], pa.binary()),
                          "bands": pa.array([bands[ends[i]:ends[i + 1]].tobytes() for i in used], pa.binary())})

    def repeated(group: pa.Table) -> pa.Table:
        shingles = np.frombuffer(b"".join(group["shingles"].to_pylist()), np.uint64)
        bands = np.frombuffer(b"".join(group["bands"].to_pylist()), np.uint64)
        by_value = np.lexsort((bands, shingles & ~low))
        shingles, bands = shingles[by_value], bands[by_value]
        value = shingles & ~low
        new_value = np.concatenate(([True], value[1:] != value[:-1]))
        new_pair = new_value | np.concatenate(([True], bands[1:] != bands[:-1]))
        first = np.flatnonzero(new_value)
        holders = np.repeat(np.add.reduceat(new_pair.astype(np.int64), first), np.diff(np.append(first, len(value))))
        keep = new_pair & (holders > 1)
        return pa.table({"shingle": _longs(value[keep]), "place": pa.array((shingles[keep] & low).astype(np.int64)),
                         "band": _longs(bands[keep])})

    packed = docs.select("text").mapInArrow(W.releasing(pack), "part long, shingles binary, bands binary")
    return packed.groupBy("part").applyInArrow(W.releasing_each(repeated), "shingle long, place long, band long")


def verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, length: int, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: set keys) whose texts reach the similarity."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(_sets(batch.column(2), length), _sets(batch.column(3), length)):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(both >= threshold * (len(one) + len(other) - both) - 1e-9)
            yield _batch({"a": batch.column(0), "b": batch.column(1)}).filter(pa.array(linked, pa.bool_()))

    texts = nodes.join(docs.select(F.col("doc_id").alias("d"), F.xxhash64("text").alias("t"), "text"),
                       F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t"))).select("key", "text")
    one = pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = one.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return materialize(both.select("a", "b", "text_a", "text_b").mapInArrow(W.releasing(similar), "a long, b long"), "similar")


def _may_link(threshold: float) -> Column:
    """Whether sets x and y can be similar if this is the first shingle of their order that both hold.

    Similar sets pass at their first common shingle: all that they share comes from there on.
    """
    shared = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    return shared >= threshold / (1 + threshold) * (F.col("x.size") + F.col("y.size")) - 1e-6


def near_duplicates(docs: DataFrame, length: int = 5, threshold: float = 0.75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``text_key`` (a hash of the text) and ``is_first`` follow: the latter marks
    the document of each group that has the smallest id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without white space, A-Z lower-cased. Documents link when their sets of
    ``length``-word shingles reach the Jaccard similarity ``threshold``;
    ``component_id`` is the smallest id that links reach. A text with fewer words
    is one shingle. Null, empty and blank texts have no shingles and link with
    nothing. Rows without an id take part; a component of such rows only has
    none. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    order = _Order(shingle_counts(docs, length), threshold)
    sets = materialize(shingle_sets(docs, length, order), "sets")
    nodes = sets.where("size > 0").groupBy("key").agg(F.min(F.struct("doc_id", "text_key", "size", "band")).alias("r")) \
        .select("key", "r.*")
    nodes = materialize(nodes, "distinct-sets")
    bands = nodes.groupBy("band").agg(F.min("key").alias("leader"), F.min("size").alias("size"))
    shared = materialize(shared_prefixes(docs, length, order).join(bands, "band"), "prefixes")

    # First pass: members with the leader of their band, bands with one band per shared shingle.
    inside = nodes.select("band", "key").join(bands, "band").where("key <> leader").select(F.col("key").alias("a"), F.col("leader").alias("b"))
    firsts = shared.groupBy("shingle").agg(F.min(F.struct("place", "band", "leader", "size")).alias("f")).select("shingle", "f.*")
    across = shared.alias("x").join(firsts.alias("y"), "shingle").where("x.band <> y.band").where(_may_link(threshold)) \
        .select(F.col("x.leader").alias("a"), F.col("y.leader").alias("b"))
    tried = materialize(inside.union(across).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    links = verify(tried, nodes, docs, length, threshold)
    found = connected_components(links)

    # Second pass: every pair left whose members are not connected yet.
    placed = nodes.join(found, F.col("key") == F.col("node"), "left") \
        .select("key", "band", F.coalesce("component", "key").alias("component"))
    placed = materialize(placed, "placed")
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    held = shared.join(mixed, "band")
    open_shingles = held.groupBy("shingle").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l <> h").select("shingle")
    held = held.join(open_shingles, "shingle")
    apart = "x.band < y.band AND NOT (x.low = x.high AND y.low = y.high AND x.low = y.low)"
    band_pairs = held.alias("x").join(held.alias("y"), "shingle").where(apart).where(_may_link(threshold)) \
        .select(F.col("x.band").alias("one"), F.col("y.band").alias("other")).distinct() \
        .union(mixed.where("low <> high").select("band", "band"))
    member = placed.select("band", "key", "component")
    rest = band_pairs.join(member.toDF("one", "a", "component_a"), "one").join(member.toDF("other", "b", "component_b"), "other") \
        .where("component_a <> component_b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct() \
        .join(tried, ["a", "b"], "left_anti")
    more = verify(materialize(rest, "pairs"), nodes, docs, length, threshold)
    if not more.isEmpty():
        found = connected_components(links.union(more))

    labelled = sets.join(found, F.col("key") == F.col("node"), "left") \
        .withColumn("class", F.when(F.col("size") > 0, F.coalesce("component", "key")))
    smallest = labelled.where("size > 0").groupBy("class").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "text_key")).alias("first"))
    own = F.struct("doc_id", "text_key")
    return labelled.select("doc_id", "text_key", "size", "class").join(smallest, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_key", ((F.col("size") == 0) | own.eqNullSafe(F.col("first"))).alias("is_first"))


def without_near_duplicates(docs: DataFrame, length: int = 5, threshold: float = 0.75) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, with the columns of ``docs``.

    The one with the smallest id stays. Rows with the same id and text are one document.
    """
    first = near_duplicates(docs, length, threshold).where("is_first").select("doc_id", "text_key").distinct() \
        .toDF("first_id", "first_key")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"))
    kept = rows.join(first, F.col("row_id").eqNullSafe(F.col("first_id")) & (F.col("row_key") == F.col("first_key")))
    return kept.dropDuplicates(["row_id", "row_key"]).select("row.*")
