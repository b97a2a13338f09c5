"""Remove passages that repeat anywhere in a corpus, by suffix arrays over shards.

A passage is a string of ``length`` bytes that starts at two or more places. To
find them without one array over the whole corpus:

1. Anchors: in every window of a text the short substring with the smallest hash
   is one. The choice depends on the window only, so equal passages have an
   anchor at the same place in them. Anchors that occur once are done with.
2. For each repeated anchor the segment of text is cut out whose windows chose it,
   so that every window lies in one segment. Segments are known by a hash; of equal ones
   the bytes of one are fetched, so a passage in a third of all documents is no heavier
   than others.
3. Segments with the same anchor meet in one shard, whose suffix array puts equal
   passages next to each other. Where one anchor's segments would overfill a
   shard, longer anchors take its place and are counted by hash instead.
4. The byte ranges found are joined to the documents and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalis.llm import words as W
from fiscalis.llm.suffix_array import repeats_previous, suffix_array
from fiscalis.sources.tables import materialize

ANCHOR = 50                # bytes of an anchor
MARGIN = 25                # bytes by which a long anchor is shorter than a passage
SHARD_BYTES = 1_500_000    # bytes of segments per suffix array
PIECE = 1 << 22            # longer texts are searched for anchors in pieces of this size


def _windows_minima(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the smallest hash in every window (the first of equals), each with its first and last window."""
    n = len(hashes)
    low = np.uint64(PIECE * 2 - 1)
    keyed = (hashes & ~low) | np.arange(n, dtype=np.uint64)
    padded = np.append(keyed, np.full(-n % width, ~np.uint64(0))).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    minima = np.minimum(backward[:n - width + 1], forward[width - 1:n])
    first = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
    return (minima[first] & low).astype(np.int64), first, np.append(first[1:], len(minima)) - 1


def find_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``text_key`` and ``anchor`` (hash) of every text of ``length`` bytes or more, with the segment of its windows.

    The segment goes from byte ``start`` to byte ``end``; ``segment`` is a hash of its bytes and its anchor.
    """
    width = length - ANCHOR + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = W.text_bytes(batch.column(1))
            keys = batch.column(0).to_numpy()
            for first, last in W.slices(offsets):
                base = offsets[first]
                sums = W.prefix_hashes(data[base:offsets[last]])
                inverse = W.powers(len(sums))[1]
                rows = []
                for i in range(first, last):
                    start, end = offsets[i] - base, offsets[i + 1] - base
                    for at in range(start, end - length + 1, PIECE):
                        to = min(at + PIECE + length - 1, end)
                        hashes = W.mix((sums[at + ANCHOR:to + 1] - sums[at:to + 1 - ANCHOR]) * inverse[at:to + 1 - ANCHOR])
                        places, first_window, last_window = _windows_minima(hashes, width)
                        begin, stop = first_window + at, last_window + (at + length)
                        segment = W.mix(W.span_hashes(sums, begin, stop) + hashes[places])
                        rows.append((np.full(len(places), keys[i]), begin - start, stop - start,
                                     hashes[places].view(np.int64), segment.view(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)],
                                                     ["text_key", "start", "end", "anchor", "segment"])

    return docs.select("text_key", "text").mapInArrow(W.releasing(find), "text_key long, start long, end long, anchor long, segment long")


def _search(length: int):
    def search(shard: pa.Table) -> pa.Table:
        """Passages of a shard's segments that start elsewhere too: ``segment`` and byte range in it."""
        data, offsets = W.text_bytes(shard["bytes"])
        n = len(offsets) - 1
        text = np.ones(len(data) + n + 1, np.uint16)  # 1 after every segment, 0 at the end
        of = np.repeat(np.arange(n), np.diff(offsets))
        text[np.arange(len(data)) + of] = data.astype(np.uint16) + 2
        text[-1] = 0
        starts = offsets[:-1] + np.arange(n)
        order = suffix_array(text, 258, length)
        same = repeats_previous(text, order, length)[order]
        repeated = same | np.append(same[1:], False)
        order, run = order[repeated], np.cumsum(~same[repeated]) - 1
        segment = np.searchsorted(starts, order, "right") - 1
        whole = order + length <= starts[segment] + np.diff(offsets)[segment]
        order, run, segment = order[whole], run[whole], segment[whole]
        # Strings of a run stand at different places, or their segment has copies.
        copies = shard["copies"].to_numpy()[segment]
        place = W.mix(shard["text_key"].to_numpy().view(np.uint64))[segment] + (shard["start"].to_numpy()[segment] + order - starts[segment]).astype(np.uint64)
        runs = int(run.max(initial=-1)) + 1
        low, high = np.full(runs, ~np.uint64(0)), np.zeros(runs, np.uint64)
        np.minimum.at(low, run, place)
        np.maximum.at(high, run, place)
        many = low != high
        np.logical_or.at(many, run, copies > 1)
        found = np.sort(order[many[run]])
        alone = shard["copies"].to_numpy() > 1  # a segment with copies repeats as a whole
        segment = np.searchsorted(starts, found, "right") - 1
        first = np.append(True, (found[1:] > found[:-1] + length) | (segment[1:] != segment[:-1]))[:len(found)]
        last = np.append(first[1:], True)[:len(found)]
        begin, end = found[first], found[last] + length
        inside = segment[first]
        keep = ~alone[inside]
        whole_ones = np.flatnonzero(alone & (np.diff(offsets) >= length))
        keys = shard["segment"].to_numpy()
        return pa.table({
            "segment": np.concatenate((keys[inside[keep]], keys[whole_ones])),
            "begin": np.concatenate(((begin - starts[inside])[keep], np.zeros(len(whole_ones), np.int64))),
            "end": np.concatenate(((end - starts[inside])[keep], np.diff(offsets)[whole_ones]))})
    return search


def _merged(ranges: Column) -> Column:
    """Ranges in order, those that touch or overlap joined."""
    state = "struct<done:array<struct<begin:bigint,end:bigint>>,begin:bigint,end:bigint>"
    closed = lambda s: F.when(s["end"].isNull(), s["done"]).otherwise(
        F.concat(s["done"], F.array(F.struct(s["begin"].alias("begin"), s["end"].alias("end")))))

    def add(s: Column, new: Column) -> Column:
        grown = F.struct(s["done"].alias("done"), s["begin"].alias("begin"), F.greatest(s["end"], new["end"]).alias("end"))
        opened = F.struct(closed(s).alias("done"), new["begin"].alias("begin"), new["end"].alias("end"))
        return F.when(new["begin"] <= s["end"], grown).otherwise(opened)

    nothing = F.struct(F.array().alias("done"), F.lit(None).alias("begin"), F.lit(None).alias("end")).cast(state)
    return F.aggregate(F.array_sort(ranges), nothing, add, closed)


def _places(key: int, start: int, at: np.ndarray) -> pa.Array:
    """Numbers that stand for places in the corpus."""
    return pa.array((W.mix(np.array([key], np.int64).view(np.uint64)) + (start + at).astype(np.uint64)).view(np.int64))


def _pieces(length: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Long anchors (``core``) of each segment, and a hash of the piece that passages around them can reach."""
        for batch in batches:
            for segment, copies, key, start, data in zip(*(c.to_pylist() for c in batch.columns)):
                sums = W.prefix_hashes(np.frombuffer(data, np.uint8))
                at = np.arange(len(data) - (length - MARGIN) + 1)
                cores = W.span_hashes(sums, at, at + length - MARGIN)
                at = _windows_minima(cores, MARGIN + 1)[0]
                begin, end = np.maximum(at - MARGIN, 0), np.minimum(at + length, len(data))
                piece = W.mix(W.span_hashes(sums, begin, end) + cores[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), segment)), pa.array(begin), pa.array(end), pa.array(cores[at].view(np.int64)),
                     pa.array(piece.view(np.int64)), _places(key, start, begin), pa.array(np.full(len(at), copies))],
                    ["segment", "begin", "end", "core", "piece", "place", "copies"])
    return pieces


def _windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A hash of every string of ``length`` bytes in the pieces, with a number for its place in the corpus."""
        for batch in batches:
            for segment, key, start, data, pieces in zip(*(c.to_pylist() for c in batch.columns)):
                sums = W.prefix_hashes(np.frombuffer(data, np.uint8))
                at = np.concatenate([np.arange(p["begin"], p["end"] - length + 1) for p in pieces])
                copies = np.concatenate([np.full(p["end"] - length + 1 - p["begin"], p["copies"]) for p in pieces])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), segment)), pa.array(at), pa.array(W.span_hashes(sums, at, at + length).view(np.int64)),
                     _places(key, start, at), pa.array(copies)], ["segment", "begin", "window", "place", "copies"])
    return windows


def _search_common(segments: DataFrame, length: int) -> DataFrame:
    """What :func:`_search` finds, for segments whose anchor is too common for one shard.

    Anchors almost as long as a passage take the place of the common one. A piece
    of text around them that occurs twice repeats as a whole. Only where pieces
    differ around the same long anchor, at the edge of a passage, are their
    strings counted one by one. All of it goes by hash, which spreads evenly.
    """
    pieces = materialize(segments.select("segment", "copies", "text_key", "start", "bytes").mapInArrow(
        W.releasing(_pieces(length)), "segment long, begin long, end long, core long, piece long, place long, copies long"), "pieces")
    known = pieces.groupBy("piece").agg(F.min("place").alias("low"), F.max("place").alias("high"),
                                        F.max("copies").alias("most"), F.min("core").alias("core"))
    known = materialize(known.select("piece", "low", "core", F.when(F.col("low") != F.col("high"), 2).otherwise(F.col("most")).alias("most")), "known")
    copied = segments.where("copies > 1").select("segment", F.lit(0).cast("long").alias("begin"), F.octet_length("bytes").cast("long").alias("end"))
    whole = pieces.where("copies = 1").join(known.where("most > 1").select("piece"), "piece").select("segment", "begin", "end")

    differing = known.groupBy("core").agg(F.count("*").alias("pieces"), F.min("most").alias("least")) \
        .where("pieces > 1 AND least = 1").select("core")
    edges = known.join(differing, "core").select("piece", F.col("low").alias("place"), "most")
    edges = pieces.join(edges, ["piece", "place"]).groupBy("segment") \
        .agg(F.collect_set(F.struct("begin", "end", F.col("most").alias("copies"))).alias("pieces"))
    rows = materialize(segments.join(edges, "segment").select("segment", "text_key", "start", "bytes", "pieces").mapInArrow(
        W.releasing(_windows(length)), "segment long, begin long, window long, place long, copies long"), "strings")
    repeated = rows.groupBy("window").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.max("copies").alias("most")) \
        .where("low <> high OR most > 1").select("window")
    return copied.union(whole).union(rows.where("copies = 1").join(repeated, "window").select("segment", "begin", (F.col("begin") + length).alias("end")))


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """``text_key`` and ``ranges``, the byte ranges of each text that repeat, merged and in order.

    ``docs`` has a column ``text``; ``text_key`` is ``xxhash64(text)``.
    Equal texts repeat as a whole and stand for one text elsewhere.
    """
    docs = docs.select("text", F.xxhash64("text").alias("text_key"))
    texts = materialize(docs.groupBy("text_key").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size")), "texts")
    anchors = materialize(find_anchors(docs, length), "anchors")

    # Each different segment with one of its places, and whether it has others.
    place = F.struct("text_key", "start", "end")
    segments = anchors.groupBy("segment").agg(F.min("anchor").alias("anchor"), F.min(place).alias("low"), F.max(place).alias("high")) \
        .select("segment", "anchor", "low", F.when(F.col("low") == F.col("high"), 1).otherwise(2).cast("long").alias("copies"))
    segments = materialize(segments, "segments")
    size = F.col("low.end") - F.col("low.start")
    repeated = materialize(segments.groupBy("anchor").agg(F.sum("copies").alias("places"), F.sum(size).alias("size")).where("places > 1"), "repeated-anchors")
    total = repeated.agg(F.sum("size")).first()[0] or 0

    wanted = segments.join(repeated.select("anchor", (F.col("size") > SHARD_BYTES).alias("common")), "anchor") \
        .groupBy(F.col("low.text_key").alias("text_key")) \
        .agg(F.collect_list(F.struct("segment", "anchor", "copies", "common", "low.start", "low.end")).alias("wanted"))
    distinct = docs.groupBy("text_key").agg(F.any_value("text").alias("text")).join(wanted.hint("merge"), "text_key") \
        .select("text_key", F.encode("text", "UTF-8").alias("bytes"), F.explode("wanted").alias("w")) \
        .select("text_key", "w.segment", "w.anchor", "w.copies", "w.common", "w.start",
                F.substring("bytes", (F.col("w.start") + 1).cast("int"), (F.col("w.end") - F.col("w.start")).cast("int")).alias("bytes"))
    distinct = materialize(distinct, "distinct-segments")
    found = distinct.where("NOT common").withColumn("shard", F.pmod("anchor", F.lit(total // SHARD_BYTES + 1))) \
        .groupBy("shard").applyInArrow(W.releasing_each(_search(length)), "segment long, begin long, end long") \
        .union(_search_common(distinct.where("common"), length))
    single = anchors.join(texts.where("copies > 1"), "text_key", "left_anti")  # the others go as a whole
    parts = single.select("segment", "text_key", "start").join(found.hint("merge"), "segment") \
        .select("text_key", F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end")).alias("range"))
    whole = texts.where((F.col("copies") > 1) & (F.col("size") >= length)) \
        .select("text_key", F.struct(F.lit(0).cast("long").alias("begin"), F.col("size").cast("long").alias("end")).alias("range"))
    return materialize(parts.union(whole).groupBy("text_key").agg(_merged(F.collect_set("range")).alias("ranges")), "ranges")


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each row of ``docs`` as ``row``, with the ``ranges`` that repeat and the ``kept`` bytes.

    A byte goes if any string of ``length`` bytes that covers it starts at
    another place too, in the same text or another; strings are judged on the
    texts as given, so all copies of a passage go. Null and short texts keep all
    their bytes (null: none). Rows given twice are copies of each other. An
    empty table gives an empty result.
    """
    ranges = repeated_ranges(docs, length)  # grows with the corpus, so it is never broadcast
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")).join(ranges.hint("merge"), "text_key", "left") \
        .select("row", F.coalesce("ranges", F.array().cast("array<struct<begin:bigint,end:bigint>>")).alias("ranges"),
                F.encode(F.coalesce("row.text", F.lit("")), "UTF-8").alias("bytes"))
    # What stays lies between the end of one range and the begin of the next.
    begins = F.concat(F.array(F.lit(0).cast("long")), F.col("ranges.end"))
    ends = F.concat(F.col("ranges.begin"), F.array(F.octet_length("bytes").cast("long")))
    pieces = F.zip_with(begins, ends, lambda b, e: F.substring(F.col("bytes"), (b + 1).cast("int"), (e - b).cast("int")))
    kept = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece))
    return rows.select("row", "ranges", kept.alias("kept"))


def deduplicated_documents(docs: DataFrame, length: int = 400) -> DataFrame:
    """The documents without their repeated passages, in the columns of ``docs``.

    Characters cut in two are dropped. ``n_chars``, if there, follows the text.
    A document that is nothing but repeats stays with an empty text.
    """
    cut = cut_repeats(docs, length)
    text = F.when(F.size("ranges") == 0, F.col("row.text")).otherwise(\
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")))
    cut = cut.select("row", "ranges", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("ranges") == 0, F.col("row.n_chars")).otherwise(F.char_length("text")) \
            .cast(docs.schema["n_chars"].dataType)
    return cut.select([changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def removal_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what is kept."""
    size = F.octet_length(F.coalesce("row.text", F.lit(""))).cast("long")
    return cut_repeats(docs, length).select(
        "row.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("ranges").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
