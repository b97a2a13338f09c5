"""Hard negatives for contrastive training: rows of other labels that are nearly as close as an anchor's positives.

Candidates are ordered along a Hilbert curve, so neighbours in space stand together, and
written as Parquet blocks, each with the least and greatest value of every dimension.
The two ends of each dimension bound the inner product of an anchor with anything in
the block (interval arithmetic), which tells the blocks that a search must read.

A search first reads the few most promising blocks of each anchor. What it finds there
narrows the anchor's window, and then all blocks that the bounds cannot rule out are
read. So the result is exact, whatever the bounds are worth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalis.sources.tables import materialize

BLOCK = 1024   # candidates in a block
PAGE = 1024    # blocks whose bounds are compared in one task
PACK = 1024    # anchors compared together
SEEDS = 2      # blocks that an anchor reads first
CURVE_BITS = 2  # steps of the curve along each dimension: 2^2
_ALL = 2 ** 62  # beyond every score

_BLOCKS = "block long, ids binary, labels binary, vectors binary, low binary, high binary"


def hilbert_keys(levels: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve, as bytes that sort like them, of points with whole coordinates below 2^bits.

    Works on the transposed form of the curve's index: undo the turns of the
    sub-cubes from the largest to the smallest, then take the Gray code.
    """
    x = levels.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        low = q - 1
        for i in range(n):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    planes = [(x >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T.copy()


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    values, ends = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *vectors.value_lengths().to_pylist()])
    if len(values) == width * len(vectors):
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width), np.int64)
    for row, a, b in zip(out, ends, ends[1:]):
        row[:b - a] = values[a:b]
    return out


def _keys(width: int, spread: float):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch["vector"], width) / spread  # one step is the mean distance from 0
            levels = np.clip(np.floor(steps) + 2 ** (CURVE_BITS - 1), 0, 2 ** CURVE_BITS - 1)
            place = [k.tobytes() for k in hilbert_keys(levels, CURVE_BITS)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.binary())], ["vec_id", "label", "vector", "place"])
    return keys


def _pack_blocks(width: int):
    """Consecutive rows of a partition as blocks of at most BLOCK rows."""
    def block(number: int, rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("vec_id")
        v = np.concatenate([_matrix(c, width) for c in rows["vector"].chunks])
        cells = [rows["vec_id"].to_numpy().tobytes(), rows["label"].to_numpy().tobytes(), v.tobytes(), v.min(0).tobytes(), v.max(0).tobytes()]
        number += TaskContext.get().partitionId() << 32
        return pa.RecordBatch.from_arrays([pa.array([number]), *[pa.array([c], pa.binary()) for c in cells]],
                                          ["block", "ids", "labels", "vectors", "low", "high"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, number = None, 0
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            kept = rows if kept is None else pa.concat_tables([kept, rows])
            while len(kept) >= BLOCK:
                yield block(number, kept.slice(0, BLOCK))
                kept, number = kept.slice(BLOCK), number + 1
        if kept is not None and len(kept):
            yield block(number, kept)
    return blocks


def _numbers(column: pa.ChunkedArray, kind=np.int64) -> list[np.ndarray]:
    return [np.frombuffer(b, kind) for b in column.to_pylist()]


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each anchor (rows) with anything in each block (columns)."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _choose(same: bool, seeds: int | None):
    """Which anchors of a pack must read which blocks of a page."""
    def choose(key, pack: pa.Table, zones: pa.Table) -> pa.Table:
        none = pa.table({"block": pa.array([], pa.int64()), "pack": pa.array([], pa.int64()), "chosen": pa.array([], pa.binary())})
        if not len(pack) or not len(zones):
            return none
        ids, labels, low, high = (_numbers(pack[c])[0] for c in ("ids", "labels", "low", "high"))
        anchors = _numbers(pack["vectors"])[0].reshape(len(ids), -1).astype(np.float64)
        least, most = _bounds(anchors, *[np.stack(_numbers(zones[c])).astype(np.float64) for c in ("low", "high")])
        windows = len(low) // len(ids)
        low, high = low.reshape(-1, windows), high.reshape(-1, windows)
        inside = [np.unique(x) for x in _numbers(zones["labels"])]
        kinds = np.stack([np.isin(labels, x) if same else (len(x) > 1) | (labels != x[0]) for x in inside], 1)
        need = np.zeros(most.shape, bool)
        for w in range(windows):
            fits = kinds & (most >= low[:, w:w + 1]) & (least <= high[:, w:w + 1])
            if seeds is not None and fits.shape[1] > seeds:
                far = np.where(fits, -most if same else np.abs((most + least) / 2 - high[:, w:w + 1]), np.inf)
                first = np.argpartition(far, seeds, axis=1)[:, :seeds]
                few = np.zeros_like(fits)
                np.put_along_axis(few, first, True, 1)
                fits &= few
            need |= fits
        used = np.flatnonzero(need.any(0))
        return pa.table({"block": zones["block"].take(pa.array(used)), "pack": pa.array(np.full(len(used), key[1].as_py()), pa.int64()),
                         "chosen": pa.array([np.flatnonzero(need[:, b]).tobytes() for b in used], pa.binary())})
    return choose


def _read(same: bool, k: int):
    """The k best rows of a block in every window of the anchors that chose it."""
    def read(key, pack: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(pack) and len(block):
            chosen = _numbers(pack["chosen"])[0]
            ids, labels, low, high = (_numbers(pack[c])[0] for c in ("ids", "labels", "low", "high"))
            windows = len(low) // len(ids)
            anchors = _numbers(pack["vectors"])[0].reshape(len(ids), -1)[chosen]
            rows, kinds = _numbers(block["ids"])[0], _numbers(block["labels"])[0]
            vectors = _numbers(block["vectors"])[0].reshape(len(rows), -1)
            reach = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
            exact = np.float64 if reach < 2 ** 53 else np.int64  # both are exact; the first is faster
            scores = (anchors.astype(exact) @ vectors.T.astype(exact)).astype(np.int64)
            order = np.argsort(-scores, axis=1, kind="stable")  # equal scores stay in the order of ids
            for a, score, best in zip(chosen, scores, order):
                best = best[((kinds[best] == labels[a]) == same) & (rows[best] != ids[a])]
                falling = -score[best]
                for w in range(windows):
                    first = np.searchsorted(falling, -high[a * windows + w])
                    last = min(np.searchsorted(falling, -low[a * windows + w], "right"), first + k)
                    found += [(ids[a], w, score[r], rows[r]) for r in best[first:last]]
        columns = zip(*found) if found else [[]] * 4
        return pa.table([pa.array(np.array(c, np.int64)) for c in columns], ["anchor_id", "window", "score", "vec_id"])
    return read


def _pack(rows: pa.Table) -> pa.Table:
    flat = lambda c: np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in rows[c].chunks]).astype(np.int64)
    cells = [rows["vec_id"].to_numpy(), rows["label"].to_numpy(), flat("vector"), flat("lows"), flat("highs")]
    return pa.table([rows["pack"].slice(0, 1), *[pa.array([c.astype(np.int64).tobytes()], pa.binary()) for c in cells]],
                    ["pack", "ids", "labels", "vectors", "low", "high"])


def _visit(blocks: DataFrame, anchors: DataFrame, pages: int, same: bool, k: int, seeds: int | None) -> DataFrame:
    """The k best rows of each anchor and window in the blocks that the bounds (or only the first ``seeds``) point to."""
    packs = materialize(anchors.groupBy("pack").applyInArrow(_pack, "pack long, ids binary, labels binary, vectors binary, low binary, high binary"), "packs")
    zones = blocks.select("block", F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page"), "labels", "low", "high")
    # Every pack of anchors meets every page of bounds; each row carries many of them.
    meets = packs.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pages - 1).cast("long"))))
    chosen = materialize(meets.groupBy("page", "pack").cogroup(
        zones.join(meets.select(F.col("pack").alias("for_pack"), F.col("page").alias("for_page")), F.col("page") == F.col("for_page"))
        .groupBy("for_page", "for_pack")).applyInArrow(_choose(same, seeds), "block long, pack long, chosen binary"), "chosen-blocks")
    hits = chosen.join(packs, "pack").groupBy("block", "pack").cogroup(
        blocks.select("block", "ids", "labels", "vectors")
        .join(chosen.select(F.col("block").alias("for_block"), F.col("pack").alias("for_pack")), F.col("block") == F.col("for_block"))
        .groupBy("for_block", "for_pack")) \
        .applyInArrow(_read(same, k), "anchor_id long, window long, score long, vec_id long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search(blocks: DataFrame, anchors: DataFrame, pages: int, same: bool, k: int) -> DataFrame:
    """Exact: the k-th best row of the first blocks is a bound that the final ones must reach."""
    first = _visit(blocks, anchors, pages, same, k, SEEDS).where(F.col("rank") == k) \
        .groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("reached"))
    raised = F.transform("lows", lambda low, w: F.greatest(low, F.try_element_at("reached", w.cast("long"))))
    narrowed = anchors.join(first.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left") \
        .withColumn("lows", F.when(F.col("reached").isNull(), F.col("lows")).otherwise(raised)).drop("reached")
    return _visit(blocks, narrowed, pages, same, k, None)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a window of the positive's score.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored, and
    ``anchors`` says which rows are anchors (null: no). Components are multiplied by
    ``scale`` and rounded down, and a score is the inner product of these whole
    numbers, so all scores are exact. An anchor's positives are its best other rows of
    the same label. A negative's score lies between ``least`` and ``most`` percent of
    the positive's. Equal scores go by the smaller ``vec_id``.

    Rows without id or label, and vectors that are null or hold null or non-finite
    components, take no part. Vectors of different lengths are compared as if the
    shorter one ended in zeros. Anchors without positives, and positives without
    negatives, give no rows; neither does an empty table. Repeated rows are distinct
    candidates only if their ids differ.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    clean = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"),
                F.coalesce(anchors, F.lit(False)).alias("anchor")).dropDuplicates(["vec_id"])
    clean = materialize(clean, "candidates")
    size = clean.select("vector", "anchor").agg(
        F.count(F.lit(1)), F.max(F.size("vector")), F.count_if("anchor"),
        F.avg(F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.abs(x)) / F.greatest(F.size("vector"), F.lit(1)))).first()
    count, width, n_anchors, spread = size[0], size[1] or 1, size[2], size[3] or 1.0
    if not n_anchors:
        return clean.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    placed = clean.select("vec_id", "label", "vector").mapInArrow(_keys(width, spread), "vec_id long, label long, vector array<long>, place binary")
    # The id splits a place that very many equal vectors share.
    ordered = placed.repartitionByRange(int(count // (8 * BLOCK)) + 1, "place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks = materialize(ordered.select("vec_id", "label", "vector").mapInArrow(_pack_blocks(width), _BLOCKS), "candidate-blocks")
    pages = int(count // (BLOCK * PAGE)) + 1

    padded = F.when(F.size("vector") < width, F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))).otherwise(F.col("vector"))
    queries = clean.where("anchor").select("vec_id", "label", padded.alias("vector"), F.pmod(F.xxhash64("vec_id"), F.lit(n_anchors // PACK + 1)).alias("pack"))
    everything = queries.withColumns({"lows": F.array(F.lit(-_ALL)), "highs": F.array(F.lit(_ALL))})
    friends = materialize(_search(blocks, everything, pages, True, positives), "positives")

    # Score bounds in whole numbers: least * p <= 100 * n <= most * p.
    part = lambda percent, up: F.expr(f"({percent} * score {'+' if up else '-'} pmod({'-' if up else ''}{percent} * score, 100)) div 100")
    windows = friends.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", part(least, True).alias("low"), part(most, False).alias("high")))).alias("w"))
    none = F.array_repeat(F.lit(None).cast("long"), F.lit(positives) - F.size("w"))
    fill = lambda name, value: F.transform(F.concat(f"w.{name}", none), lambda x: F.coalesce(x, F.lit(value)))
    narrowed = queries.join(windows, "vec_id").withColumns({"lows": fill("low", _ALL), "highs": fill("high", -_ALL)}).drop("w")
    foes = _search(blocks, narrowed, pages, False, negatives)
    return foes.alias("n").join(friends.alias("p"), (F.col("n.anchor_id") == F.col("p.anchor_id")) & (F.col("n.window") == F.col("p.rank") - 1)).select(
        "n.anchor_id", F.col("p.vec_id").alias("positive_id"), F.col("n.rank").cast("int").alias("rank"), F.col("n.vec_id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"))
