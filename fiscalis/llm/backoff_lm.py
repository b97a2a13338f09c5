"""Score texts with an n-gram language model learned from the same corpus.

The model is a backoff automaton. Its states are the n-grams seen in training;
an arc from a history leads to each word that followed it. Where there is none,
a failure arc leads to the shorter history, at a weight that keeps all
probabilities of a state at a sum of one. A text is read once from left to right.

The automaton grows with the corpus and is never gathered. Documents are dealt
into blocks. A block asks for the counts of its own n-grams, which are counted
shard by shard over all blocks, and gets back exactly the part of the automaton
that its texts walk through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalis.llm import words as W
from fiscalis.sources.tables import materialize

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
BLOCK_BYTES = 6_000_000              # text in a block
SHARD_NGRAMS = 2_000_000             # n-grams that one shard counts, about


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, an end after each, and the places of the ends."""
    data, offsets = W.text_bytes(texts)
    words, ends = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for first, last in W.slices(offsets):
        at = offsets[first:last + 1]
        some, places = W.word_hashes(data[at[0]:at[-1]], at - at[0])
        ends.append(places[1:] + ends[-1][-1])
        words.append(some)
    words, ends = np.concatenate(words), np.concatenate(ends)[1:]
    stops = ends + np.arange(len(ends))
    tokens = np.full(len(words) + len(ends), END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[stops] = False
    tokens[is_word] = words
    return tokens, stops


def _ngrams(tokens: np.ndarray, stops: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the place of each n-gram's last token and its hash.

    The lowest bit of a hash tells single tokens (1) from longer n-grams (0).
    """
    begin = np.repeat(np.append(0, stops[:-1] + 1), np.diff(np.append(-1, stops)))
    inside = np.arange(len(tokens)) - begin
    places = np.arange(len(tokens))
    out = [(places, tokens | np.uint64(1))]
    full = tokens
    for length in range(2, order + 1):
        longer = np.zeros(len(tokens), np.uint64)
        longer[1:] = W.mix(full[:-1] * np.uint64(0xD6E8FEB86659FD93) + tokens[1:] + np.uint64(length))
        places = np.flatnonzero(inside >= length - 1)
        out.append((places, longer[places] & ~np.uint64(1)))
        full = longer
    return out


class _Request:
    """The distinct n-grams of a block in the order in which their counts are asked for."""

    def __init__(self, texts: pa.ChunkedArray, order: int, shards: int):
        self.tokens, self.stops = _tokens(texts)
        self.grams = _ngrams(self.tokens, self.stops, order)
        keys, self.which = np.unique(np.concatenate([g for _, g in self.grams]), return_inverse=True)
        shard = (keys >> np.uint64(1)) % np.uint64(shards)
        self.order = np.argsort(shard, kind="stable")
        self.keys = keys[self.order]
        self.ends = np.searchsorted(shard[self.order], np.arange(shards + 1, dtype=np.uint64))


def _ask(order: int, shards: int):
    def ask(block: pa.Table) -> pa.Table:
        r = _Request(block["text"], order, shards)
        learned = np.repeat(block["learn"].to_numpy().astype(np.float64), np.diff(np.append(-1, r.stops)))
        weights = np.concatenate([learned[places] for places, _ in r.grams])
        counts = np.bincount(r.which, weights, len(r.keys)).astype(np.int32)[r.order]
        used = np.flatnonzero(np.diff(r.ends))
        cut = lambda x: pa.array([x[r.ends[i]:r.ends[i + 1]].tobytes() for i in used], pa.binary())
        return pa.table({"shard": pa.array(used, pa.int64()), "block": pa.array(np.full(len(used), block["block"][0].as_py()), pa.int64()),
                         "keys": cut(r.keys), "counts": cut(counts)})
    return ask


def _count(shard: pa.Table) -> pa.Table:
    """Training counts of a shard's n-grams over all blocks, handed back to each block in its own order."""
    read = lambda name, kind: np.frombuffer(b"".join(shard[name].to_pylist()), kind)
    keys, which = np.unique(read("keys", np.uint64), return_inverse=True)
    total = np.bincount(which, read("counts", np.int32), len(keys)).astype(np.int64)
    words = (keys & np.uint64(1)).astype(bool)
    ends = np.cumsum([0] + [len(x) // 8 for x in shard["keys"].to_pylist()])
    answer = total[which]
    n = len(shard)
    facts = np.zeros((2, n), np.int64)  # distinct training tokens and their number, told once per shard
    facts[:, 0] = np.count_nonzero(words & (total > 0)), total[words].sum()
    return pa.table({"block": shard["block"], "shard": shard["shard"],
                     "answer": pa.array([answer[ends[i]:ends[i + 1]].astype(np.int32 if answer.max(initial=0) < 2 ** 31 else np.int64)
                                         .tobytes() for i in range(n)], pa.binary()),
                     "wide": pa.array(np.full(n, answer.max(initial=0) >= 2 ** 31)),
                     "vocabulary": pa.array(facts[0]), "tokens": pa.array(facts[1])})


def _score(order: int, shards: int, smoothing: float, vocabulary: int, total: int, id_type: pa.DataType):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        r = _Request(block["text"], order, shards)
        answers = answers.sort_by("shard")
        parts = [np.frombuffer(a, np.int64 if w else np.int32) for a, w in zip(answers["answer"].to_pylist(), answers["wide"].to_pylist())]
        counts = np.empty(len(r.keys), np.float64)
        counts[r.order] = np.concatenate(parts) if parts else 0
        counts = counts[r.which]
        n = len(r.tokens)
        known = counts[:n]
        base = (known + 0.5) / (total + 0.5 * (vocabulary + 1))
        chance, history, at = base.copy(), known, n
        for places, _ in r.grams[1:]:
            seen = counts[at:at + len(places)]
            at += len(places)
            # Arc and failure arc in one: without an arc, seen is 0 and only the shorter history's share is left.
            before = history[places - 1]
            chance[places] = (seen + smoothing * chance[places]) / (before + smoothing)
            history = np.zeros(n)
            history[places] = seen
        firsts = np.append(0, r.stops[:-1] + 1)
        by_text = lambda x: np.add.reduceat(x, firsts)
        return pa.table({
            "doc_id": block["doc_id"].cast(id_type), "learn": block["learn"],
            "n_tokens": np.diff(np.append(-1, r.stops)), "n_known": by_text((known > 0).astype(np.int64)),
            "train_tokens": np.full(len(firsts), total), "base_score": by_text(np.log10(base)), "score": by_text(np.log10(chance))})
    return score


def score_texts(docs: DataFrame, learn: Column, order: int = 2, smoothing: float = 200.0) -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``learn`` holds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Tokens are
    the words of the whole text, A-Z lower-cased, and its end. Returns ``doc_id``,
    ``learn``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single tokens, half a count added to each and
    to one unknown token) and ``score``.

    Each longer history adds its own counts to ``smoothing`` times the
    probabilities of the shorter one. A null or blank text is its end only.
    A null ``learn`` counts as false. With nothing to learn from, all tokens
    have the unknown token's probability. Repeated rows each count; an empty table
    gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(size // BLOCK_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = size * order // (6 * SHARD_NGRAMS) + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    asked = rows.groupBy("block").applyInArrow(_ask(order, shards), "shard long, block long, keys binary, counts binary")
    answers = materialize(asked.groupBy("shard").applyInArrow(
        _count, "block long, shard long, answer binary, wide boolean, vocabulary long, tokens long"), "ngram-counts")
    vocabulary, total = answers.agg(F.coalesce(F.sum("vocabulary"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = rows.select("doc_id").limit(0).toArrow().schema.field(0).type
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(order, shards, smoothing, vocabulary, total, id_type),
        f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
