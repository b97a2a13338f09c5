"""Align the tokens of two tokenizers over the same texts, and find which pairs of tokens go together in the corpus.

Both tokenizers cut the same bytes, so their tokens are compared by where they end. The
shorter list of ends drives a galloping search into the longer one: from its word's first
end, steps double until they pass the end sought, then a binary search closes in. Ends
found in both lists cut the tokens into groups. The difference of neighbouring ranks
gives, for each token of the shorter list, the range of tokens that it overlaps.

Both tokenizers start afresh at a word, so each block of documents aligns its distinct
words only. Pairs are counted per block, added up over the corpus, and handed back.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalis.llm.byte_pairs import WORD_START, byte_letters
from fiscalis.llm.words import releasing, spans
from fiscalis.sources.tables import materialize

BLOCK_BYTES = 4_000_000  # of text in a block
BATCH = 5_000            # words encoded at a time; the library's results take much more room than the ids
JOINED = 500             # words handed to a tokenizer as one text
SPACE = "▁"


def token_sizes(pieces: dict[int, bytes]) -> np.ndarray:
    """Bytes of each token."""
    return np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)])


class BytePieces:
    """Tokens of a byte-level BPE file with the bytes that they stand for; special strings are plain text."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a process on every core already
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        with open(tokenizer_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.bytes = {i: bytes(letters.get(c, 0) for c in piece) for piece, i in vocabulary.items()}
        self.sizes = token_sizes(self.bytes)

    def encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for i in range(0, len(words), BATCH) for e in self.tokenizer.encode_batch_fast(words[i:i + BATCH], add_special_tokens=False)]


class SentencePieces:
    """Tokens of a SentencePiece model with the bytes that they stand for; words begin with a space."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        self.bytes = {i: bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                      for i, p in ((i, self.model.id_to_piece(i)) for i in ids)}
        self.sizes = token_sizes(self.bytes)

    def encode(self, words: list[str]) -> list[list[int]]:
        # The model puts the first space itself, but only before some text.
        alone = [self.model.piece_to_id(SPACE)]
        return [ids or alone for ids in self.model.encode([w[1:] for w in words], num_threads=1)]


def encode_words(tokenizer: BytePieces | SentencePieces, words: list[str], lengths: np.ndarray, open_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all words, one word after another, and how many each has.

    ``lengths`` has the words' bytes, ``open_end`` says which words end in white space.

    Many words are encoded as one text, which spares most of the cost of a call. Those that end in white
    space would run into the next one, so they are encoded alone, as are those near a word that the tokenizer changes.
    """
    closed, alone = np.flatnonzero(~open_end), [np.flatnonzero(open_end)]
    order, tokens, counts = [], [], []
    for i in range(0, len(closed), BATCH):
        parts = [closed[j:j + JOINED] for j in range(i, min(i + BATCH, len(closed)), JOINED)]
        for part, ids in zip(parts, tokenizer.encode(["".join([words[w] for w in part.tolist()]) for part in parts])):
            ids = np.array(ids, np.int64)
            ends, stops = np.cumsum(tokenizer.sizes[ids]), np.cumsum(lengths[part])
            last = np.searchsorted(ends, stops)
            if len(ends) and ends[-1] == stops[-1] and np.array_equal(ends[last], stops):
                order.append(part)
                tokens.append(ids)
                counts.append(np.diff(last, prepend=-1))
            else:
                alone.append(part)
    rest = np.concatenate(alone)
    found = tokenizer.encode([words[w] for w in rest.tolist()]) if len(rest) else []
    order = np.concatenate([*order, rest])
    tokens = np.concatenate([*tokens, np.fromiter(chain.from_iterable(found), np.int64)])
    counts = np.concatenate([*counts, np.fromiter(map(len, found), np.int64, len(found))])
    back = np.argsort(order)
    return tokens[spans((np.cumsum(counts) - counts)[back], counts[back])], counts[back]


@lru_cache(maxsize=2)
def vocabularies(tokenizer_file: str, model_file: str) -> tuple[BytePieces, SentencePieces]:
    """Both tokenizers, once per worker process."""
    return BytePieces(tokenizer_file), SentencePieces(model_file)


def gallop(sought: np.ndarray, within: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each value, the place of the first one in the sorted ``within`` that reaches it, looking from ``start`` on.

    All values are searched at once. Each must be reached somewhere from its start on.
    """
    low, step = start.copy(), np.ones(len(sought), np.int64)  # everything before low is too small
    high = start.copy()
    active = np.flatnonzero(within[high] < sought) if len(sought) else np.empty(0, np.int64)
    while len(active):
        low[active] = high[active] + 1
        high[active] = np.minimum(high[active] + step[active], len(within) - 1)
        step[active] *= 2
        active = active[within[high[active]] < sought[active]]
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        reached = within[middle] >= sought[active]
        high[active[reached]] = middle[reached]
        low[active[~reached]] = middle[~reached] + 1
        active = active[low[active] < high[active]]
    return low


class Alignment:
    """Groups and overlapping pairs of tokens for a list of words, each cut by both tokenizers.

    ``a`` and ``b`` have the tokens of all words, one word after another, and how many each word has.
    """

    def __init__(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], a_sizes: np.ndarray, b_sizes: np.ndarray):
        ids, self.counts = zip(a, b)
        words = [np.repeat(np.arange(len(n)), n) for n in self.counts]
        ends = [np.cumsum(sizes[i]) for sizes, i in ((a_sizes, ids[0]), (b_sizes, ids[1]))]
        short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
        firsts = np.concatenate(([0], np.cumsum(self.counts[long])))[:-1]
        place = gallop(ends[short], ends[long], firsts[words[short]])
        common = ends[long][place] == ends[short] if len(place) else np.empty(0, bool)
        # A token overlaps everything from where its predecessor ended to where it ends itself.
        first = np.concatenate(([0], (place + common)[:-1])) if len(place) else place
        size = place - first + 1
        self.link_words = np.repeat(words[short], size)
        offsets = np.repeat(np.cumsum(size) - size, size)
        other = ids[long][np.arange(len(offsets)) - offsets + np.repeat(first, size)]
        own = np.repeat(ids[short], size)
        self.links = (other << 32 | own) if short == 0 else (own << 32 | other)  # b in the upper half, a in the lower
        self.group_words = words[short][common]
        cuts = [None, None]
        cuts[short], cuts[long] = np.flatnonzero(common) + 1, place[common] + 1
        sides = []
        for tokens, stops in zip(ids, cuts):
            names, stops = list(map(str, tokens.tolist())), stops.tolist()
            sides.append([names[i] if j == i + 1 else ",".join(names[i:j]) for i, j in zip([0, *stops], stops)])
        groups = [f"{x}|{y}" for x, y in zip(*sides)]
        stops = np.cumsum(np.bincount(self.group_words, minlength=len(a[1]))).tolist()
        self.texts = [groups[i] if j == i + 1 else ";".join(groups[i:j]) for i, j in zip([0, *stops], stops)]


def _unchanged(text: bytes, lengths: np.ndarray, tokens: np.ndarray, counts: np.ndarray, tokenizer: BytePieces | SentencePieces) -> np.ndarray:
    """Which words are exactly the bytes of their tokens; ``text`` has all words, one after another."""
    decoded = b"".join(map(tokenizer.bytes.get, tokens.tolist()))
    found = np.append(0, np.cumsum(tokenizer.sizes[tokens]))[np.append(0, np.cumsum(counts))]
    if decoded == text:
        return np.diff(found) == lengths
    stops, found = np.append(0, np.cumsum(lengths)).tolist(), found.tolist()
    return np.array([decoded[a:b] == text[c:d] for a, b, c, d in zip(found, found[1:], stops, stops[1:])], bool)


def _pack(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), kind)


def _sums(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs that end at ``stops``."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], stops))])


_DIGESTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align(files: tuple[str, str], id_type: pa.DataType):
    def block(number: int, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        a, b = vocabularies(*files)
        words, stops = [], []
        for text in texts:
            if text:
                words += WORD_START.split(" " + text)
            stops.append(len(words))
        coded = pa.array(words, pa.string()).dictionary_encode()
        distinct, codes, stops = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int32), np.array(stops)
        del words
        lengths = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64)
        open_end = np.fromiter((w[-1:].isspace() for w in distinct), bool, len(distinct))
        cut = [encode_words(x, distinct, lengths, open_end) for x in (a, b)]
        text = "".join(distinct).encode()
        same = np.logical_and(*[_unchanged(text, lengths, *side, x) for side, x in zip(cut, (a, b))])
        found = Alignment(*[(tokens[np.repeat(same, counts)], counts * same) for tokens, counts in cut], a.sizes, b.sizes)
        pairs, which = np.unique(found.links, return_inverse=True)

        # A text with a word that either tokenizer changes has no tokens.
        usable = (_sums((~same[codes]).astype(np.int64), stops) == 0) & (np.diff(np.concatenate(([0], stops))) > 0)
        used = codes[np.repeat(usable, np.diff(np.concatenate(([0], stops))))]
        times = np.bincount(used, minlength=len(distinct))
        totals = np.bincount(which, times[found.link_words], len(pairs)).astype(np.int64)
        per_word = [*found.counts, *[np.bincount(w, minlength=len(distinct)) for w in (found.group_words, found.link_words)]]
        digests = [pa.array([(_sums(n[codes], stops) * usable).tolist()], pa.list_(pa.int64())) for n in per_word]
        hashes = [hashlib.sha256(";".join([found.texts[c] for c in codes[i:j].tolist()]).encode()).hexdigest() if ok else ""
                  for ok, i, j in zip(usable.tolist(), [0, *stops.tolist()], stops.tolist())]
        link_stops = np.cumsum(per_word[3])
        number += TaskContext.get().partitionId() << 32
        packed = [_pack(x) for x in (codes, (stops * np.where(usable, 1, -1)), link_stops, which.astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([ids.to_pylist()], pa.list_(id_type)), *digests, pa.array([hashes], pa.list_(pa.string())),
             *[pa.array([x], pa.binary()) for x in packed], pa.array([pairs], pa.list_(pa.int64())), pa.array([totals], pa.list_(pa.int64()))],
            ["block", "ids", *_DIGESTS, "hashes", "codes", "stops", "link_stops", "links", "pairs", "totals"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            sizes = np.cumsum(batch["size"].to_numpy())
            cuts = np.unique([0, *np.searchsorted(sizes, np.arange(BLOCK_BYTES, sizes[-1], BLOCK_BYTES)), len(batch)]) if len(batch) else [0]
            for i, j in zip(cuts, cuts[1:]):
                yield block(number, batch["doc_id"].slice(i, j - i), batch["text"].slice(i, j - i).to_pylist())
                number += 1
    return blocks


def _finish(id_type: pa.DataType):
    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: block[c][0].as_py() for c in block.column_names}
        links, link_stops = _unpack(row["links"], np.int32), _unpack(row["link_stops"], np.int64)
        codes, stops = _unpack(row["codes"], np.int32), _unpack(row["stops"], np.int64)
        usable, stops = (stops > 0), np.abs(stops)
        facts = np.zeros((2, len(links) and links.max() + 1), np.int64)
        facts[:, answers["place"].to_numpy()] = answers["total"].to_numpy(), answers["best"].to_numpy()
        count_sum, n_best = ((_sums(_sums(fact[links], link_stops)[codes], stops) * usable) for fact in facts)
        return pa.table([pa.array(row["ids"], id_type), *[pa.array(row[c], pa.int64()) for c in _DIGESTS], pa.array(n_best), pa.array(count_sum),
                         pa.array(row["hashes"], pa.string())], ["doc_id", *_DIGESTS, "n_best", "count_sum", "groups_sha256"])
    return finish


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """How the tokens of a byte-level BPE file (a) and a SentencePiece model (b) overlap in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per row the
    numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` between ends common to both,
    ``n_links`` (overlapping pairs), ``n_best`` (links whose pair is the commonest of its
    b token in the corpus, ties included), ``count_sum`` (corpus-wide counts of the
    pairs, added up over links) and ``groups_sha256`` over the groups' ids as text.

    Both tokenizers read the text after a space. Texts that are null, empty, or changed
    by a tokenizer (as those with U+2581, which stands for a space) have no tokens:
    zeros and an empty digest. Repeated rows each count; an empty table gives an
    empty result. Both files must lie at the same paths on every executor.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    id_type = rows.select("doc_id").limit(0).toArrow().schema.field(0).type
    counts = ", ".join(f"{c} array<long>" for c in _DIGESTS)
    blocks = materialize(rows.mapInArrow(
        releasing(_align((tokenizer_file, model_file), id_type)),
        f"block long, ids array<{kind}>, {counts}, hashes array<string>, codes binary, stops binary, link_stops binary, links binary, "
        "pairs array<long>, totals array<long>"), "aligned-blocks")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "x")) \
        .select("block", "place", F.col("x.pairs").alias("pair"), F.col("x.totals").alias("total"))
    sums = asked.groupBy("pair").agg(F.sum("total").alias("total"))
    best = F.col("total") == F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    known = materialize(sums.withColumn("best", best.cast("long")), "token-pairs")
    answers = asked.select(F.col("block").alias("for_block"), "place", "pair").join(known, "pair").drop("pair")
    return blocks.drop("pairs", "totals").groupBy("block").cogroup(answers.groupBy("for_block")).applyInArrow(
        _finish(id_type), f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
