"""Encode texts as SentencePiece tokens and decode them, very long texts in parallel.

The vocabulary merges neighbouring pieces by rank. A sequence of pieces is what
merging gives exactly when every two neighbours are what merging gives for the
two alone. So encoding is a path through a lattice: states are the last piece
and its end, allowed neighbours weigh 0, others minus infinity (max-plus).

A long text is cut into chunks. Each chunk yields its transfer matrix, from the
ways to enter it (a piece that reaches over the cut) to the ways to leave it,
with the pieces on the way. The product of two neighbours' matrices is the matrix
of both, so chunks are encoded anywhere and combined in the end. A new word
starts a new piece whatever came before, which keeps the matrices small.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalis.llm.words import SortedHashes, releasing, slices, spans, text_bytes

SPACE = "▁"
CHUNK = 20_000  # characters; longer texts are cut
NEVER = float("inf")
SHORT = 100     # characters; shorter words are merged directly
SLICE = 500_000  # bytes of texts encoded at a time; more have fewer distinct words each, but take more memory
LENGTHS = (0, 6, 9, 12, 16, 24, 48, 4 * SHORT)  # words are merged beside others of about their length
PLACES = 9      # bits that hold a place in such a word
NONE = 2 ** 31 - 1  # no token
START = re.compile(f"(?<!{SPACE}){SPACE}")
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
OPEN = (0, "")  # the state at the start of a word: nothing that came before matters

# From a way in (characters that the last piece reaches over, the piece) to ways out, with the tokens between.
Transfer = dict[tuple[int, str], dict[tuple[int, str], list[int]]]


NAMES = ["doc_id", "text_key", "n_chars", "tokens", "exact"]
WAY = pa.struct([("over", pa.int32()), ("before", pa.string()), ("out", pa.int32()), ("after", pa.string()), ("tokens", pa.list_(pa.int32()))])


class Pieces:
    """A SentencePiece vocabulary that merges by rank and falls back on bytes."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in ids if not special(i) and not model.is_byte(i)}
        self.ranks = {piece: -score for piece, (score, _) in self.pieces.items()}
        self.decoded = {i: piece.replace(SPACE, " ").encode() for piece, (_, i) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.longest = max(map(len, self.pieces))
        # For merging many words at once: the token of each character (-1: bytes, -2: known only inside longer pieces), and what two tokens merge into.
        self.letters = np.full(max(ord(c) for piece in self.pieces for c in piece) + 2, -1, np.int32)
        for piece, (_, i) in self.pieces.items():
            for c in piece:
                if c not in self.pieces:
                    self.letters[ord(c)] = -2
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.spelled = np.array([self.bytes.get(b, -1) for b in range(256)], np.int32)
        merges = np.array([(self.pieces[piece[:n]][1] << 32 | self.pieces[piece[n:]][1], i) for piece, (_, i) in self.pieces.items()
                           for n in range(1, len(piece)) if piece[:n] in self.pieces and piece[n:] in self.pieces], np.int64).reshape(-1, 2)
        hashes = merges[:, 0].view(np.uint64) * _SPREAD
        merges = merges[np.argsort(hashes)]
        self.merges = SortedHashes(np.sort(hashes))
        self.merged = np.append(merges[:, 1], -1).astype(np.int32)
        ranks = np.full(max(self.decoded) + 1, NEVER)
        for piece, (_, i) in self.pieces.items():
            ranks[i] = self.ranks[piece]
        self.order = np.unique(np.append(ranks[merges[:, 1]], NEVER), return_inverse=True)[1] << PLACES  # ranks as whole numbers, the last: never
        self.sizes = np.array([len(self.decoded.get(i, b"")) for i in range(len(ranks))])  # bytes that each token stands for
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters_of = np.frombuffer(b"".join(self.decoded.get(i, b"") for i in range(len(ranks))), np.uint8)
        self.pairs: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge the best-ranked neighbours until none is left, the leftmost of equals first."""
        parts, rank = list(text), self.ranks.get
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks:
            best = min(ranks)
            if best == NEVER:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], NEVER)
        return parts

    def look_up(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Where the merge of each two tokens stands; -1, the last place, if there is none."""
        return self.merges.find((one.astype(np.uint64) << np.uint64(32) | other.astype(np.uint64)) * _SPREAD)

    def merge_all(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each of many words as :meth:`merge` does, all at the same time.

        ``sizes`` says how many of the ``tokens`` each word has. The result has the same form.
        """
        starts, left = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
        tokens = tokens.copy()
        for low, high in zip(LENGTHS, LENGTHS[1:]):
            words = np.flatnonzero((sizes > low) & (sizes <= high))
            n = len(words)
            if not n:
                continue
            # One column for each word; the rows at the top and the bottom and those after its end are empty.
            rows = np.arange(int(sizes[words].max()) + 2)[:, None]
            held = (rows > 0) & (rows <= sizes[words])
            at = (starts[words] + rows - 1)[held]
            now = np.full(held.shape, NONE, np.int32)
            now[held] = tokens[at]
            found = np.full(held.shape, -1)
            both = held[:-1] & held[1:]
            found[:-1][both] = self.look_up(now[:-1][both], now[1:][both])
            best = (self.order[found] | rows).astype(np.int32)  # rank and row: the least of a column merges first
            cells = np.arange(now.size)
            now, held, found, flat, after, before = now.ravel(), held.ravel(), found.ravel(), best.ravel(), cells + n, cells - n
            while True:
                first = best.min(axis=0)
                column = np.flatnonzero(first < self.order[-1])
                if not len(column):
                    break
                cell = (first[column] & ((1 << PLACES) - 1)) * n + column
                gone, ahead = after[cell], before[cell]
                follower = after[gone]
                now[cell] = token = self.merged[found[cell]]
                held[gone], flat[gone] = False, self.order[-1]
                after[cell], before[follower] = follower, cell
                changed = np.concatenate((ahead, cell))
                found[changed] = place = self.look_up(np.concatenate((now[ahead], token)), np.concatenate((token, now[follower])))
                flat[changed] = self.order[place] | changed // n
            held = held.reshape(-1, n)
            left[words] = count = held.sum(0)
            tokens[spans(starts[words], count)] = now.reshape(-1, n).T[held.T]
        return tokens[spans(starts, left)], left

    def learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of distinct words, one word after another, and how many each has."""
        data, ends = text_bytes(words)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        lengths = np.add.reduceat((data & 0xC0) != 0x80, ends[:-1], dtype=np.int64)
        of = np.repeat(np.arange(len(words)), lengths)
        tokens = self.letters[np.minimum(codes, len(self.letters) - 1)]
        direct = lengths < SHORT
        direct[of[tokens == -2]] = False
        kept = direct[of]
        codes, tokens, of = codes[kept], tokens[kept], of[kept]
        unknown = tokens < 0
        size = np.where(unknown, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
        tokens = np.repeat(tokens, size)
        tokens[tokens < 0] = self.spelled[np.frombuffer(codes[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)]
        tokens, sizes = self.merge_all(tokens, np.bincount(of, size, len(words)).astype(np.int64))
        others = np.flatnonzero(~direct)
        if len(others):
            texts = words.take(pa.array(others)).cast(pa.large_string()).to_pylist()
            more = [[i for piece in self.merge(w) for i in self.ids(piece)] if len(w) < SHORT else self.paths(w, 0, "", len(w), True)[OPEN] for w in texts]
            starts = np.cumsum(sizes) - sizes
            starts[others] = len(tokens) + np.cumsum([0, *map(len, more[:-1])])
            sizes[others] = list(map(len, more))
            tokens = np.append(tokens, np.fromiter(chain.from_iterable(more), np.int32))[spans(starts, sizes)]
        return tokens, sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all texts, the offsets between texts, and whether decoding gives each text back.

        Texts have marks instead of spaces and begin with one unless they are empty.
        """
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64), np.ones(len(texts), bool)
        mark = SPACE.encode()
        spaces = np.flatnonzero(data[:len(data) - 2] == mark[0])
        spaces = spaces[(data[spaces + 1] == mark[1]) & (data[spaces + 2] == mark[2])]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.append(spaces[np.append(True, np.diff(spaces) > len(mark)) | edge[spaces]], len(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data)]).dictionary_encode()
        tokens, sizes = self.learn(words.dictionary)
        same = self.gives_back(tokens, sizes, words.dictionary)
        word = words.indices.to_numpy()
        first = np.searchsorted(starts, offsets)
        ends, wrong = (np.append(0, np.cumsum(x))[first] for x in (sizes[word], ~same[word]))
        return tokens[spans((np.cumsum(sizes) - sizes)[word], sizes[word])], ends, np.diff(wrong) == 0

    def gives_back(self, tokens: np.ndarray, sizes: np.ndarray, words: pa.Array) -> np.ndarray:
        """Whether the tokens of each word decode to it."""
        data, ends = text_bytes(pc.replace_substring(words, SPACE.encode(), b" "))
        size = self.sizes[tokens]
        decoded, until = self.letters_of[spans(self.starts[tokens], size)], np.append(0, np.cumsum(size))[np.append(0, np.cumsum(sizes))]
        if np.array_equal(until, ends) and np.array_equal(decoded, data):
            return np.ones(len(words), bool)
        return np.array([decoded[a:b].tobytes() == data[c:d].tobytes() for a, b, c, d in zip(until, until[1:], ends, ends[1:])])

    def allowed(self, one: str, other: str) -> bool:
        """Whether two pieces stay apart when their joined text is merged."""
        known = self.pairs.get((one, other))
        if known is None:
            if len(self.pairs) > 200_000:
                self.pairs.clear()
            known = self.pairs[one, other] = self.merge(one + other) == [one, other]
        return known

    def ids(self, piece: str) -> list[int]:
        return [self.pieces[piece][1]] if piece in self.pieces else [self.bytes[b] for b in piece.encode()]

    def paths(self, text: str, begin: int, before: str, end: int, closed: bool) -> dict[tuple[int, str], list[int]]:
        """Ways from ``begin``, after the piece ``before``, over ``end``; ``closed``: a piece must end there."""
        stop = end if closed else min(end + self.longest - 1, len(text))
        last = {begin: before}
        for at in range(begin + 1, stop + 1):
            for start in range(max(begin, at - self.longest), at):
                if start in last and start < end:
                    piece = text[start:at]
                    if (piece in self.pieces or at - start == 1) and (self.allowed(last[start], piece) if last[start] else
                                                                      len(piece) == 1 or self.merge(piece) == [piece]):
                        last[at] = piece
                        break
        out = {}
        for exit_at in ([end] if closed else range(max(end, begin), stop + 1)):
            if exit_at in last:
                tokens, at = [], exit_at
                while at > begin:
                    tokens.append(last[at])
                    at -= len(last[at])
                state = OPEN if closed else (exit_at - end, last[exit_at])
                out[state] = [i for piece in reversed(tokens) for i in self.ids(piece)]
        return out

    def transfer(self, text: str, begin: int, end: int) -> Transfer:
        """The transfer matrix of ``text[begin:end]``; what stands around it is there to be looked at."""
        return self.transfers([(text, begin, end)])[0]

    def transfers(self, chunks: list[tuple[str, int, int]]) -> list[Transfer]:
        """The transfer matrix of each chunk; the whole words of all chunks are encoded together."""
        edges = [self.edges(*chunk) for chunk in chunks]
        tokens, ends, _ = self.encode(pa.array([middle for _, middle, _ in edges], pa.large_string()))
        matrices = []
        for (head, _, tail), a, b in zip(edges, ends, ends[1:]):
            body = {OPEN: {state: tokens[a:b].tolist() + ids for state, ids in tail.items()}}
            matrices.append(head if not tail else body if head is None else product(head, body))
        return matrices

    def edges(self, text: str, begin: int, end: int) -> tuple[Transfer | None, str, dict[tuple[int, str], list[int]]]:
        """Ways over the start of a chunk (None: a word starts there), its whole words, and ways over its end (none: no word starts in it)."""
        start = START.search(text, begin, end)
        start = start and start.start()
        closed = end == len(text) or text[end] == SPACE and text[end - 1] != SPACE
        head = None
        if start != begin:  # every piece that starts before the cut and ends at or after it
            ways = {(over, text[begin + over - size:begin + over]): (begin + over, text[begin + over - size:begin + over])
                    for over in range(min(self.longest, len(text) - begin + 1)) for size in range(over + 1, min(self.longest, begin + over) + 1)
                    if size == 1 or text[begin + over - size:begin + over] in self.pieces}
            first = end if start is None else start
            head = {state: self.paths(text, at, before, first, start is not None or closed) if at <= first else
                    ({} if start is not None or closed else {(at - end, before): []}) for state, (at, before) in ways.items()}
        if start is None:
            return head, "", {}
        if closed:
            return head, text[start:end], {OPEN: []}
        last = len(text[:text.rfind(SPACE, start, end)].rstrip(SPACE))  # where the last word starts
        return head, text[start:last], self.paths(text, last, "", end, False)

    def decode(self, ids: list[int]) -> str:
        """The text of tokens; the mark of a space reads as a space."""
        return b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Pieces:
    """The vocabulary with what it has learned about words and pairs, once per worker process."""
    return Pieces(model_file)


def product(one: Transfer, other: Transfer) -> Transfer:
    """The transfer matrix over two neighbouring chunks."""
    out: Transfer = {}
    for state, ways in one.items():
        joined = {end: ids + more for middle, ids in ways.items() for end, more in other.get(middle, {}).items()}
        if joined:
            out[state] = joined
    return out


def portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches in portions of about SLICE bytes of the texts in ``column``."""
    for batch in batches:
        ends = np.append(0, np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64))
        yield from (batch.slice(a, b - a) for a, b in slices(ends, SLICE))


def encode_documents(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_chars``, ``tokens`` and ``exact`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``exact`` says
    whether decoding gives the text back; it does unless the text holds the
    character U+2581, which stands for a space. Null and empty texts have no
    tokens. Repeated rows stay; an empty table gives an empty result. The model
    file must lie at the same path on every executor.
    """
    margin = vocabulary(model_file).longest
    marked = F.concat(F.when(F.length("text") > 0, SPACE).otherwise(""),
                      F.replace(F.coalesce("text", F.lit("")), F.lit(" "), F.lit(SPACE)))
    plain = ~F.contains(F.coalesce("text", F.lit("")), F.lit(SPACE))  # a mark in the text itself is read as a space
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), marked.alias("marked"), plain.alias("plain"))
    rows = rows.withColumn("size", F.char_length("marked"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in portions(batches, 2):
            tokens, ends, same = pieces.encode(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(4), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens)),
                 pc.and_(batch.column(3), pa.array(same))], NAMES)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_file)
        for batch in portions(batches, 3):
            matrices = []
            cuts = [(text, begin, begin + length) for text, begin, length in zip(*(batch.column(c).to_pylist() for c in (3, 4, 5)))]
            for matrix in pieces.transfers(cuts):
                matrices.append([{"over": a, "before": b, "out": c, "after": d, "tokens": ids}
                                 for (a, b), ways in matrix.items() for (c, d), ids in ways.items()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([text[a:b] for text, a, b in cuts], pa.string()),
                 pa.array(matrices, pa.list_(WAY)), batch.column(6)], ["doc_id", "text_key", "number", "part", "matrix", "plain"])

    def combine(document: pa.Table) -> pa.Table:
        document = document.sort_by("number")
        numbers = document["number"].to_pylist()
        copies = numbers.count(0)  # repeated rows have the same chunks
        parts = document.take(list(range(0, len(numbers), copies)))
        matrices = []
        for ways in parts["matrix"].to_pylist():
            matrix: Transfer = {}
            for w in ways:
                matrix.setdefault((w["over"], w["before"]), {})[w["out"], w["after"]] = w["tokens"]
            matrices.append(matrix)
        tokens = reduce(product, matrices)[OPEN][OPEN]
        marked = "".join(parts["part"].to_pylist())
        exact = parts["plain"][0].as_py() and vocabulary(model_file).decode(tokens) == marked[1:].replace(SPACE, " ")
        columns = [document["doc_id"].slice(0, copies), document["text_key"].slice(0, copies), pa.array([len(marked) - 1] * copies, pa.int64()),
                   pa.array([tokens] * copies, pa.list_(pa.int32())), pa.array([exact] * copies)]
        return pa.table(dict(zip(NAMES, columns)))

    result = f"doc_id {kind}, text_key long, n_chars long, tokens array<int>, exact boolean"
    short = rows.where(F.col("size") <= chunk).select("doc_id", "text_key", "marked", "plain", F.greatest(F.col("size") - 1, F.lit(0)).cast("long").alias("n_chars")) \
        .mapInArrow(releasing(whole), result)
    at = F.col("number") * chunk
    start = F.greatest(at - margin, F.lit(0))
    cut = rows.where(F.col("size") > chunk) \
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / chunk).cast("int")))) \
        .select("doc_id", "text_key", "number", F.substring("marked", start + 1, F.lit(chunk + 2 * margin)).alias("text"),
                (at - start).cast("int").alias("begin"), F.least(F.lit(chunk), F.col("size") - at).cast("int").alias("length"), "plain")
    way = "array<struct<over:int,before:string,out:int,after:string,tokens:array<int>>>"
    long = cut.mapInArrow(releasing(chunks), f"doc_id {kind}, text_key long, number int, part string, matrix {way}, plain boolean") \
        .groupBy("doc_id", "text_key").applyInArrow(combine, result)
    return short.union(long)
