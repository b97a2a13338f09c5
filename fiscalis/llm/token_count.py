"""Count tokens without making them, very long texts in parallel.

A chunk of text acts on whatever precedes it as a map: an unfinished word goes in, a
number of tokens and another unfinished word come out. Such a map is written as its open
start, the count of its finished middle and its open end. Maps of neighbouring chunks
compose into a map of the same form, in any grouping, so chunks are read anywhere and
combined in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalis.llm.byte_pairs import WORD_START, TokenCounter

CHUNK = 200_000     # characters; longer texts are cut
SLICE = 2_000_000   # characters of short texts worked on together

# Open start, tokens between, open end; without a word's start inside, all is open start and the rest is None.
StateMap = tuple[str, int | None, str | None]


@lru_cache(maxsize=4)
def counter(tokenizer_file: str) -> TokenCounter:
    """The compiled vocabulary, once per worker process."""
    return TokenCounter(tokenizer_file)


def chunk_map(text: str, count: Callable[[str], int]) -> StateMap:
    """The map of a chunk."""
    words = WORD_START.split(text)
    if len(words) == 1:
        return text, None, None
    return words[0], sum(map(count, words[1:-1])), words[-1]


def compose(one: StateMap, other: StateMap, count: Callable[[str], int]) -> StateMap:
    """The map of two neighbouring chunks. A word may begin right where they meet."""
    start, middle, end = one
    open_end = start if end is None else end
    joined = WORD_START.split(open_end[-1:] + other[0][:1])
    border = len(joined) > 1
    if not border:
        if end is None:
            return (start + other[0], *other[1:])
        if other[2] is None:
            return start, middle, end + other[0]
        return start, middle + count(end + other[0]) + other[1], other[2]
    if other[2] is None:
        return (start, 0, other[0]) if end is None else (start, middle + count(end), other[0])
    rest = count(other[0]) + other[1]
    return (start, rest, other[2]) if end is None else (start, middle + count(end) + rest, other[2])


def total(state: StateMap, count: Callable[[str], int]) -> int:
    """Tokens of a text from its map, with nothing before or after it."""
    start, middle, end = state
    return count(start) if end is None else count(start) + middle + count(end)


def _count_texts(texts: list[str], vocabulary: TokenCounter) -> np.ndarray:
    """Tokens of each text; special strings count as one token each and cut the text."""
    words, ends, extra = [], [], []
    for text in texts:
        parts = vocabulary.special.split(text)
        for part in parts:
            if part:
                words += WORD_START.split(part)
        ends.append(len(words))
        extra.append(len(parts) - 1)
    coded = pa.array(words, pa.string()).dictionary_encode()
    counts = np.array([vocabulary.count(w) for w in coded.dictionary.to_pylist()], np.int64)
    sums = np.concatenate(([0], np.cumsum(counts[coded.indices.to_numpy()]) if words else []))
    return np.diff(sums[[0, *ends]]).astype(np.int64) + extra


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_bytes`` and ``n_tokens`` for every row of ``docs``.

    Tokens are those of the ``tokenizers`` library for a byte-level BPE file, with special
    strings inside a text read as special tokens and none added. The file must lie at
    the same path on every executor. ``docs`` has ``doc_id`` and ``text``; other columns are
    ignored. Null and empty texts have no tokens. Repeated rows stay; an empty table
    gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       F.coalesce("text", F.lit("")).alias("text"))
    result = f"doc_id {kind}, text_key long, n_bytes long, n_tokens long"
    names = ["doc_id", "text_key", "n_bytes", "n_tokens"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = counter(tokenizer_file)
        for batch in batches:
            sizes = np.cumsum(batch["n_bytes"].to_numpy())
            cuts = np.unique([0, *np.searchsorted(sizes, np.arange(SLICE, sizes[-1], SLICE)), len(batch)]) if len(batch) else [0]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(_count_texts(part["text"].to_pylist(), vocabulary))], names)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = counter(tokenizer_file)
        for batch in batches:
            maps = [chunk_map(text, vocabulary.count) for text in batch["text"].to_pylist()]
            start, middle, end = zip(*maps) if maps else ([], [], [])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(start, pa.string()), pa.array(middle, pa.int64()), pa.array(end, pa.string())],
                                             ["doc_id", "text_key", "n_bytes", "number", "start", "middle", "end"])

    def combine(document: pa.Table) -> pa.Table:
        count = counter(tokenizer_file).count
        document = document.sort_by("number")
        numbers = document["number"].to_pylist()
        copies = numbers.count(0)  # repeated rows have the same chunks
        parts = document.take(list(range(0, len(numbers), copies)))
        maps = zip(*(parts[c].to_pylist() for c in ("start", "middle", "end")))
        tokens = total(reduce(lambda a, b: compose(a, b, count), maps), count)
        return pa.table([*(document[c].slice(0, copies) for c in names[:3]), pa.array([tokens] * copies, pa.int64())], names)

    # A special string may lie across a cut, so texts that hold one are read whole.
    special = counter(tokenizer_file).special.pattern
    size = F.char_length("text")
    long = (size > chunk) & ~F.col("text").rlike(special)
    short = rows.where(~long).select("doc_id", "text_key", "n_bytes", "text").mapInArrow(whole, result)
    cut = rows.where(long).withColumn("number", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / chunk).cast("int")))) \
        .select("doc_id", "text_key", "n_bytes", "number", F.substring("text", F.col("number") * chunk + 1, F.lit(chunk)).alias("text"))
    pieces = cut.mapInArrow(chunks, f"doc_id {kind}, text_key long, n_bytes long, number int, start string, middle long, end string")
    return short.union(pieces.groupBy("doc_id", "text_key").applyInArrow(combine, result))
