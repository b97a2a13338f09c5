"""Score texts for toxicity by their nearest labelled examples.

Texts and a bounded sample of labelled documents become TF-IDF vectors, with
document frequencies counted over the whole corpus. All terms of the sample
count; those that mark one of the labels weigh more. The nearest examples of a
text vote by their distance.

Examples stand in blocks. For the commonest terms, whose lists would name nearly
every example, each block keeps its vectors side by side and the greatest value of
every term. These maxima bound the cosine of a text with anything in the block, so
blocks that cannot hold a nearer example are skipped, unless so few can be skipped that
one product over all of them takes less time. Rarer terms have inverted lists.
Texts are compared in batches, and terms are known by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalis.llm.words import SortedHashes, mix, prefix_hashes, releasing, slices, span_hashes, spans, text_bytes

STEM = 5       # letters of a stem
COMMON = 1024  # terms kept side by side for every example
BLOCK = 64     # examples in a block
TEXTS = 128    # texts compared at a time
MANY = 0.3     # share of blocks from which on a text is compared with all examples at once
CELLS = 500_000  # terms of examples worked on at a time, to bound memory

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_STEM_KEY = np.uint64(0x5DEECE66D)


@dataclass(frozen=True)
class Settings:
    examples_per_label: int = 4000   # bound of the labelled sample
    min_evidence: float = 16.0       # log-likelihood ratio from which a term marks a label and has its full weight
    faint: float = 0.02              # share of its weight that a term without evidence has
    neighbours: int = 15
    prior_weight: float = 0.5        # how much the label's share counts beside the votes


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word in the bytes of some texts, and of the stems of longer words.

    Words are runs of letters; A-Z and their accented forms of Latin-1 count as lower case.
    """
    letter = _LETTER[data]
    after = np.append(data[1:], 0)
    signs = np.flatnonzero((data == 0xC2) | ((data == 0xE2) & ((after == 0x80) | (after == 0x81))))  # punctuation beyond ASCII
    for step in range(3):
        at = signs[(signs + step < len(data)) & ((step < 2) | (data[signs] == 0xE2))] + step
        letter[at] = False
    upper = np.flatnonzero((data == 0xC3) & (after >= 0x80) & (after <= 0x9E) & (after != 0x97)) + 1
    data = data.copy()
    data[upper] += 0x20
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(letter & (edge[:-1] | ~np.append(False, letter[:-1])[:len(letter)]))
    ends = np.flatnonzero(letter & (edge[1:] | ~np.append(letter[1:], False)[:len(letter)])) + 1
    sums = prefix_hashes(data, lower=True)
    firsts = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
    begin = np.searchsorted(firsts, starts)
    long = np.flatnonzero(np.searchsorted(firsts, ends) - begin > STEM)
    stems = mix(span_hashes(sums, starts[long], firsts[begin[long] + STEM]) ^ _STEM_KEY)
    texts = np.searchsorted(offsets, starts, "right") - 1
    return np.concatenate((texts, texts[long])), np.concatenate((span_hashes(sums, starts, ends), stems))


def _counted(groups: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct (group, term) once, in order, with its number of occurrences."""
    order = np.lexsort((terms, groups))
    groups, terms = groups[order], terms[order]
    first = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]) | (terms[1:] != terms[:-1]))[:len(terms)])
    return groups[first], terms[first], np.diff(np.append(first, len(terms)))


def _known_terms(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the texts with each text's terms of the vocabulary (by place) and their counts."""
    data, offsets = text_bytes(texts)
    known = SortedHashes(vocabulary)
    for a, b in slices(offsets):
        for i in range(a, b, TEXTS):
            j = min(i + TEXTS, b)
            of, keys = term_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            places = known.find(keys)
            held, counts = np.unique((of << 32 | places)[places >= 0], return_counts=True)
            yield i, j, held >> 32, held & 0xFFFFFFFF, counts


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors, in blocks for common terms and inverted lists for the others."""

    def __init__(self, ids: list, labels: np.ndarray, votes: np.ndarray, vocabulary: np.ndarray, weights: np.ndarray,
                 sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, share: float, settings: Settings):
        """``vocabulary`` has the sorted hashes of all terms. One example after another holds ``sizes`` terms, by their places in it.

        Blocks and lists are made where texts are judged, so the driver neither holds nor sends them.
        """
        self.share, self.settings, self.vocabulary, self.weights = share, settings, vocabulary, weights
        self.ids, self.labels, self.votes = ids, labels, votes
        self.given = tuple(a.astype(np.int32, copy=False) for a in (sizes, terms, counts))

    def _arrange(self) -> None:
        """Order the examples and build their blocks and lists from the terms given."""
        sizes, terms, counts = self.given
        self.given, ids = None, self.ids
        ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
        parts = list(slices(ends, CELLS))
        # Examples with the same strongest term stand together, which keeps a block's maxima low.
        strongest = np.zeros(len(ids), np.int64)
        values = np.empty(len(terms), np.float32)
        for a, b in parts:
            cells = slice(ends[a], ends[b])
            of, exact = np.repeat(np.arange(b - a), sizes[a:b]), (1 + np.log(counts[cells])) * self.weights[terms[cells]]
            exact /= np.sqrt(np.bincount(of, exact ** 2, b - a))[of]
            by_value = np.argsort(exact, kind="stable")
            strongest[a + of[by_value]] = terms[cells][by_value]
            values[cells] = exact
        del counts
        order = np.lexsort((np.arange(len(ids)), strongest))
        self.ids, self.labels, self.votes = [ids[i] for i in order], self.labels[order], self.votes[order]
        self.rank = order  # among equally near examples the first given comes first
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        held = np.zeros(len(self.vocabulary), np.int64)
        for a, b in parts:
            np.add.at(held, terms[ends[a]:ends[b]], 1)
        common = np.sort(np.argsort(-held, kind="stable")[:COMMON])
        self.column = np.full(len(self.vocabulary), -1, np.int32)  # of each common term
        self.column[common] = np.arange(len(common))
        held[common] = 0
        self.ends = np.append(0, np.cumsum(held))
        blocks = -(-len(ids) // BLOCK)
        self.common = np.zeros((blocks * BLOCK, len(common)), np.float32)  # examples that fill the last block have no terms
        self.examples, self.values = np.empty(self.ends[-1], np.int32), np.empty(self.ends[-1], np.float32)
        free = self.ends[:-1].copy()  # where the next example of each list goes
        for a, b in parts:
            cells = slice(ends[a], ends[b])
            of, term, value = np.repeat(place[a:b], sizes[a:b]), terms[cells], values[cells]
            column = self.column[term]
            dense = column >= 0
            self.common[of[dense], column[dense]] = value[dense]
            by_term = np.flatnonzero(~dense)
            by_term = by_term[np.argsort(term[by_term], kind="stable")]
            listed, size = np.unique(term[by_term], return_counts=True)
            at = spans(free[listed], size)
            self.examples[at], self.values[at] = of[by_term], value[by_term]
            free[listed] += size
        self.most = self.common.reshape(blocks, BLOCK, len(common)).max(axis=1)

    def cosines(self, n: int, of: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Cosines of ``n`` texts with all examples; those that cannot be among the nearest may lack common terms."""
        values = (1 + np.log(counts)) * self.weights[terms]
        values = (values / np.sqrt(np.bincount(of, values ** 2, n))[of]).astype(np.float32)
        column = self.column[terms]
        dense = column >= 0
        texts = np.zeros((n, self.common.shape[1]), np.float32)
        texts[of[dense], column[dense]] = values[dense]
        of, terms, values = of[~dense], terms[~dense], values[~dense]
        size = self.ends[terms + 1] - self.ends[terms]
        width = len(self.common)
        found = np.empty((n, width), np.float32)
        firsts = np.searchsorted(of, np.arange(n + 1))  # texts are in order
        for a, b in slices(np.append(0, np.cumsum(size))[firsts], CELLS):
            part = slice(firsts[a], firsts[b])
            at = spans(self.ends[terms[part]], size[part])
            cells = np.repeat((of[part] - a) * width, size[part]) + self.examples[at]
            found[a:b] = np.bincount(cells, np.repeat(values[part], size[part]) * self.values[at], (b - a) * width).reshape(b - a, -1)

        k = min(self.settings.neighbours, len(self.ids))
        blocks = found.reshape(n, -1, BLOCK)
        bound = blocks.max(axis=2) + texts @ self.most.T + 1e-5
        first = np.argsort(-bound, axis=1)[:, :-(-k // BLOCK) + 1]
        wanted = np.zeros(bound.shape, bool)
        np.put_along_axis(wanted, first, True, 1)
        self._add_common(texts, blocks, wanted)
        best = np.partition(np.take_along_axis(blocks, first[:, :, None], 1).reshape(n, -1), -k, axis=1)[:, -k]  # k examples reach it
        wanted = ~wanted & (bound >= best[:, None])
        many = np.flatnonzero(wanted.mean(axis=1) > MANY)
        wanted[many] = False
        self._add_common(texts, blocks, wanted)
        more = (texts[many] @ self.common.T).reshape(len(many), *blocks.shape[1:])
        np.put_along_axis(more, first[many][:, :, None], 0, 1)  # these have been added
        blocks[many] += more
        return found[:, :len(self.ids)]

    def _add_common(self, texts: np.ndarray, blocks: np.ndarray, wanted: np.ndarray) -> None:
        """Add what common terms contribute to the cosines of texts with the blocks that they want."""
        for b in np.flatnonzero(wanted.any(axis=0)):
            rows = np.flatnonzero(wanted[:, b])
            blocks[rows, b] += texts[rows] @ self.common[b * BLOCK:(b + 1) * BLOCK].T

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list[list]]:
        """Probability of the label for each text, and the ids of its three nearest examples."""
        scores, evidence = np.full(len(texts), float(self.share)), [[] for _ in range(len(texts))]
        k, prior = min(self.settings.neighbours, len(self.ids)), self.settings.prior_weight
        if self.given is not None:
            self._arrange()
        for i, j, of, terms, counts in _known_terms(texts, self.vocabulary) if k else ():
            if not len(of):
                continue
            cosines = self.cosines(j - i, of, terms, counts)
            least = np.maximum(np.partition(cosines, -k, axis=1)[:, -k], 1e-12)
            for n in np.unique(of):
                near = np.flatnonzero(cosines[n] >= least[n])
                near = near[np.lexsort((self.rank[near], -cosines[n][near]))][:k]
                votes = self.votes[near] / (1.1 - cosines[n][near].astype(float))
                scores[i + n] = (votes @ self.labels[near] + prior * self.share) / (votes.sum() + prior)
                evidence[i + n] = [self.ids[e] for e in near[:3]]
        return scores, evidence

    def score(self, text: str | None) -> tuple[float, list]:
        """Probability of the label for one text and the ids of its three nearest examples."""
        scores, evidence = self.judge(pa.array([text], pa.string()))
        return float(scores[0]), evidence[0]


def _evidence(toxic: np.ndarray, clean: np.ndarray, n: dict[int, int]) -> np.ndarray:
    """Log-likelihood ratio of each term: how surely its texts carry one label more often than others do."""
    total, held, out = n[0] + n[1], toxic + clean, np.zeros(len(toxic))
    for label, seen in ((1, toxic), (0, clean)):
        for hits, size in ((seen, held), (n[label] - seen, total - held)):
            out += 2 * hits * np.log(np.maximum(hits, 1) * total / (np.maximum(size, 1) * n[label]))
    return out


def fit(docs: DataFrame, labels: DataFrame, learn: Column, settings: Settings = Settings()) -> ExampleIndex:
    """Index a bounded sample of the labelled documents where ``learn`` (of ``doc_id``) holds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Of each label, the
    ``examples_per_label`` documents with the smallest hash of their id are taken.
    """
    known = labels.where(learn & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.examples_per_label)
              for label in (1, 0)]
    # At most twice examples_per_label ids.
    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.min("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(3))
            cells: list[tuple[bytes, bytes]] = []
            for i, j in slices(offsets):
                of, terms, counts = _counted(*term_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))
                ends = np.searchsorted(of, np.arange(j - i + 1))
                cells += [(terms[a:b].tobytes(), counts[a:b].astype(np.int32).tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array([c[n] for c in cells], pa.binary()) for n in (0, 1))],
                                             ["doc_id", "toxic", "text_key", "terms", "counts"])

    rows = sample.select(F.col("doc_id").cast("string"), F.col("toxic").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        count, "doc_id string, toxic long, text_key long, terms binary, counts binary").toArrow().sort_by("doc_id")
    ids, flags = rows["doc_id"].to_pylist(), rows["toxic"].to_numpy()
    sizes = {label: int((flags == label).sum()) for label in (0, 1)}
    none = np.empty(0, np.int64)
    if not all(sizes.values()):
        return ExampleIndex([], none, none, none.astype(np.uint64), none.astype(float), none, none, none, share, settings)
    keys = rows["text_key"].to_numpy()
    counts = text_bytes(rows["counts"])[0].view(np.int32)
    hashes, ends = text_bytes(rows["terms"])
    del rows
    hashes, lengths = hashes.view(np.uint64), np.diff(ends) // 8
    vocabulary = np.unique(hashes)
    terms = np.empty(len(hashes), np.int32)
    for i in range(0, len(hashes), CELLS):
        terms[i:i + CELLS] = np.searchsorted(vocabulary, hashes[i:i + CELLS])
    del hashes
    of = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
    # Copies of a text are one piece of evidence.
    once = np.zeros(len(ids), bool)
    once[np.unique(np.stack((keys, flags)), axis=1, return_index=True)[1]] = True
    seen = [np.bincount(terms[once[of] & (flags[of] == label)], minlength=len(vocabulary)) for label in (0, 1)]
    evidence = _evidence(seen[1], seen[0], {label: int((once & (flags == label)).sum()) for label in (0, 1)})
    weights = document_weights(docs, vocabulary) * np.clip(evidence / settings.min_evidence, settings.faint, 1)
    # A label's examples stand for all its labelled documents.
    votes = np.where(flags == 1, share / sizes[1], (1 - share) / sizes[0]) * len(ids)
    return ExampleIndex(ids, flags.astype(float), votes, vocabulary, weights, lengths, terms, counts, share, settings)


def document_weights(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each term, counted over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary) + 1, np.int64)  # the last one counts documents
        for batch in batches:
            held[-1] += len(batch)
            for _, _, _, terms, _ in _known_terms(batch.column(0), vocabulary):
                np.add.at(held, terms, 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["term", "n"])

    counts = docs.select("text").mapInArrow(releasing(count), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(vocabulary) + 1)
    held[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return np.log((1 + held[-1]) / (1 + held[:-1])) + 1


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``docs`` as ``row`` with ``score`` (0 to 1), ``predicted`` (from 0.5 on) and ``evidence``.

    ``evidence`` holds the ids of up to three nearest examples. Null and empty
    texts, and texts without a term of the examples, get the label's share among the
    labelled documents. Without labels of both kinds every text does. Repeated
    rows stay; an empty table gives an empty result.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = index.judge(pc.struct_field(batch.column(0), "text"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                                              pa.array(evidence, pa.list_(pa.string()))], ["row", "score", "predicted", "evidence"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(releasing(judge), f"row {rows.schema['row'].dataType.simpleString()}, score double, predicted int, evidence array<string>")
