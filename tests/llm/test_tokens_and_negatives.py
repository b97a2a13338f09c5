"""Token counts, tokenizer alignment and hard negatives against plain computations on made-up rows, odd ones included."""

import hashlib
import math
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from fiscalis.llm import hard_negatives, token_alignment, token_count

DOCS = "doc_id long, text string, n_tokens string, block long"  # the last two clash with working columns


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def bpe():
    return vocabulary("byte_bpe_50k.json")


def made_texts():
    """Made-up texts of odd characters, spaces, special strings and unbroken runs."""
    chance = random.Random(4)
    parts = ["the", " ", "  ", "\n", "a", "b", "ing", "'s", "1", "23", "é", "中", "🙂", "\t", " ", " ", "\x85", "\x1c", "Qz", "=", "--", "<|", "ab ", "▁"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(1, 60))) for _ in range(300)]
    return texts + ["", " ", "   ", " \n ", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|> ", "<s> a </s>", "y" * 900, "word " * 400, "x  y" * 300, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate(made_texts())]
    rows += [rows[3], rows[-3], (None, "no id", None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_token_counts_equal_the_library(docs, bpe):
    library = tokenizers.Tokenizer.from_file(bpe)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for chunk in (token_count.CHUNK, 17):  # the second cuts most texts, also inside words and spaces
        got = token_count.count_tokens(docs, bpe, chunk)
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == want
    assert token_count.count_tokens(docs.limit(0), bpe).count() == 0


def test_chunk_maps_compose_in_any_grouping(bpe):
    library, count = tokenizers.Tokenizer.from_file(bpe), token_count.counter(bpe).count
    chance = random.Random(1)
    for text in filter(None, made_texts()):
        if "<|endoftext|>" in text:
            continue
        cuts = [0, *sorted(chance.choices(range(len(text) + 1), k=4)), len(text)]
        maps = [token_count.chunk_map(text[a:b], count) for a, b in zip(cuts, cuts[1:])]
        join = lambda a, b: token_count.compose(a, b, count)
        from_left, from_right = reduce(join, maps), reduce(lambda b, a: join(a, b), reversed(maps))
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert token_count.total(from_left, count) == token_count.total(from_right, count) == want


def plain_alignment(rows, bpe, model_file):
    """Tokens, groups and links of each text by walking over both lists of ends."""
    a, b = tokenizers.Tokenizer.from_file(bpe), sentencepiece.SentencePieceProcessor(model_file=model_file)
    a.encode_special_tokens = True
    a_bytes = token_alignment.BytePieces(bpe).bytes
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, pairs = [], Counter()
    for doc_id, text in rows:
        cut = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        data = [[a_bytes[i] for i in cut[0]], [piece(i) for i in cut[1]]]
        if not text or not b"".join(data[0]) == b"".join(data[1]) == (" " + text).encode():
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in data]
        links = [(x, y) for x, e, s in zip(cut[0], ends[0], [0, *ends[0]]) for y, f, t in zip(cut[1], ends[1], [0, *ends[1]]) if t < e and s < f]
        stops = sorted(set(ends[0]) & set(ends[1]))
        inside = lambda side, s, e: ",".join(str(i) for i, f in zip(cut[side], ends[side]) if s < f <= e)
        groups = ";".join(f"{inside(0, s, e)}|{inside(1, s, e)}" for s, e in zip([0, *stops], stops))
        pairs.update(links)
        found.append((doc_id, len(cut[0]), len(cut[1]), len(stops), links, hashlib.sha256(groups.encode()).hexdigest()))
    top = Counter()
    for (_, y), n in pairs.items():
        top[y] = max(top[y], n)
    return Counter((i, n, m, g, len(links), sum(pairs[p] == top[p[1]] for p in links), sum(pairs[p] for p in links), digest)
                   for i, n, m, g, links, digest in found)


def test_alignment_equals_a_walk_over_both_token_lists(docs, bpe, monkeypatch):
    model = vocabulary("piece_bpe_32k.model")
    got = token_alignment.align_tokenizers(docs, bpe, model)
    want = plain_alignment([(r.doc_id, r.text) for r in docs.collect()], bpe, model)
    assert Counter(tuple(r) for r in got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()) == want
    assert token_alignment.align_tokenizers(docs.limit(0), bpe, model).count() == 0


@pytest.mark.parametrize("joined", [2, 500])
def test_words_are_encoded_together_as_they_are_alone(bpe, monkeypatch, joined):
    monkeypatch.setattr(token_alignment, "JOINED", joined)
    words = [" a", " more", "  words", " ends\n", " \u2581mark", " it's", " \u00e9t\u00e9", " ", " 1\u00a0000", " \t", " <|endoftext|>"] + [f" w{i}" for i in range(600)]
    lengths = np.array([len(w.encode()) for w in words])
    open_end = np.array([w[-1].isspace() for w in words])
    for tokenizer in (token_alignment.BytePieces(bpe), token_alignment.SentencePieces(vocabulary("piece_bpe_32k.model"))):
        want, calls = tokenizer.encode(words), []
        monkeypatch.setattr(tokenizer, "encode", lambda texts, encode=tokenizer.encode: calls.extend(texts) or encode(texts))
        tokens, counts = token_alignment.encode_words(tokenizer, words, lengths, open_end)
        assert [x.tolist() for x in np.split(tokens, np.cumsum(counts)[:-1])] == want
        assert joined == 2 or len(calls) < len(words)


def test_gallop_finds_the_first_value_that_reaches():
    chance = np.random.default_rng(2)
    within = np.sort(chance.integers(0, 500, 300))
    sought = np.sort(chance.integers(0, within[-1] + 1, 80))
    want = np.searchsorted(within, sought)
    for start in (np.zeros(80, np.int64), np.maximum(want - chance.integers(0, 20, 80), 0)):
        assert (token_alignment.gallop(sought, within, start) == want).all()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(4)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = [k.tobytes() for k in hard_negatives.hilbert_keys(grid, 2)]
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == len(grid) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def made_vectors():
    """Made-up vectors in loose groups, with copies, other lengths and damaged ones."""
    chance = random.Random(6)
    centres = [[chance.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + chance.gauss(0, 0.4) for c in chance.choice(centres)], chance.randrange(3), "clash") for i in range(400)]
    rows += [(i, rows[7][1], i % 2, None) for i in range(400, 460)]
    return rows + [(460, None, 1, None), (470, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, None), (480, [float("nan")] * 6, 1, None), (490, [math.inf] * 6, 0, None),
                   (500, [0.5] * 6, None, None), (510, [0.0] * 6, 1, None), (520, [0.7, 0.7], 2, None), (530, [], 2, None), (None, [0.1] * 6, 1, None)]


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, small):
    if small:  # many blocks, pages and packs
        for name, size in (("BLOCK", 16), ("PAGE", 4), ("PACK", 8)):
            monkeypatch.setattr(hard_negatives, name, size)
    rows = spark.createDataFrame(made_vectors(), "vec_id long, embedding array<double>, label int, rank string")
    got = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    usable = [(i, l, [math.floor(x * 256) for x in v] + [0] * (6 - len(v))) for i, v, l, _ in made_vectors()
              if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for a, label, v in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, l, w in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:3]:
            fits = [(-s, i) for s, i, l in scored if l != label and 30 * -p <= 100 * -s <= 90 * -p][:4]
            want += [(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits, 1)]
    assert want and sorted(tuple(r) for r in got.collect()) == sorted(want)
    if small:
        assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
        assert hard_negatives.hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0
