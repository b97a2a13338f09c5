"""Suffix arrays by induced sorting, on numpy arrays.

Suffixes that are smaller than their right neighbour are S, the others L. An S
suffix after an L one is leftmost-smaller (LMS). Once the LMS suffixes are in
order, one pass over the buckets of first characters induces the L suffixes and
one pass back the S suffixes. Both passes handle a whole bucket at a time.
"""

from __future__ import annotations

import numpy as np

from fiscalis.llm import words as W


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the one that starts a character later."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = text[change + 1] > text[change]
    runs = np.diff(np.concatenate(([-1], change, [n - 1])))
    smaller = np.repeat(np.append(rising, False), runs)
    smaller[-1] = True  # the last suffix is the terminator
    return smaller


class _Buckets:
    """Suffixes by first character, in the order in which they come."""

    def __init__(self, size: int):
        self.parts: list[list[np.ndarray]] = [[] for _ in range(size)]

    def add(self, suffixes: np.ndarray, first: np.ndarray) -> None:
        order = np.argsort(first, kind="stable")
        suffixes, first = suffixes[order], first[order]
        ends = np.append(np.flatnonzero(first[1:] != first[:-1]) + 1, len(first))
        start = 0
        for end in ends.tolist():
            if end > start:
                self.parts[first[start]].append(suffixes[start:end])
            start = end

    def take(self, character: int) -> np.ndarray:
        parts = self.parts[character]
        return np.concatenate(parts) if parts else np.empty(0, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: _Buckets, want: bool, reverse: bool) -> _Buckets:
    """Suffixes of one type, each placed when its right neighbour is met in order."""
    size = len(seeds.parts)
    out = _Buckets(size)
    step = -1 if reverse else 1
    for character in (range(size - 1, -1, -1) if reverse else range(size)):
        met, wave = 0, None
        while True:  # suffixes that join the bucket while it is read
            parts = out.parts[character][met:]
            if not parts:
                break
            met += len(parts)
            wave = np.concatenate(parts)
            _extend(text, smaller, wave, want, out)
        _extend(text, smaller, seeds.take(character)[::step], want, out)
    return out


def _extend(text: np.ndarray, smaller: np.ndarray, suffixes: np.ndarray, want: bool, out: _Buckets) -> None:
    left = suffixes[suffixes > 0] - 1
    left = left[smaller[left] == want]
    if len(left):
        out.add(left, text[left])


def _order_from(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in the order induced by ``lms``, leftmost-smaller suffixes in their order."""
    seeds = _Buckets(size)
    seeds.add(lms, text[lms])
    larger = _induce(text, smaller, seeds, False, False)
    backwards = _Buckets(size)
    for character in range(size):
        backwards.parts[character] = [larger.take(character)]
    small = _induce(text, smaller, backwards, True, True)
    small.parts[0] = [np.array([len(text) - 1])]
    return np.concatenate([x for c in range(size) for x in (larger.take(c), small.take(c)[::-1])])


def suffix_array(text: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order of their first ``depth`` characters at least.

    ``text`` holds characters below ``size`` and ends with the only 0.
    """
    smaller = smaller_than_next(text)
    is_lms = smaller & np.append(False, ~smaller[:-1])
    lms = np.flatnonzero(is_lms)
    # Induced from unsorted seeds, LMS suffixes come out in order of their substrings up to the next LMS.
    order = _order_from(text, smaller, lms, size)
    order = order[is_lms[order]]
    number = np.empty(len(text), np.int64)
    number[lms] = np.arange(len(lms))
    order = number[order]
    ends = np.minimum(np.append(lms[1:], len(text) - 1) + 1, len(text))
    content = W.span_hashes(_sums(text), lms, ends)
    # A name is the place of the first of its equals, so that equals can be told apart without touching others.
    names = np.empty(len(lms), np.int64)
    first = np.append(True, content[order[1:]] != content[order[:-1]])[:len(order)]
    names[order] = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    alike = _alike(order, first)
    reach = 1
    while len(alike) and reach <= depth:  # names of 1, 2, 4, ... substrings in a row
        after = alike + reach
        after = np.where(after < len(lms), names[np.minimum(after, len(lms) - 1)], -1)
        by_pair = np.lexsort((after, names[alike]))
        alike, after = alike[by_pair], after[by_pair]
        old = names[alike]
        new_name = np.append(True, old[1:] != old[:-1])
        first = new_name | np.append(True, after[1:] != after[:-1])
        places = np.arange(len(alike))
        names[alike] = old + places - np.maximum.accumulate(np.where(new_name, places, 0)) \
            - (places - np.maximum.accumulate(np.where(first, places, 0)))
        alike = _alike(alike, first)
        reach *= 2
    return _order_from(text, smaller, lms[np.argsort(names, kind="stable")], size)


def _alike(order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Those of ``order`` that share their name with a neighbour; ``first`` marks where names begin."""
    return order[~(first & np.append(first[1:], True))[:len(order)]]


def _sums(text: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(W.mix(text.astype(np.uint64) + np.uint64(1)) * W.powers(len(text))[0], out=sums[1:])
    return sums


def repeats_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Per suffix in text order, whether it shares ``length`` characters with the one before it in ``order``.

    These are the permuted common prefixes, cut at the only length that matters.
    """
    fits = order + length <= len(text)
    hashes = np.zeros(len(order), np.uint64)
    starts = order[fits]
    hashes[fits] = W.span_hashes(_sums(text), starts, starts + length)
    same = np.zeros(len(text), bool)
    same[order[1:]] = (hashes[1:] == hashes[:-1]) & fits[1:] & fits[:-1]
    return same
