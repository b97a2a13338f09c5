"""Document fingerprints that survive partial edits (I-Match with randomised lexicons).

A document keeps its terms whose inverse document frequency lies within a band:
very common terms say nothing about a text, very rare ones seldom meet again.
The lexicon is dealt at random into subsets; a document's terms of one subset,
sorted, are hashed together. An edit changes the hashes of the subsets that it
touches and leaves the others, so the share of equal hashes tells how alike two
texts are.

A subset should hold one or two terms of a document, whatever its length. So the
lexicon is dealt into 2, 4, 8, ... subsets, a fingerprint uses the two deals that
fit its number of terms, and texts of similar length share at least one of them.

Some texts have hardly a term in the band, such as those with so many copies that
all their words are common. So a fingerprint has a second part over all terms, and
two texts are compared by that part where the band says too little about either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[^\p{L}\p{N}]+"
SUBSETS = 32  # hashes per deal
HEX = 4       # hexadecimal digits per hash
EMPTY = "-" * HEX
PART = 2 + 2 * SUBSETS * HEX  # characters of either part of a fingerprint: the number of its first deal and two deals
FEW = 3       # texts with fewer than 2^FEW terms in the band are compared by all their terms
# The lexicon is looked up by hash in a table of this many marks. Other terms that meet a mark count as in the band.
LEXICON_SLOTS = 1 << 20


def term_hashes(text: Column) -> Column:
    """Distinct hashes of the lower-cased words of a text, without punctuation."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, min_share: float = 0.001, max_share: float = 0.05) -> list[int]:
    """Hashes of the terms that between ``min_share`` and ``max_share`` of all documents hold.

    As inverse document frequencies the band runs from -ln(max_share) to
    -ln(min_share), 3 to 6.9 by default. At most (mean number of distinct terms
    in a document) / ``min_share`` terms can reach the lower share, so the list
    stays small for any number of documents.
    """
    total = docs.count()
    counts = docs.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
    band = counts.where((F.col("count") >= max(2.0, total * min_share)) & (F.col("count") <= max(2.0, total * max_share)))
    return sorted(row.term for row in band.select("term").toLocalIterator())


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever this stands."""
    return F.transform(F.array(value), use)[0]


def _hashes(terms: Column, deal: Column) -> Column:
    """The hashes of the first subsets of a deal into 2^deal, joined."""
    subsets = F.call_function("shiftleft", F.lit(1).cast("long"), deal)
    numbered = F.transform(terms, lambda term: F.struct(
        F.pmod(F.shiftrightunsigned(term, 24), subsets).alias("subset"), term.alias("term")))

    def code(members: Column) -> Column:
        digits = F.lpad(F.hex(F.pmod(F.xxhash64(members), F.lit(16 ** HEX))), HEX, "0")
        return F.when(F.size(members) == 0, EMPTY).otherwise(digits)

    def join(chosen: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda number: _let(
            F.filter(chosen, lambda member: member["subset"] == number), code)), "")

    return _let(F.array_sort(F.filter(numbered, lambda member: member["subset"] < SUBSETS)), join)


def with_fingerprints(docs: DataFrame, columns: dict[str, str], terms: Sequence[int]) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text to fingerprint names.

    Its first part stands for the terms in the band, the second for all terms.
    Null and wordless texts share one fingerprint; equal texts always have equal ones.
    """
    marks = bytearray(LEXICON_SLOTS)
    for term in terms:
        marks[term % LEXICON_SLOTS] = 1
    in_band = lambda term: F.substring(F.lit(marks), F.pmod(term, F.lit(LEXICON_SLOTS)).cast("int") + 1, F.lit(1)) == F.lit(b"\x01")

    def fingerprint(kept: Column) -> Column:
        deal = F.floor(F.log2(F.greatest(F.size(kept), F.lit(1)))).cast("int")
        return F.concat(F.lpad(deal.cast("string"), 2, "0"), _hashes(kept, deal), _hashes(kept, deal + 1))

    # All texts of a row go through the same expressions, so that the lexicon stands in the plan once.
    return (docs.withColumn("__all", F.transform(F.array(*columns), term_hashes))
            .withColumn("__band", F.transform("__all", lambda every: F.filter(every, in_band)))
            .withColumn("__prints", F.transform(F.concat("__band", "__all"), fingerprint))
            .select("*", *[F.concat(F.col("__prints")[i], F.col("__prints")[i + len(columns)]).alias(name)
                           for i, name in enumerate(columns.values())])
            .drop("__all", "__band", "__prints"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among the subsets that either text has terms in, 0 to 1.

    Both texts are compared by their terms in the band, or both by all their terms
    if either has few in the band or one has many times those of the other.
    """
    half = SUBSETS * HEX
    deal = lambda fingerprint: F.substring(fingerprint, 1, 2).cast("int")
    part = lambda fingerprint, which: F.substring(fingerprint, 3 + which * half, half)
    by_band = (F.least(deal(one), deal(other)) >= FEW) & (F.abs(deal(other) - deal(one)) <= 1)
    same = one == other
    one, other = (F.when(by_band, F.substring(text, 1, PART)).otherwise(F.substring(text, 1 + PART, PART)) for text in (one, other))
    shift = deal(other) - deal(one)
    left = F.when(shift == 0, F.substring(one, 3, 2 * half)).when(shift == 1, part(one, 1)).when(shift == -1, part(one, 0))
    right = F.when(shift == 0, F.substring(other, 3, 2 * half)).when(shift == 1, part(other, 0)).when(shift == -1, part(other, 1))
    codes = lambda text: F.regexp_extract_all(text, F.lit(f"(.{{{HEX}}})"), F.lit(1))
    pairs = F.filter(F.arrays_zip(codes(left).alias("a"), codes(right).alias("b")), lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(same, 1.0).when(F.abs(shift) > 1, 0.0) \
        .otherwise(F.coalesce(F.try_divide(equal, F.size(pairs)), F.lit(0.0)))


def fingerprint_documents(docs: DataFrame, edited: str = "edited_text", other: str = "next_text") -> DataFrame:
    """Fingerprints of documents and of their edited texts, with likenesses.

    ``docs`` has ``doc_id``, ``text`` and the two named text columns, an edited
    version and another document's text. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. Nulls count as empty texts, repeated rows stay, an empty
    table gives an empty result, and other columns are ignored.
    """
    terms = lexicon(docs)
    rows = docs.select("doc_id", "text", F.col(edited).alias("edited"), F.col(other).alias("other"))
    rows = with_fingerprints(rows, {"text": "fingerprint", "edited": "edited_fingerprint", "other": "other_fingerprint"}, terms)
    return rows.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("other_fingerprint")).alias("near_next"))
