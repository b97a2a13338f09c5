"""Judge web addresses by rules and, where none fits, by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
                 Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))

# Words that mark unwanted sites: gambling, pills, sex, pirated or harmful software, tracking, dubious money.
UNWANTED_WORDS = (
    "casino", "poker", "betting", "bets", "jackpot", "slots", "roulette", "lottery", "viagra", "cialis", "pills", "pharma",
    "porn", "xxx", "sex", "adult", "escort", "nude", "camgirls", "warez", "keygen", "cracked", "torrent", "malware",
    "phishing", "spam", "adserver", "ads", "tracker", "clickbait", "popunder", "payday", "loans", "replica", "getrich", "giveaway")
# Everyday words, as ordinary sites use them: places, learning, work, home, food, nature, leisure, public life.
ORDINARY_WORDS = (
    "village", "harbour", "island", "mountain", "valley", "street", "market", "castle", "bridge", "airport", "station", "region",
    "school", "college", "library", "science", "chemistry", "biology", "history", "grammar", "dictionary", "lessons", "research", "students",
    "carpenter", "plumber", "dentist", "lawyer", "farmer", "engineer", "builders", "tailor", "printing", "software", "computer", "network",
    "kitchen", "furniture", "garden", "window", "family", "children", "wedding", "clothing", "repair", "cleaning", "pottery", "candles",
    "bread", "cheese", "coffee", "cooking", "recipes", "vegetables", "restaurant", "brewery", "chocolate", "honey", "orchard", "vineyard",
    "forest", "river", "ocean", "weather", "climate", "animals", "horses", "birds", "flowers", "insects", "energy", "geology",
    "music", "cinema", "theatre", "painting", "museum", "novels", "poetry", "photo", "football", "cycling", "swimming", "chess",
    "hiking", "travel", "camping", "sailing", "railways", "council", "parliament", "justice", "hospital", "charity", "church", "police",
    "journal", "magazine", "newspaper", "radio", "letters", "archive", "report", "statistics", "health", "safety", "postal", "housing")
# Words that stand beside either kind and so say nothing.
COMPANIONS = ("best", "free", "online", "my", "the", "world", "city", "shop", "hot", "cheap", "club", "home", "top", "live", "group",
              "daily", "super", "link", "page", "farm", "royal", "web", "center")
SITES = (".example", ".example.com", ".example.net", ".example.org")
PATHS = ("/", "/en/12", "/fr/345.html", "/es/678?page=2", "/de/90/", "/index.php", "/2021/05/a-title")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of labelled addresses: ``url``, ``label`` (1 unwanted, 0 ordinary).

    Both kinds are built alike, each word in turn as first and last part of a
    host and in a path, so that only the words tell them apart. Ordinary words
    are three times as many: an address that shows nothing known is ordinary.
    """
    rows = []
    for label, words in ((1.0, UNWANTED_WORDS), (0.0, ORDINARY_WORDS)):
        for i, word in enumerate(words):
            one, other = COMPANIONS[i % len(COMPANIONS)], COMPANIONS[(7 * i + 3) % len(COMPANIONS)]
            site, path = SITES[i % len(SITES)], PATHS[i % len(PATHS)]
            rows += [(f"http://{host}{site}{rest}", label) for host, rest in (
                (f"{word}-{one}", path), (f"www.{other}{word}", path), (f"{other}-{word}", path), (one, f"/{word}/{i}"))]
    return spark.createDataFrame(rows, "url string, label double")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(text: Column, mark: str, sizes: Sequence[int]) -> Column:
    """All n-grams of the framed text, found in one walk over it for each size."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    grams = F.concat(*[F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in sizes])
    return F.transform(F.array_distinct(grams), lambda gram: F.concat(F.lit(mark), gram))


def with_features(urls: DataFrame, sizes: Sequence[int] = (2, 3, 4)) -> DataFrame:
    """Add ``host``, ``path`` and ``grams``, the character n-grams of both with a mark for each."""
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    return parts.withColumn("grams", F.concat(_ngrams(F.col("host"), "h:", sizes), _ngrams(F.col("path"), "p:", sizes)))


def train(labelled: DataFrame, buckets: int = 1 << 16, regularisation: float = 0.01) -> PipelineModel:
    """Fit the classifier on ``labelled`` (``url``, ``label`` 0 or 1, 1 for unwanted)."""
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True)
    regression = LogisticRegression(regParam=regularisation, maxIter=50)
    data = with_features(labelled)
    return PipelineModel([hashing, regression.fit(hashing.transform(data))])


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (verdict, name); null if none does."""
    fitting = F.lit(None).cast("struct<verdict:string,name:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):  # the longest comes last and wins
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fitting = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).alias("name"))).otherwise(fitting)
    return fitting


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Allow or block each page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``unwanted``.

    ``unwanted`` is the classifier's probability; it decides (from 0.5 on) where
    no rule fits. A null address, or one without ``://``, has an empty host and
    path and is judged by the classifier too. Repeated rows stay, an empty table gives
    an empty result, and columns other than ``page_id`` and ``url`` are ignored.
    """
    model = train(labelled_urls(pages.sparkSession) if labelled is None else labelled)
    scored = model.transform(with_features(pages.select("page_id", "url")))
    unwanted = F.element_at(vector_to_array("probability"), 2)
    judged = scored.select("page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("fit"),
                           unwanted.alias("unwanted"))
    learned = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.name").alias("rule"),
                         F.coalesce("fit.verdict", learned).alias("verdict"), "unwanted")
