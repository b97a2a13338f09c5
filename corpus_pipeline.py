"""From raw documents to token sequences: the corpus operators, one after another.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again before the next one. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis.llm.jaccard_join import without_near_duplicates
from fiscalis.llm.piece_encoding import encode_documents
from fiscalis.llm.source_mix import mixed_documents
from fiscalis.llm.suffix_dedup import deduplicated_documents
from fiscalis.llm.toxicity import fit, score_toxicity
from fiscalis.sources.tables import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that look like those labelled toxic."""
    index = fit(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return score_toxicity(docs, index).where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere in the corpus."""
    return deduplicated_documents(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of the mix; the vocabulary lies in the folder TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_targets),
    ("token sequences", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
