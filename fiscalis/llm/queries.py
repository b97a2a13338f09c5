"""The jobs of this package over a folder of tables, one ``<table>.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalis.llm.backoff_lm import score_texts
from fiscalis.llm.jaccard_join import near_duplicates
from fiscalis.llm.piece_encoding import encode_documents
from fiscalis.llm.posting_ann import nearest_neighbours
from fiscalis.llm.source_mix import mix_sources
from fiscalis.llm.suffix_dedup import removal_report
from fiscalis.llm.token_alignment import align_tokenizers
from fiscalis.llm.token_count import count_tokens
from fiscalis.llm.toxicity import fit, score_toxicity
from fiscalis.llm.url_filter import judge_urls
from fiscalis.sources.tables import read_table


def fold(folds: int = 5) -> Column:
    """A document's fold for held-out evaluation, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    return mix_sources(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "epochs", "part")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address."""
    return judge_urls(read_table(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents with their near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that repeat in the corpus."""
    return removal_report(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model learned from those outside fold 1."""
    scores = score_texts(read_table(spark, tables_dir, "documents"), fold() != 1)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labels outside fold 0."""
    docs = read_table(spark, tables_dir, "documents")
    index = fit(docs, read_table(spark, tables_dir, "labels"), fold() != 0)
    scores = score_toxicity(docs.select("doc_id", "text"), index).select("row.doc_id", "score", "predicted", "evidence")
    return scores.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score", "predicted", "evidence")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_ids(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece tokens of all documents; the model lies in the folder TOKENIZER_DIR unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, tables_dir, "documents"), model_file)


def token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they are more than ``limit``; the vocabulary lies in the folder TOKENIZER_DIR."""
    docs = read_table(spark, tables_dir, "documents")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) \
        .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens overlap in every document; both vocabularies lie in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, tables_dir, "documents"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
