"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes what a
stage returns and reads it back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.llm import bpe, line_dedup, mixing, quality_model, simhash
from prepforge.llm.queries import tokenizer_file
from prepforge.llm.tables import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is unlike that of well-rated ones."""
    labels = read_table(spark, tables_dir, "labels")
    good = "quality = 1 and toxic = 0"
    rejected = stored(quality_model.judge(docs, labels.where(good), labels.where(f"not ({good})")).where("not keep").select("doc_id"), "pipeline-rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of lines that stood earlier; n_chars follows the shorter text."""
    shorter = line_dedup.drop_repeated_lines(docs)
    size = F.when(F.col("n_removed") > 0, F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", size).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample and repeat documents to flatter shares of sources, languages and topics; a repeated one keeps its doc_id."""
    return mixing.mix(docs).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian 32-bit integers, and their number."""
    coded = bpe.with_token_ids(docs, tokenizer_file())
    return coded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
