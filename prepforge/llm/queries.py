"""The operators of this subpackage applied to the standard tables.

Each function takes (spark, tables_dir), reads whole tables and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepforge.llm import bpe, decontamination, embedding_dedup, html_text, line_dedup, mixing, quality_model, secrets, simhash, suffix_dedup, weighted_sampling
from prepforge.llm.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of each embedding among those of its label."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted fingerprints of documents, and how they react to an edit and to another text."""
    return weighted_sampling.compare_with_edits(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.with_decoded_text(bpe.with_token_ids(docs, tokenizer_file()), tokenizer_file())
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of each web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the well-rated ones, and whether to keep it."""
    labels = read_table(spark, tables_dir, "labels")
    good = "quality = 1 and toxic = 0"
    return quality_model.judge(read_table(spark, tables_dir, "documents"), labels.where(good), labels.where(f"not ({good})"))


def _spelled(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets in each document; base kinds are also counted on their own."""
    base = [rule.kind for rule in secrets.BASE_RULES]
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    own = F.filter("spans", lambda s: s.kind.isin(base))
    return found.select("doc_id", *map(number, base), F.sha2(_spelled(own), 256).alias("base_sha256"), _spelled(F.col("spans")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of lines that stood earlier."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the long strings that earlier ones hold."""
    cut = suffix_dedup.drop_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled and repeated to flatter shares of sources, languages and topics."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "lang", "topic", "n_tokens", "rate", "draw")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of benchmark passages in each document."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
