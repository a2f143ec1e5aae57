"""Text jobs over the input tables: each takes a session and a data folder and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm import decontamination, filter_audit, licenses, main_text, ngram_join, packing, phrase_dedup, pseudonyms, quality, suffix_dedup, token_records
from tickforge.llm.texts import read_columns
from tickforge.session import store_root

KEY_SETTING = "spark.tickforge.pseudonymKey"
# Rows whose labels are kept back from fitting.
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", "doc_id", "text")


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on: spark.tickforge.pseudonymKey, or else a random one for this session."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_text(read_columns(spark, data_dir, "pages", "page_id", "url", "html"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier."""
    out = suffix_dedup.without_repeated_bytes(documents(spark, data_dir))
    removed = F.col("n_units") - F.octet_length("kept")
    return out.select("doc_id", F.col("n_units").alias("n_bytes"), removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by shared word shingles."""
    return ngram_join.similar_documents(documents(spark, data_dir))


def repeated_phrases_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without phrases that occur earlier."""
    out = phrase_dedup.without_repeated_phrases(documents(spark, data_dir))
    removed = F.aggregate(F.zip_with("ends", "starts", lambda b, a: b - a), F.lit(0).cast("long"), lambda s, x: s + x)
    return out.select("doc_id", F.col("n_units").alias("n_words"), removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(documents(spark, data_dir), pseudonym_key(spark))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenised and packed into training sequences."""
    return packing.packed_sequences(documents(spark, data_dir), tokenizer_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out labels."""
    scored = quality.quality_scores(documents(spark, data_dir), read_columns(spark, data_dir, "labels", "doc_id", "quality"), f"not ({HELD_OUT})")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = decontamination.benchmark_hits(documents(spark, data_dir), read_columns(spark, data_dir, "benchmark", "item_id", "text"))
    return decontamination.contamination(hits)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return licenses.license_notices(documents(spark, data_dir))


def filter_interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes in every order, per language, and how many good and toxic documents go with it."""
    failures = filter_audit.text_failures(read_columns(spark, data_dir, "documents", "doc_id", "text", "lang"), "lang")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.filter_interactions(failures.join(marks, "doc_id", "left"), "ABCDE", ["good", "toxic"])


def token_record_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as binary records, read them back and return each record's place and checksum."""
    folder = token_records.write_records(documents(spark, data_dir), f"{store_root(spark, data_dir)}/token_records", tokenizer_path())
    return token_records.read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
