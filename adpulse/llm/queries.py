"""Each operator applied to the whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import language, quality_ledger, whitening
from adpulse.llm.decontamination import find_leaks
from adpulse.llm.filter_interactions import audit_orders, count_failures
from adpulse.llm.license_scan import scan_licences
from adpulse.llm.line_runs import remove_repeated_runs
from adpulse.llm.packing import pack
from adpulse.llm.repeated_passages import remove_repeated
from adpulse.llm.secret_scan import scan_secrets
from adpulse.llm.shingle_join import similar_documents
from adpulse.llm.token_lengths import USUAL_LIMITS, context_limits, length_histogram
from adpulse.llm.word_pieces import decode_documents, encode_documents


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """What would each context limit cost? Documents and tokens beyond it, and tokens left when cut there."""
    return context_limits(length_histogram(_table(spark, base_dir, "documents")).checkpoint(), USUAL_LIMITS)


def substring_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that also start elsewhere?"""
    return remove_repeated(_table(spark, base_dir, "documents")).drop("kept_text")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents fail the quality rules, and by which measurements?"""
    rows = quality_ledger.ledger(_table(spark, base_dir, "documents"))
    rows = quality_ledger.apply_policy(rows, "base", "_base")
    rows = quality_ledger.apply_policy(rows, quality_ledger.CURRENT, "kept")
    measured = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *measured, (~F.col("_base")).alias("base_failed"), "kept", "failed_rules", "n_capitals", "n_lines")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items?"""
    return find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents without runs of lines that stand earlier in the corpus."""
    return remove_repeated_runs(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each document go when all are packed into sequences of 2048 tokens?"""
    return pack(_table(spark, base_dir, "documents"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where do documents hold credentials?"""
    return scan_secrets(_table(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, by a model learnt from four fifths of the labelled ones; the rest is held out."""
    docs = _table(spark, base_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.train(docs.where("NOT held_out"))
    return language.predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Under which licences do documents say they are?"""
    return scan_licences(_table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are linked by a Jaccard similarity of 0.85 or more between their sets of four-word runs?"""
    return similar_documents(_table(spark, base_dir, "documents"))


def word_piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many word pieces has each document, and do its ids and decoded text equal another encoder's?"""
    rows = decode_documents(encode_documents(_table(spark, base_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What does each of five filters remove from each source, in every order of applying them?"""
    return audit_orders(count_failures(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding's eight leading components with unit variance, one a row."""
    embeddings = _table(spark, base_dir, "embeddings")
    model = whitening.fit(embeddings)
    rows = whitening.whiten(embeddings, model).select("vec_id", F.posexplode("whitened").alias("_at", "whitened"), "deviation")
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.eigenvalues]) if model else F.array(F.lit(0.0))
    return rows.select(
        "vec_id",
        (F.col("_at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("_at")).alias("explained"),
        F.lit(whitening.identity_error(embeddings, model) if model else 0.0).alias("identity_error"),
    )
