"""Turns a table of documents into packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, and its result is written before the next
one reads it. All but the last return documents with the columns of the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import language
from adpulse.llm.decontamination import remove_leaks
from adpulse.llm.line_runs import remove_repeated_runs
from adpulse.llm.packing import pack
from adpulse.llm.shingle_join import similar_documents
from adpulse.session import new_work_dir, small_batches


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language (null, or without a letter), and name the language where it is missing.

    The model learns from the documents that name theirs. If none does, all with a letter stay as they are.
    Each row is judged by its own text, so repeated rows and null ids come through.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The prediction has columns of its own, so those of the documents but the text travel beside it in one.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    found = language.predict(docs.select(others, "text"), model).where(F.col("lang_pred") != language.UNKNOWN)
    taken = {"text": F.col("text"), "lang": F.coalesce("row.lang", "lang_pred").alias("lang")}
    return found.select(*[taken.get(c, F.col("row")[c].alias(c)) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove runs of lines that stand earlier in the corpus, and documents of which nothing is left.

    Earlier means in a document with a smaller id or further up. Rows that lose no line stay as they are, with
    a null text or id too. n_chars, where the table has it, becomes the length of what is left.
    """
    left = remove_repeated_runs(docs)
    left = left.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, that with the least id, of each group linked by five-word runs and a similarity of 0.8.

    Documents without words are linked with nothing, and rows with a null id stay. Rows that share an id stay or go together.
    """
    found = similar_documents(docs.select("doc_id", "text"), size=5, percent=80)
    others = found.groupBy("doc_id").agg(F.min("component_id").alias("least")).where("least != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Null texts hold none, and rows with a null id stay."""
    return remove_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Give each document its place in sequences of 2048 tokens. Every row is packed, repeated ones too; a null text is empty."""
    return pack(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, work_dir = spark.read.parquet(f"{base_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{work_dir}/{k}.parquet"
        with small_batches(spark):
            stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
