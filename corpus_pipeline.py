"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those it keeps, with the
same columns. The last returns where each piece of them lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlerate.llm import decontamination, line_quality, near_duplicates, queries, toxicity
from axlerate.sinks.files import stage_table
from axlerate.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that score 0.7 or more; the classifier learns from the folder's labels."""
    model = queries.toxicity_model(spark, folder, docs)
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.7)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the quality rules reject; boilerplate lines are taken out of the others."""
    return line_quality.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents of which a twentieth or more is benchmark text; smaller passages are cut out."""
    marked = decontamination.mark_overlaps(docs, read_table(spark, folder, "benchmark"))
    kept = marked.where(~decontamination.is_contaminated(F.col("overlap.n_hit"), F.col("overlap.n_words")))
    text = F.when(F.col("overlap.n_hit") > 0, decontamination.without_spans(F.col("text"), F.col("overlap.spans"))).otherwise(F.col("text"))
    return kept.withColumn("text", text).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 2048 tokens."""
    return queries.pack_documents(spark, folder, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each stage's result written as Parquet before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
