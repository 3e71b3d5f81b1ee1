"""The corpus jobs over the tables of a data folder. Tokenizer files come from the folder in TOKENIZER_DIR."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from axlerate.llm import byte_bpe, chat_format, decontamination, html_text, license_scan, line_quality, near_duplicates, packing, token_counts, token_files, toxicity
from axlerate.session import job_dir
from axlerate.sources.tables import read_table


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", license_scan.license_matches(F.col("text")).alias("matches")).select("doc_id", F.size("matches").alias("n_licenses"), "matches")


def held_out() -> Column:
    """True for the third of the documents whose labels are kept for measuring the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> toxicity.Model:
    """The classifier trained on the labels of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    sampled = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(toxicity.SAMPLE) for k in (0, 1)]
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(sampled[0].unionByName(sampled[1])), "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones; toxic from a score of 0.7."""
    docs = read_table(spark, folder, "documents")
    score = toxicity.toxicity(F.col("text"), toxicity_model(spark, folder))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def pack_documents(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> DataFrame:
    """All documents' tokens in sequences of at most 2048: where each piece lies."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    pieces = packing.cut_into_pieces(docs, tokenizer("word_bpe_49k.json"))
    return packing.place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Digests of the conversations, read back from their training text."""
    formatted = chat_format.conversation_records(rows).select("conv_id", chat_format.format_records(F.col("record")).alias("f"))
    return formatted.select("conv_id", chat_format.read_back(F.col("f.text"), F.col("f.loss")).alias("r")).select("conv_id", "r.*")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies; the one with the smallest id is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of unigram tokens."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_counts.token_count(F.col("text"), tokenizer("piece_bpe_32k.model")).alias("n_tokens"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark's items."""
    marked = decontamination.mark_overlaps(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    marked = marked.select("doc_id", "overlap.n_words", "overlap.n_hit", "overlap.items")
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    contaminated = decontamination.is_contaminated(F.col("n_hit"), F.col("n_words"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), contaminated.alias("contaminated"))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens as flat binary files, and each document as read back from them."""
    path, tokens = job_dir(spark, "tokens"), tokenizer("byte_bpe_50k.json")
    index = token_files.write_token_files(read_table(spark, folder, "documents"), path, tokens)
    return token_files.read_token_files(spark, path, index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word and repetition counts, and whether it is worth keeping."""
    return line_quality.judge(read_table(spark, folder, "documents")).drop("text_key", "boilerplate")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the bytes that they decode to."""
    path = tokenizer("byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", byte_bpe.encode(F.col("text"), path).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
