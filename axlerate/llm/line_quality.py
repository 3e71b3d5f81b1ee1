"""Quality rules: word counts and repetition within a text, and lines that many documents of a host share.

All of it is DataFrame functions. A host's lines are compared by the hash of their normalised
text. A line is boilerplate if more than ``max_docs`` distinct documents of the host carry it. Documents
that differ in nothing but such common lines count once: copies say nothing about a line and are left to
deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.sinks.files import stage_table

#: The white space between words, as a regular expression and as characters.
BREAKS, WHITE = "[ \\t-\\r]+", " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once for the row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, BREAKS), lambda w: w != "")


def _normalised(line: Column) -> Column:
    """Lower case, without surrounding spaces, and with any number read as 0."""
    return F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of five words that the text has twice or more."""

    def windows(h: Column) -> Column:
        starts = F.when(F.size(h) >= WINDOW, F.sequence(F.lit(0), F.size(h) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(h[i + k] for k in range(WINDOW))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return _bind(ordered, lambda s: _bind(F.sort_array(F.transform(F.filter(s, lambda x, i: _beside(s, x, i)), lambda x: x["at"])), _length))

    def _beside(s: Column, x: Column, i: Column) -> Column:
        before = F.when(i > 0, s[i - 1]["hash"] == x["hash"]).otherwise(False)
        return before | F.when(i < F.size(s) - 1, s[i + 1]["hash"] == x["hash"]).otherwise(False)

    def _length(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.when(i < F.size(at) - 1, F.least(F.lit(WINDOW), at[i + 1] - p)).otherwise(WINDOW))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    hashes = _bind(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return _bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row a document: row, doc_id, text_key, host, the measures of its text, and its lines as (hash, n_words).

    A NULL text has no words. Lines without a word count for nothing.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda s: F.struct(s.alias("line"), _words(s).alias("words")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(host).alias("host"), text.alias("text"), F.filter(lines, lambda x: F.size(x["words"]) > 0).alias("lines"))
    return rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "text_key",
        "host",
        F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + F.size(x["words"])).alias("n_words"),
        F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x["line"]))))).cast("long").alias("n_dup_lines"),
        repeated_words(F.flatten(F.transform("lines", lambda x: x["words"]))).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(F.xxhash64(_normalised(x["line"])).alias("hash"), F.size(x["words"]).alias("n_words"))).alias("lines"),
    )


def judge(docs: DataFrame, host: str = "source", max_docs: int = 100, min_words: int = 10, max_repeated_percent: int = 20) -> DataFrame:
    """The measures and the verdict for every document.

    Columns: doc_id, text_key (the text's hash), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under ``min_words`` words, or over ``max_repeated_percent`` of
    them in repeated windows), boilerplate (hashes of the lines to remove, NULL if none), n_left
    (words outside them) and kept (not base_failed, and ``min_words`` words left). Documents
    without a host form a host of their own. Repeated rows count as documents of their own.
    """
    measured = stage_table(text_measures(docs, host).withColumn("host", F.coalesce("host", F.lit(""))), "text-measures")
    per_line = measured.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash")).groupBy("host", "hash").count()
    common = per_line.where(F.col("count") > max_docs).select("host", "hash")
    hashes = F.array_distinct("lines.hash")
    every = F.aggregate(hashes, F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h))
    lines = measured.select("row", "host", every.alias("every"), F.explode(hashes).alias("hash"))
    found = stage_table(lines.join(common, ["host", "hash"]), "common-lines")
    # Taking the common lines out of the sum of all leaves the mark of the document's other lines.
    others = found.groupBy("row").agg(F.max("every").bitwiseXOR(F.bit_xor("hash")).alias("others"))
    carriers = found.join(others, "row").groupBy("host", "hash").agg(F.count_distinct("others").alias("n"))
    boilerplate = carriers.where(F.col("n") > max_docs).select("host", "hash")
    removed = found.join(boilerplate, ["host", "hash"]).groupBy("row").agg(F.collect_set("hash").alias("boilerplate"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    rest = F.filter("lines", lambda x: ~F.array_contains("boilerplate", x["hash"]))
    left = F.when(F.col("boilerplate").isNull(), F.col("n_words")).otherwise(F.aggregate(rest, F.lit(0).cast("long"), lambda n, x: n + x["n_words"]))
    judged = measured.join(removed, "row", "left").withColumns({"base_failed": failed, "n_left": left})
    columns = ["doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "boilerplate", "n_left"]
    return judged.select(*columns, (~F.col("base_failed") & (F.col("n_left") >= min_words)).alias("kept"))


def clean(docs: DataFrame, **rules) -> DataFrame:
    """The documents that ``judge`` keeps, all their columns, with boilerplate lines taken out of their texts."""
    kept = judge(docs, **rules).where("kept").select("doc_id", "text_key", "boilerplate").dropDuplicates(["doc_id", "text_key"])
    joined = docs.alias("d").join(kept.alias("k"), F.expr("d.doc_id <=> k.doc_id and xxhash64(d.text) = k.text_key"))
    lines = F.filter(F.split("d.text", "\n"), lambda s: ~F.array_contains("k.boilerplate", F.xxhash64(_normalised(s))))
    text = F.when(F.col("k.boilerplate").isNull(), F.col("d.text")).otherwise(F.array_join(lines, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
