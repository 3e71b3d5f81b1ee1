"""Near-duplicate documents by HyperMinHash sketches, confirmed on their full shingle sets.

A sketch keeps, for each of 128 buckets of hashed shingles, the smallest hash as its count of
leading zeros and the mantissa bits that follow. Bands of registers group likely copies.
In each group the first members lead: the others are compared with them, first by estimate, then on
the full sets. Members already known to be connected aren't compared again, so a group of
copies costs about one comparison a member. Groups that stay divided get more leaders until
every pair in them is either connected or compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from axlerate.llm.components import add_links, connected_components
from axlerate.llm.shingles import shingle_sets
from axlerate.llm.worker_cache import drop, give_back
from axlerate.sinks.files import stage_table

BUCKETS, BANDS = 128, 32
#: Bits of a hash below those that choose its bucket; mantissa bits kept in a register.
REST, MANTISSA = 57, 10
#: How many standard errors an estimate may lie below the threshold before its pair is dropped.
TOLERANCE = 6
#: Up to how many of the documents in question may have a rare shingle.
RARE = 8
#: How many times as many leaders the next round has. Every round has a fixed cost; too many leaders at once are compared in vain.
MORE = 32


def sketch(values: np.ndarray) -> np.ndarray:
    """The registers of one document's sorted distinct hashes; 0 where a bucket is empty."""
    registers = np.zeros(BUCKETS, np.uint16)
    bucket = (values >> np.uint64(REST)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    fraction, exponent = np.frexp((values[first] & np.uint64((1 << REST) - 1)).astype(np.float64) + 1)
    zeros = REST + 2 - exponent
    registers[bucket[first]] = (zeros << MANTISSA) + ((fraction - 0.5) * (2 << MANTISSA)).astype(np.int64)
    return registers


def fill(registers: np.ndarray) -> np.ndarray:
    """Fills each row's empty registers from pseudo-random others, the same for every row with the same ones filled."""
    filled = registers.copy()
    rows, turn = np.flatnonzero((registers == 0).any(axis=1)), 0
    while len(rows):
        source = np.random.default_rng(turn).integers(0, BUCKETS, BUCKETS)
        filled[rows] = np.where(filled[rows] == 0, registers[rows][:, source], filled[rows])
        rows, turn = rows[(filled[rows] == 0).any(axis=1)], turn + 1
    return filled


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row and band of four registers."""
    packed = np.ascontiguousarray(fill(registers)).view("<u8")
    mixed = (packed ^ np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of each pair of rows, and how many buckets it rests on.

    Registers of different hashes agree by chance about once in 2^(MANTISSA + 1) times; the
    expected number of such agreements is taken off.
    """
    used = ((a > 0) | (b > 0)).sum(axis=1)
    same = ((a == b) & (a > 0)).sum(axis=1)
    chance = 2.0 ** -(MANTISSA + 1)
    return (same / np.maximum(used, 1) - chance) / (1 - chance), used


def _sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    drop()
    for batch in batches:
        sizes, digests, registers = [], [], []
        for values in shingle_sets(batch.column(1)):
            sizes.append(len(values))
            digests.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest())
            registers.append(sketch(values).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())],
            ["doc_id", "n_shingles", "digest", "registers"],
        )
    give_back()


def _sketches(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").mapInArrow(_sketch_rows, "doc_id long, n_shingles long, digest binary, registers binary")


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _bands(sketches: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(_registers(batch.column(1))).ravel()
                ids = np.repeat(batch.column(0).to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["bucket", "doc_id"])

    return sketches.select("doc_id", "registers").mapInArrow(rows, "bucket long, doc_id long")


def _may_be_similar(percent: int):
    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        similarity, used = estimate(_registers(a), _registers(b))
        least = percent / 100
        return pa.array(similarity >= least - TOLERANCE * np.sqrt(least * (1 - least) / np.maximum(used, 1)))

    return check


def _are_similar(percent: int):
    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(a), shingle_sets(b)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    return check


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Components of documents whose sets of 5-word shingles have a Jaccard similarity of ``percent`` or more.

    Columns: doc_id, n_shingles, component_id (the smallest doc_id that a document is connected
    to, its own included). Texts that are NULL, empty or without words have no shingles and
    connect to nothing. Rows without a doc_id get a NULL component. Repeated rows stay; rows that share a doc_id share its
    component. Two texts at the threshold are missed with a probability of about 5 in a million.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stage_table(_sketches(texts), "sketches")
    sets = sketches.where("n_shingles > 0 and doc_id is not null")
    # Equal digests have equal sizes and registers.
    classes = stage_table(sets.groupBy("digest", "n_shingles", "registers").agg(F.min("doc_id").alias("first_id")), "distinct-sets")
    firsts = classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "registers")
    labels = _connect(firsts, texts, percent)
    # A doc_id that stands for several texts connects their classes.
    text_key = F.xxhash64("digest")
    several = sets.groupBy("doc_id").agg(F.min(text_key).alias("low"), F.max(text_key).alias("high")).where("low < high")
    shared = sets.join(several.select("doc_id"), "doc_id").join(classes.select("digest", "first_id"), "digest").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    if not shared.isEmpty():
        labels = connected_components(shared.unionByName(labels.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b"))))
    members = classes.select("digest", "first_id").join(labels.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    members = members.select("digest", F.coalesce("component_id", "first_id").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("digest")).alias("digest"))
    return found.join(members, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _shingles(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """doc_id and shingle, for each shingle of the given documents."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, values in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), doc_id)), pa.array(values.view(np.int64))], ["doc_id", "shingle"])

    return texts.join(ids, "doc_id", "left_semi").mapInArrow(rows, "doc_id long, shingle long")


def _could_be_similar(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether two sets with no more than ``common`` elements in common can reach the similarity."""
    return 100 * common >= percent * (n_a + n_b - common)


def _compare_by_rare_shingles(docs: DataFrame, firsts: DataFrame, texts: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links between documents of different components that share a rare shingle, and what the others can still share.

    ``docs`` has doc_id, n_shingles and component_id. A shingle is rare if 2 to RARE of these documents have it. The second
    result is doc_id, n_shingles and common, the document's shingles that more than RARE have: two documents without
    a common rare shingle have at most the smaller of these numbers in common.
    """
    shingles = stage_table(_shingles(docs.select("doc_id"), texts), "shingles")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    counts = stage_table(counts.where(F.col("n") <= RARE), "shingle-counts")
    rare = stage_table(shingles.join(counts.where("n > 1").select("shingle"), "shingle"), "rare-shingles")
    few = counts.where("n = 1").select("doc_id").unionByName(rare.select("doc_id")).groupBy("doc_id").agg(F.count("*").alias("few"))
    sizes = docs.join(few, "doc_id", "left").withColumn("common", F.col("n_shingles") - F.coalesce("few", F.lit(0)))
    sizes = stage_table(sizes.select("doc_id", "n_shingles", "component_id", "common"), "common-counts")
    pairs = rare.select("shingle", F.col("doc_id").alias("a")).join(rare.select("shingle", F.col("doc_id").alias("b")), "shingle").where("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("both"))
    for side in "ab":
        pairs = pairs.join(sizes.select(*(F.col(c).alias(f"{c}_{side}" if c != "doc_id" else side) for c in sizes.columns)), side)
    most = F.col("both") + F.least("common_a", "common_b")
    pairs = pairs.where(F.col("component_id_a") != F.col("component_id_b")).where(_could_be_similar(most, F.col("n_shingles_a"), F.col("n_shingles_b"), percent))
    return _similar_pairs(_with_both(pairs.select("a", "b"), firsts, "registers"), texts, percent), sizes.drop("component_id")


def _connect(firsts: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """doc_id and component_id of the documents in ``firsts`` that are connected to another.

    First the smallest id of each bucket leads: all others are compared with it. Of the documents in buckets that stay
    divided, those that share a rare shingle are then compared with each other. What is left can only be similar through
    common shingles, which most stragglers of a large group of copies have too few of. The rest have ever more
    leaders, in the order of their ids; a pair is compared in the first of its buckets alone. Ranks are those among all
    members of a bucket, so that each leads once although later rounds leave some out.
    """
    bands = _bands(firsts)
    crowded = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("doc_id"))
    members = stage_table(bands.join(crowded, "bucket").withColumn("rank", rank), "buckets")

    def divided(members: DataFrame, labels: DataFrame) -> DataFrame:
        """The members of buckets that hold several components."""
        members = members.join(labels, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
        several = members.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
        return stage_table(members.join(several.select("bucket"), "bucket"), "divided-buckets")

    leads = members.where("rank = 1").select("bucket", F.col("doc_id").alias("a"))
    pairs = members.where("rank > 1").select("bucket", F.col("doc_id").alias("b")).join(leads, "bucket").select("a", "b").distinct()
    labels = connected_components(_similar_pairs(_with_both(pairs, firsts, "registers"), texts, percent))
    rest = divided(members, labels)
    if rest.isEmpty():
        return labels
    undecided = rest.select("doc_id", "component_id").distinct().join(firsts.select("doc_id", "n_shingles"), "doc_id")
    links, sizes = _compare_by_rare_shingles(undecided, firsts, texts, percent)
    labels = add_links(labels, links)
    # Who can be similar to anyone by common shingles alone, with all buckets of each and its registers.
    rest = rest.drop("component_id").join(sizes.where(100 * F.col("common") >= percent * F.col("n_shingles")), "doc_id")
    buckets = rest.groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets"))
    rest = rest.join(buckets, "doc_id").join(firsts.select("doc_id", "registers"), "doc_id")
    rest = stage_table(rest, "undecided-members")
    led, leaders = 1, 8
    while True:
        now = divided(rest.where(F.col("n") > led), labels)
        if now.isEmpty():
            return labels
        heads = now.where(F.col("rank") <= leaders).where(F.col("rank") > led).select("bucket", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "component_id", "n_shingles", "common", "buckets", "registers")))
        possible = (F.col("doc_id") > F.col("doc_id_a")) & (F.col("component_id") != F.col("component_id_a"))
        possible &= _could_be_similar(F.least("common", "common_a"), F.col("n_shingles"), F.col("n_shingles_a"), percent)
        possible &= F.array_min(F.array_intersect("buckets", "buckets_a")) == F.col("bucket")
        pairs = now.join(heads, "bucket").where(possible)
        pairs = pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id").alias("b"), "registers_a", F.col("registers").alias("registers_b"))
        labels = add_links(labels, _similar_pairs(pairs, texts, percent))
        led, leaders = leaders, leaders * MORE


def _with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with the column of ``rows`` that belongs to each side."""
    for side in "ab":
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, registers_a, registers_b) that are similar on their full sets."""
    likely = pairs.where(_may_be_similar(percent)("registers_a", "registers_b")).select("a", "b")
    likely = stage_table(likely, "likely-pairs")
    return _with_both(likely, texts, "text").where(_are_similar(percent)("text_a", "text_b")).select("a", "b")
