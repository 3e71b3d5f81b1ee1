"""Annotator labels: attach them to buckets, find conflicts, score the rule flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlerate.functions.paths import event_type_from_path, strip_white_space
from axlerate.functions.time import epoch_second
from axlerate.operators.intervals import overlapping_pairs
from axlerate.schema import BUCKET_KEY

# Grid width of the annotation-overlap join: ten seconds, near an annotation's length.
CONFLICT_CELL_US = 10 * 1_000_000

# Rule flag that predicts each manoeuvre class.
CLASS_FLAGS = (
    ("accelerating", "is_accelerating"),
    ("braking", "is_breaking"),
    ("left_turn", "is_turning_left"),
    ("right_turn", "is_turning_right"),
)


def normalise_manoeuvre(c: Column) -> Column:
    """Manoeuvre text compared trimmed of white space and lower-cased."""
    return F.lower(strip_white_space(c))


def valid_annotations(annotations: DataFrame) -> DataFrame:
    """Closed, well-ordered intervals with a normalised manoeuvre and the file's event type."""
    return annotations.where(
        F.col("end_us").isNotNull() & (F.col("end_us") >= F.col("start_us"))
    ).select(
        "annotation_id",
        "file_path",
        "start_us",
        "end_us",
        normalise_manoeuvre(F.col("manoeuvre")).alias("manoeuvre"),
        event_type_from_path(F.col("file_path")).alias("event_type"),
    )


def annotate_buckets(bucket_keys: DataFrame, annotations: DataFrame) -> DataFrame:
    """One row per (annotation, bucket) whose second meets the annotation's interval.

    An annotation meets the buckets of its file's event type whose
    [start, start + 1 s) overlaps [start_us, end_us], i.e. the seconds
    floor(start_us/1e6) .. floor(end_us/1e6). Each annotation is clipped to its event
    type's data span, expanded to the hours with data that it meets and only then to
    their seconds, and equi-joined with the buckets on (event type, second).
    """
    b = bucket_keys.select(
        "event_type", "label", "date_timestamp", F.unix_seconds(F.col("date_timestamp")).alias("_sec")
    )
    span = b.groupBy("event_type").agg(F.min("_sec").alias("_lo"), F.max("_sec").alias("_hi"))
    a = valid_annotations(annotations).join(span, "event_type")
    lo = F.greatest(epoch_second(F.col("start_us")), F.col("_lo"))
    hi = F.least(epoch_second(F.col("end_us")), F.col("_hi"))
    hour = F.col("_hour") * 3600
    hours = a.where(lo <= hi).select(
        "annotation_id", "event_type", "manoeuvre", lo.alias("_from"), hi.alias("_to"),
        F.explode(F.sequence(F.floor(lo / 3600), F.floor(hi / 3600))).alias("_hour"),
    )
    recorded = b.select("event_type", F.floor(F.col("_sec") / 3600).alias("_hour")).distinct()
    seconds = hours.join(recorded, ["event_type", "_hour"]).select(
        "annotation_id", "event_type", "manoeuvre",
        F.explode(F.sequence(F.greatest("_from", hour), F.least("_to", hour + 3599))).alias("_sec"),
    )
    return seconds.join(b, ["event_type", "_sec"]).select(
        "annotation_id", "date_timestamp", "event_type", "label", "manoeuvre"
    )


def annotation_conflicts(annotations: DataFrame, cell_us: int = CONFLICT_CELL_US) -> DataFrame:
    """Pairs of overlapping annotations of one recording that name different manoeuvres."""
    a = valid_annotations(annotations).select("annotation_id", "file_path", "start_us", "end_us", "manoeuvre")
    pairs = overlapping_pairs(a, a, ["file_path"], "start_us", "end_us", cell_us)
    return pairs.where(
        (F.col("l_annotation_id") < F.col("r_annotation_id")) & (F.col("l_manoeuvre") != F.col("r_manoeuvre"))
    ).select(
        F.col("l_file_path").alias("file_path"),
        F.col("l_annotation_id").alias("annotation_id_a"),
        F.col("r_annotation_id").alias("annotation_id_b"),
        F.col("l_manoeuvre").alias("manoeuvre_a"),
        F.col("r_manoeuvre").alias("manoeuvre_b"),
        (F.least("l_end_us", "r_end_us") - F.greatest("l_start_us", "r_start_us")).alias("overlap_us"),
    )


def bucket_truth(pairs: DataFrame) -> DataFrame:
    """Buckets whose overlapping annotations all name one manoeuvre, with that manoeuvre."""
    return (
        pairs.groupBy(*BUCKET_KEY)
        .agg(F.min("manoeuvre").alias("_lo"), F.max("manoeuvre").alias("_hi"))
        .where(F.col("_lo") == F.col("_hi"))
        .select(*BUCKET_KEY, F.col("_lo").alias("truth"))
    )


def rule_vs_annotation_agreement(classified: DataFrame, pairs: DataFrame) -> DataFrame:
    """Precision and recall of each rule flag against the annotated truth.

    Buckets with disagreeing or no annotations are left out. For a class:
    tp = truth is the class and flag 1, fn = truth is the class and flag 0,
    fp = another truth (steady included) and flag 1.
    """
    j = bucket_truth(pairs).join(classified, list(BUCKET_KEY))
    aggs = []
    for cls, flag in CLASS_FLAGS:
        is_cls = F.col("truth") == F.lit(cls)
        on = F.col(flag) == 1
        aggs += [
            F.count(F.when(is_cls & on, 1)).alias(f"{cls}__tp"),
            F.count(F.when(~is_cls & on, 1)).alias(f"{cls}__fp"),
            F.count(F.when(is_cls & ~on, 1)).alias(f"{cls}__fn"),
        ]
    wide = j.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(cls).alias("manoeuvre"),
                    F.col(f"{cls}__tp").alias("tp"),
                    F.col(f"{cls}__fp").alias("fp"),
                    F.col(f"{cls}__fn").alias("fn"),
                )
                for cls, _ in CLASS_FLAGS
            ]
        )
    )
    out = wide.select(rows)
    return out.select(
        "manoeuvre",
        "tp",
        "fp",
        "fn",
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("recall"),
    )
