"""A learned manoeuvre classifier: the annotator labels as labels, bucket features as input.

Labelled buckets are those whose overlapping annotations agree on one manoeuvre.
Features come only from the bucket's own row and its series' neighbours (the
previous bucket through the lag columns, the next one through a reversed lag),
never from annotations. Buckets whose epoch second is divisible by 5 are held
out; the rest train a random forest (Spark ML, distributed over the cluster).
Every bucket then gets a predicted manoeuvre and the forest's probability for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from axlerate.operators.annotations import annotate_buckets, bucket_truth
from axlerate.operators.buckets import BUCKET_CHUNK_S
from axlerate.operators.lag import previous_in_series
from axlerate.schema import ACCEL, BUCKET_KEY, CHANNELS, SERIES

_NEXT = ("accel_x", "accel_y", "accel_z", "gyro_yaw")


def bucket_features(classified: DataFrame, chunk_s: int = BUCKET_CHUNK_S) -> DataFrame:
    """Classified buckets with next-bucket channels (``next_*``, 0 when absent) and a gap measure."""
    keyed = classified.withColumn("_neg", -F.unix_seconds(F.col("date_timestamp")))
    ahead = previous_in_series(keyed, SERIES, "_neg", (), ("_neg", *_NEXT), chunk_s, prefix="_n", unique_time=True)
    return ahead.withColumns(
        {
            **{f"next_{c}": F.coalesce(F.col(f"_n{c}"), F.col(c)) for c in _NEXT},
            "gap_before": F.when(F.col("last_timestamp") > 0, F.unix_seconds(F.col("date_timestamp")) - F.col("last_timestamp")).otherwise(F.lit(0)),
        }
    ).drop("_neg", "_n_neg", *[f"_n{c}" for c in _NEXT])


FEATURES = (
    *CHANNELS,
    *[f"last_{a}" for a in ACCEL],
    "jerk_x",
    "jerk_y",
    "jerk_z",
    *[f"next_{c}" for c in _NEXT],
    "gap_before",
)


@dataclass
class Evaluation:
    accuracy: float
    majority_share: float
    held_out: int


def labelled_buckets(classified: DataFrame, annotations: DataFrame) -> DataFrame:
    """Classified buckets with ``truth``, where the overlapping annotations agree."""
    return bucket_truth(annotate_buckets(classified, annotations)).join(classified, list(BUCKET_KEY))


def _filled(df: DataFrame) -> DataFrame:
    return df.fillna(0.0, subset=[c for c in FEATURES if c in df.columns])


def fit(features: DataFrame, truth: DataFrame, trees: int = 60, depth: int = 8, seed: int = 7) -> PipelineModel:
    """Trains on labelled buckets whose epoch second is not divisible by 5."""
    train = _filled(truth.join(features, list(BUCKET_KEY)).where(F.unix_seconds("date_timestamp") % 5 != 0))
    indexer = StringIndexer(inputCol="truth", outputCol="_y", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_x", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="_x", labelCol="_y", numTrees=trees, maxDepth=depth, seed=seed, probabilityCol="_p"
    )
    return Pipeline(stages=[indexer, assembler, forest]).fit(train)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every bucket's predicted manoeuvre and the model's probability for it."""
    labels = model.stages[0].labels
    scored = model.transform(_filled(features))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select(
        *BUCKET_KEY,
        "predicted",
        F.array_max(vector_to_array(F.col("_p"))).alias("confidence"),
    )


def evaluate(predictions: DataFrame, truth: DataFrame) -> Evaluation:
    """Accuracy on held-out labelled buckets and the share of their most common manoeuvre."""
    held = truth.where(F.unix_seconds("date_timestamp") % 5 == 0).join(predictions, list(BUCKET_KEY))
    totals = held.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("truth") == F.col("predicted")).cast("long")).alias("hits")
    ).first()
    top = held.groupBy("truth").count().agg(F.max("count").alias("m")).first()
    n = totals.n or 0
    return Evaluation(
        accuracy=(totals.hits or 0) / n if n else 0.0,
        majority_share=(top.m or 0) / n if n else 0.0,
        held_out=n,
    )
