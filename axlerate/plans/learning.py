"""Learned alternative to the rule flags, trained on annotator labels."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from axlerate.operators import learned
from axlerate.plans.common import classified as classified_table, table
from axlerate.session import job_dir, shared_dir
from axlerate.sinks.files import stage_table


def learn_manoeuvre_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Trains on annotated buckets, saves the model, reports held-out accuracy, predicts every bucket.

    The model goes to ``model_path`` (a new folder in the shared checkpoint
    folder by default); ``{model_path}_metrics`` holds held-out accuracy, the
    majority-class share and the held-out count as one JSON line. The classified
    table is staged once as Parquet, since features, labels and scoring all read it.
    """
    shared_dir(spark)
    classified = stage_table(classified_table(spark, folder), "classified")
    features = learned.bucket_features(classified)
    truth = learned.labelled_buckets(classified, table(spark, folder, "annotations")).select(
        "date_timestamp", "event_type", "label", "truth"
    )
    model = learned.fit(features, truth)
    target = model_path or job_dir(spark, "manoeuvre_model")
    model.write().overwrite().save(target)
    predictions = learned.predict(model, features)
    result = learned.evaluate(predictions, truth)
    metrics = {"accuracy": result.accuracy, "majority_share": result.majority_share, "held_out": result.held_out}
    spark.createDataFrame([(json.dumps(metrics),)], "value string").write.mode("overwrite").text(f"{target}_metrics")
    print(f"held-out accuracy {result.accuracy:.3f}, majority share {result.majority_share:.3f}, n={result.held_out}")
    return predictions


def score_with_saved_model(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Predicts a manoeuvre for every bucket of ``folder`` with a model saved by the training job."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    return learned.predict(model, learned.bucket_features(classified_table(spark, folder)))
