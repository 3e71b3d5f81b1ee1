"""Whole jobs: scheduled refresh runs, the learned classifier, watermarked streaming means."""

from __future__ import annotations

import datetime as dt
import tempfile

from axlerate.operators.classify import classify_manoeuvres
from axlerate.operators.resample import resample_seconds
from axlerate.plans import learning
from tests.conftest import folder

T0 = 1_772_400_000_000_000


def _rows(start_us: int, n: int, ax: float, label: str = "0"):
    return [(k, start_us + k * 50_000, ax + k / 16, 0.0, 0.75, 0.0, 0.0, (k % 5 - 2) / 8, label) for k in range(n)]


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_learned_classifier_beats_the_majority_class(spark, capsys):
    model = tempfile.mkdtemp(prefix="model-") + "/m"
    predictions = learning.learn_manoeuvre_classifier(spark, folder("sf0.01"), model_path=model)
    out = spark.read.text(f"{model}_metrics").first().value
    import json

    metrics = json.loads(out)
    assert metrics["held_out"] > 0 and metrics["accuracy"] > metrics["majority_share"]
    rows = predictions.collect()
    assert {r.predicted for r in rows} <= {"steady", "accelerating", "braking", "left_turn", "right_turn"}
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)


def test_sql_over_views_matches_the_dataframe_result(spark):
    from pyspark.sql import functions as F

    from axlerate.operators.jerk import sample_jerk
    from axlerate.plans import views
    from axlerate.plans.common import samples

    got = _sorted(views.sql_over_views(spark, folder("odd")))
    s = samples(spark, folder("odd"))
    j = sample_jerk(s).groupBy("event_type", "label").agg(
        F.count(F.lit(1)).alias("samples"), F.max("jerk_x").alias("max_jerk_x"), F.min("jerk_x").alias("min_jerk_x")
    )
    m = s.groupBy("event_type", "label").agg(F.avg("accel_x").alias("avg_accel_x"))
    want = _sorted(j.join(m, ["event_type", "label"]))
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert all(abs(g[5] - w[5]) <= 1e-9 * abs(w[5]) for g, w in zip(got, want))
    assert spark.sql("SELECT count(*) AS n FROM jerked_truck_events").first().n == s.count()


def test_saved_model_scores_new_data(spark):
    model = tempfile.mkdtemp(prefix="model-") + "/m"
    first = learning.learn_manoeuvre_classifier(spark, folder("sf0.001"), model_path=model)
    again = learning.score_with_saved_model(spark, folder("sf0.001"), model)
    a = sorted((r.date_timestamp, r.event_type, r.label, r.predicted) for r in first.collect())
    b = sorted((r.date_timestamp, r.event_type, r.label, r.predicted) for r in again.collect())
    assert a == b
