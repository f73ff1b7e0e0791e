"""Cancellation scores: probabilities that learn from the past alone."""

import math
import os

from pyspark.sql import functions as F

from vitrine.plans import scoring


def test_held_out_log_loss(spark, mid_dir):
    rows = scoring.cancel_risk_scores(spark, mid_dir).collect()
    assert rows and all(0.0 <= r.cancel_score <= 1.0 for r in rows)
    assert len({r.order_id for r in rows}) == len(rows)
    base = sum(r.cancelled for r in rows) / len(rows)

    def loss(p, y):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(math.log(p) if y else math.log(1 - p))

    model_loss = sum(loss(r.cancel_score, r.cancelled) for r in rows) / len(rows)
    base_loss = sum(loss(base, r.cancelled) for r in rows) / len(rows)
    assert model_loss <= base_loss * 1.05


def test_later_cancellations_change_no_score(spark, small_dir, tmp_path):
    """Made-up change: every order's cancellations after the cutoff are gone."""
    for name in os.listdir(small_dir):
        if name != "order_actions.parquet":
            os.symlink(f"{small_dir}/{name}", tmp_path / name)
    actions = spark.read.parquet(f"{small_dir}/order_actions.parquet")
    later = (F.col("action") == "cancel_order") & (F.col("action_time") >= F.lit(scoring.DEFAULT_CUTOFF).cast("timestamp_ntz"))
    assert actions.where(later).count()
    actions.where(F.coalesce(~later, F.lit(True))).write.parquet(str(tmp_path / "order_actions.parquet"))
    before, after = (scoring.cancel_risk_scores(spark, d).collect() for d in (small_dir, str(tmp_path)))
    assert {r.order_id: round(r.cancel_score, 6) for r in before} == {r.order_id: round(r.cancel_score, 6) for r in after}
    assert any(r.cancelled for r in before) and not any(r.cancelled for r in after)


def test_model_finds_what_cancellations_depend_on(spark):
    """Made-up orders, cancelled mostly by buyers who have cancelled before."""
    orders = spark.range(4_000).withColumns({name: F.rand(k) for k, name in enumerate(scoring.FEATURES)})
    orders = orders.withColumn("label", (F.rand(99) < F.col("buyer_cancel_rate") ** 3).cast("double")).cache()
    model = scoring.train_cancel_model(orders.where("id % 4 > 0"))
    rows = model.transform(orders.where("id % 4 = 0")).select("label", "probability").collect()
    scores = {y: [r.probability[1] for r in rows if r.label == y] for y in (0, 1)}
    right = sum(a > b for a in scores[1] for b in scores[0]) / (len(scores[1]) * len(scores[0]))
    assert right > 0.8
