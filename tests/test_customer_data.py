"""Erasing customers, partners of products and the purchase model, on small rows made up here."""

from __future__ import annotations

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from helpers import raw_tables, rows_of
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from actseq.plans import purchases

DAYS = [None, "2025-01-01", "2025-01-02", "2025-01-03", "a/b: c"]


def _files(path):
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def _shop(spark, days, flip=False):
    """Customers click items, and buy exactly the shown items that they clicked before."""
    draw = random.Random(5)
    clicks, impressions = [], []
    for customer in range(40):
        seen = draw.sample(range(1, 60), 12)
        clicks += [("2025-01-01", customer, item, datetime(2025, 1, 1, 8, item)) for item in seen]
        for day in range(days):
            shown = [(i, (i in seen) != (flip and day >= days - 2)) for i in draw.sample(range(1, 60), 6)] + [(None, None)]
            impressions.append((f"2025-02-{day + 1:02}", f"r{customer}", customer, shown))
    return raw_tables(spark, [*impressions, ("2025-02-01", None, None, [(3, False)])], clicks)


def test_purchase_model_finds_bought_items_of_later_days(spark, tmp_path):
    path = str(tmp_path / "model")
    scored = purchases.train_and_score(_shop(spark, 5), path, held_out_days=2).toPandas()
    assert len(scored) == 2 * 40 * 7 and set(scored.dt) == {"2025-02-04", "2025-02-05"}
    assert scored.score.between(0, 1, inclusive="neither").all()
    assert scored.score[scored.is_order == 1].min() > scored.score[scored.is_order == 0].max()
    # The stored model scores alike, and labels of held-out days change no score.
    shop = _shop(spark, 5, flip=True)
    flipped = purchases.train_and_score(shop, str(tmp_path / "flipped"), held_out_days=2)
    keys = ["dt", "customer_id", "impression_item"]
    assert rows_of(flipped, *keys, F.round("score", 9)) == sorted(
        (tuple(r) for r in purchases.score_purchases(PipelineModel.load(path), purchases.purchase_features(shop))
         .where("dt > '2025-02-03'").select(*keys, F.round("score", 9)).collect()), key=repr)


def test_purchase_model_reads_its_rows_once(spark):
    features, seen = purchases.purchase_features(_shop(spark, 2)), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    purchases.fit_purchase_model(features.mapInPandas(count, features.schema))
    assert seen.value == features.count()


def test_purchase_model_needs_an_earlier_day(spark, tmp_path):
    path = str(tmp_path / "model")
    assert purchases.train_and_score(_shop(spark, 2), path, held_out_days=2).isEmpty()
    assert not os.path.exists(path)


def test_purchase_scores_stay_inside_bounds_with_one_label(spark, tmp_path):
    raw = raw_tables(spark, [(f"2025-02-0{d}", "r", 1, [(5, False)]) for d in (1, 2)])
    assert rows_of(purchases.train_and_score(raw, str(tmp_path / "model"), 1), "dt", "score") == [("2025-02-02", purchases.MARGIN)]
