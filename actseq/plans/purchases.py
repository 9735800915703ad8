"""A purchase model: how likely a shown item is bought, given the customer's latest actions.

The model sees a shown item only through a few steps: how recently the customer clicked, carted
or ordered it, how often, and how long the history is. All steps are powers of two of at most K,
so rows fall into a bounded number of combinations. The model is fitted to the number of rows
per combination and label, which gives the same result as fitting every row.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actseq import schemas as S
from actseq.operators.assemble import encode_label, rankings_with_history, shown_items
from actseq.plans.training import anchor_histories
from actseq.sources.raw import RawTables

KEYS = ["dt", "customer_id", "ranking_id", "impression_item", "is_order"]
STEPS = [*(f"last_{name}" for name in S.ACTION_TYPES), "repeats", "history"]
#: Scores stay this far from 0 and 1, also where all learned labels are the same.
MARGIN = 1e-6
#: Weight of the prior belief that a step doesn't matter. It keeps chance in small tables from showing
#: in the scores, and fades as rows are added.
PRIOR = 20.0


def _step(number: Column) -> Column:
    """0 for none, then 1 for 1, 2 for 2 and 3, 3 for 4 to 7 and so on."""
    return F.when(number > 0, F.floor(F.log2(number)) + 1).otherwise(0).cast("int")


def purchase_features(
    raw: RawTables, max_actions: int = S.DEFAULT_MAX_ACTIONS, lookback_days: int = S.DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """One row per shown item: its keys and label as in the training set, and the model's steps.

    Histories are used as they are, without padding. Without a history or an item, steps are 0.
    """
    rankings = rankings_with_history(raw.impressions, anchor_histories(raw, max_actions, lookback_days), ["customer_id", "dt"])
    history, item = F.col("recent_actions"), F.col("item_id")

    def items_of(action_type: int) -> Column:
        return F.transform(history, lambda entry: F.when(entry["action_type"] == action_type, entry["item_id"]))

    # Made once per ranking, so that each shown item is looked up in plain arrays of ids.
    by_type = {f"items_{name}": items_of(code) for name, code in S.ACTION_TYPES.items()}
    shown = shown_items(rankings.withColumns({**by_type, "items": history["item_id"]}), *by_type, "items")
    numbers = [F.array_position(name, item) for name in by_type]
    numbers += [F.size("items") - F.size(F.array_remove("items", item)), F.size("items")]
    return shown.select(
        "dt", "customer_id", "ranking_id", item.alias("impression_item"), encode_label(F.col("is_order")).alias("is_order"),
        *(_step(number).alias(step) for step, number in zip(STEPS, numbers, strict=True)),
    )


def fit_purchase_model(features: DataFrame) -> PipelineModel:
    """A logistic regression over the steps, fitted to all rows of ``features``.

    Fitting reads the counts several times, so they are kept until it is done.
    """
    counts = features.groupBy(*STEPS, "is_order").agg(F.count(F.lit(1)).cast("double").alias("rows")).persist()
    marks = [f"{step}_marks" for step in STEPS]
    encoder = OneHotEncoder(inputCols=STEPS, outputCols=marks, handleInvalid="keep")
    regularization = PRIOR / (counts.agg(F.sum("rows")).first()[0] or 1)
    regression = LogisticRegression(labelCol="is_order", weightCol="rows", regParam=regularization, standardization=False)
    model = Pipeline(stages=[encoder, VectorAssembler(inputCols=marks, outputCol="features"), regression]).fit(counts)
    counts.unpersist()
    return model


def score_purchases(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each row's keys with the estimated probability that the item is bought, within (0, 1)."""
    chance = vector_to_array("probability")[1]
    score = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance))
    return model.transform(features).select(*KEYS, score.alias("score"))


def train_and_score(
    raw: RawTables,
    path: str,
    held_out_days: int = 7,
    max_actions: int = S.DEFAULT_MAX_ACTIONS,
    lookback_days: int = S.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Learn from all but the latest impression days, store the model at ``path`` and score those days.

    ``PipelineModel.load(path)`` and ``score_purchases`` score later days. With no day left to
    learn from, no model is stored and there are no rows.
    """
    days = raw.impressions.where((F.size("impressions") > 0) & F.col("dt").isNotNull()).select("dt").distinct()
    latest = [row.dt for row in days.orderBy(F.desc("dt")).limit(held_out_days + 1).collect()]
    if len(latest) <= held_out_days:
        nothing = raw.impressions.where(F.lit(False)).select("dt", "customer_id", "ranking_id")
        return nothing.selectExpr("*", "0L AS impression_item", "0 AS is_order", "0D AS score")
    held_out = F.coalesce(F.col("dt") > latest[-1], F.lit(False))
    learned, later = (
        purchase_features(replace(raw, impressions=raw.impressions.where(part)), max_actions, lookback_days)
        for part in (~held_out, held_out)
    )
    fit_purchase_model(learned).write().save(path)
    return score_purchases(PipelineModel.load(path), later)
