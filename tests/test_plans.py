"""Physical-plan properties: pushed day filters, pruned columns, map-side top-K, no Python or cartesian steps."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from actseq.plans import jobs
from actseq.plans.training import build_training_set
from actseq.sources.raw import RawTables

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_training_set_plan(spark):
    plan = _plan(build_training_set(RawTables.load(spark, SMALL)))
    assert "WindowGroupLimit" in plan
    # The joins carrying history arrays are never estimate-based broadcasts.
    assert "SortMergeJoin LeftOuter" in plan and "SortMergeJoin Inner" in plan
    for op in FORBIDDEN:
        assert op not in plan
    cart_schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "config_id" in line]
    assert cart_schemas and all("simple_id" not in line for line in cart_schemas)


@pytest.mark.parametrize(
    "job",
    [
        jobs.training_set,
        jobs.training_set_salted,
        jobs.training_set_snapshot,
        jobs.training_set_coded,
        jobs.training_set_compact,
        jobs.sparse_sequences_roundtrip,
        jobs.delta_history_roundtrip,
        jobs.attach_history,
    ],
)
def test_items_become_rows_after_the_last_shuffle(spark, job):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        job(spark, SMALL).explain()
    above = plan.getvalue().split("Exchange")[0]
    assert "Generate explode(impressions" in above and "Sort" not in above


def test_compact_rows_split_histories_before_items_become_rows(spark):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        jobs.training_set_compact(spark, SMALL).explain()
    above, below = plan.getvalue().split("Generate explode(impressions")
    assert "recent_actions" not in above and "recent_actions" in below


def test_salted_top_k_has_no_customer_wide_sort(spark):
    plan = _plan(jobs.top_k_actions_salted(spark, SMALL))
    assert "xxhash64" in plan
    for op in FORBIDDEN:
        assert op not in plan
    assert "WindowGroupLimit" in plan


def test_snapshot_top_k_is_map_side_limited(spark):
    plan = _plan(jobs.top_k_actions(spark, SMALL))
    assert plan.count("WindowGroupLimit") >= 2
