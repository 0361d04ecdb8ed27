"""Tests for the nightly pipeline: stage failure recovery, retries and alerts."""

from unittest import mock

import pytest

from tests.stops import assert_same_contents, read_warehouse_contents, stopping_at
from tests.support import assert_matches_sql
from tickerloom.jobs.crosscheck import NIGHTLY_RUN_SQL
from tickerloom.jobs.nightly import StageFailed, StagePolicy, run_nightly
from tickerloom.plans.models import MODELS
from tickerloom.quality.suite import summarise_by_model
from tickerloom.warehouse.schema import HISTORY_TABLES
from tickerloom.warehouse.store import Warehouse


def test_nightly_run_resumes_after_stage_failures_and_is_idempotent(spark, odd_dir):
    warehouse = Warehouse.scratch(spark, odd_dir, *HISTORY_TABLES)
    no_retries = StagePolicy(retries=0)
    with stopping_at("fundamentals", raises="filings"):
        run_nightly(warehouse, odd_dir, policy=no_retries)
    assert not set(MODELS) & set(read_warehouse_contents(warehouse))
    with stopping_at("mart_macro_stock_correlation", raises="build"):
        run_nightly(warehouse, odd_dir, policy=no_retries)
    assert "quality_report" not in read_warehouse_contents(warehouse)

    assert_matches_sql(
        summarise_by_model(run_nightly(warehouse, odd_dir)), odd_dir, NIGHTLY_RUN_SQL
    )
    snapshot = read_warehouse_contents(warehouse)
    run_nightly(warehouse, odd_dir)
    assert_same_contents(warehouse, snapshot)


def test_stage_succeeds_on_third_retry_without_alerting():
    alerts = []
    action = mock.Mock(side_effect=[OSError(), OSError(), OSError(), "done"])
    assert (
        StagePolicy(retry_seconds=0, alert=alerts.append).run("prices", action)
        == "done"
    )
    assert not alerts


@pytest.mark.parametrize("error, attempts", [(OSError("no route"), 4)])
def test_stage_alerts_once_when_retries_are_exhausted(error, attempts):
    alerts, action = [], mock.Mock(side_effect=error)
    with pytest.raises(StageFailed, match="prices"):
        StagePolicy(retry_seconds=0, alert=alerts.append).run("prices", action)
    assert action.call_count == attempts
    assert len(alerts) == 1 and str(error) in alerts[0]


def test_stage_exceeding_deadline_alerts_but_succeeds():
    alerts = []
    assert (
        StagePolicy(deadline_seconds=-1, alert=alerts.append).run(
            "build", lambda: "done"
        )
        == "done"
    )
    assert len(alerts) == 1 and "deadline" in alerts[0]
