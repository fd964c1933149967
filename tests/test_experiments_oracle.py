"""Experiment-table jobs against their plain-SQL statements, and the plateau fold against a loop."""

import math

import pytest

from fieldwork.plans import experiments as E
from tests.oracle import duck

CASES = [
    ("runs_below_target", ["run_id"]),
    ("fill_model_name", ["run_id"]),
    ("pivot_sweep_results", ["sweep_id", "k"]),
    ("best_run", ["sweep_id"]),
    ("best_run_per_k", ["sweep_id", "k"]),
    ("append_results", None),
    ("write_sweep_summary", ["run_id"]),
    ("write_winners_by_k", ["sweep_id", "k"]),
    ("best_epoch", ["run_id", "epoch"]),
    ("early_stop_point", ["run_id"]),
    ("learning_curves", ["run_id", "epoch", "metric"]),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _plateaus(losses, patience=10, threshold=1e-4, factor=0.5, floor=1e-6, rate=1e-3):
    best, wait, out = math.inf, 0, []
    for epoch, loss in losses:
        if loss < best - threshold:
            best, wait = loss, 0
        else:
            wait += 1
        if wait >= patience and rate > floor:
            rate = max(rate * factor, floor)
            out.append((epoch, rate))
            wait = 0
    return out


def test_plateau_events_match_a_loop(spark, sf001, con):
    rows = con.sql(
        "SELECT run_id, epoch, val_loss FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch "
        "ORDER BY logged_at DESC, val_loss ASC NULLS LAST) AS k FROM training_history) "
        "WHERE k = 1 AND val_loss IS NOT NULL AND NOT isnan(val_loss) ORDER BY run_id, epoch"
    ).fetchall()
    series = {}
    for run, epoch, loss in rows:
        series.setdefault(run, []).append((epoch, loss))
    expected = sorted((run, e, r) for run, s in series.items() for e, r in _plateaus(s))
    got = sorted((r.run_id, r.epoch, r.new_lr) for r in E.plateau_events(spark, sf001).collect())
    assert len(got) == len(expected) and len(got) > 0
    for a, b in zip(got, expected):
        assert a[:2] == b[:2] and math.isclose(a[2], b[2], rel_tol=1e-12)
