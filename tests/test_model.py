"""One multiplicative update, and scoring with hand-made factors (made-up ids)."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brand_affinity.operators import nmf, ranking, scoring
from brand_affinity.operators.exposure import restricted_exposure


def _model(spark, users, brands, n=1):
    u = spark.createDataFrame([(k, [float(v)] * n if not isinstance(v, list) else v) for k, v in users], "userid string, p array<double>")
    b = spark.createDataFrame([(k, [float(v)] * n if not isinstance(v, list) else v) for k, v in brands], "brand_cd string, q array<double>")
    return nmf.FactorModel(u, b, n, True)


def test_one_epoch_matches_hand_computation(spark):
    ratings = spark.createDataFrame(
        [("u1", "A", 0.6), ("u1", "B", 0.4), ("u2", "A", 1.0)], "userid string, brand_cd string, staytime_ratio double"
    )
    model = _model(spark, [("u1", 0.5), ("u2", 0.5)], [("A", 0.5), ("B", 0.5)])
    step = nmf.nmf_epoch(ratings, model, 0.06)
    p = {r.userid: r.p[0] for r in step.users.collect()}
    q = {r.brand_cd: r.q[0] for r in step.brands.collect()}
    assert p["u1"] == pytest.approx(0.806452, abs=1e-6)
    assert p["u2"] == pytest.approx(1.612903, abs=1e-6)
    assert q["A"] == pytest.approx(1.290323, abs=1e-6)
    assert q["B"] == pytest.approx(0.645161, abs=1e-6)
    assert min(1.0, p["u2"] * q["B"]) == 1.0


def test_fit_is_reproducible_and_non_negative(spark):
    ratings = nmf.prepare_ratings(spark.createDataFrame(
        [("u1", "A", 0.6), ("u1", "B", 0.4), ("u2", "A", 1.0), ("u3", "B", 0.3), ("u3", "C", 0.7)],
        "userid string, brand_cd string, staytime_ratio double",
    ))
    m1, err = nmf.nmf_fit(ratings, n_factors=3, n_epochs=4, track_error=True)
    m2, _ = nmf.nmf_fit(ratings, n_factors=3, n_epochs=4)
    a = sorted(map(tuple, nmf.factors_long(m1).collect()))
    b = sorted(map(tuple, nmf.factors_long(m2).collect()))
    assert a == b
    assert all(v >= 0 for *_, v in a)
    assert [e for e, _, _ in err] == list(range(5))


def _some_ratings(spark):
    rows = [(f"u{u}", f"B{b}", ((u * 7 + b * 3) % 10 + 1) / 20) for u in range(30) for b in range(12) if (u + b) % 3]
    return nmf.prepare_ratings(spark.createDataFrame(rows, "userid string, brand_cd string, staytime_ratio double"))


def _factors(model):
    return {(r.side, r.id, r.f): r.value for r in nmf.factors_long(model).collect()}


def test_models_fitted_together_follow_the_update_formula(spark, monkeypatch):
    monkeypatch.setattr(nmf.device_blocks, "BLOCK_RATINGS", 50)  # several blocks in a task
    monkeypatch.setattr(nmf, "_TASK_RATINGS", 100)  # and several tasks
    ratings = _some_ratings(spark)
    settings = [(3, 2, 0.06), (5, 3, 0.02), (2, 0, 0.06)]
    models, errors = nmf.fit_settings(ratings, settings, track_error=True)
    for (factors, epochs, reg), model, found in zip(settings, models, errors):
        step = nmf.init_factors(ratings, factors, 42, 1000)
        rmse = [nmf.training_rmse(ratings, step).first().rmse]
        for _ in range(epochs):
            step = nmf.nmf_epoch(ratings, step, reg)
            rmse.append(nmf.training_rmse(ratings, step).first().rmse)
        assert _factors(model) == pytest.approx(_factors(step), rel=1e-9)
        assert [e for e, _, _ in found] == list(range(epochs + 1))
        assert [r for _, _, r in found] == pytest.approx(rmse, rel=1e-9)


def test_brands_beyond_the_broadcast_limit_give_the_same_model(spark):
    ratings = _some_ratings(spark)
    small, large = (nmf.nmf_fit(ratings, 3, 3, max_broadcast_rows=rows)[0] for rows in (1000, 5))
    assert _factors(small) == pytest.approx(_factors(large), rel=1e-9)


def test_an_epoch_of_a_small_model_takes_few_tasks(spark):
    """Epochs are many; each must cost what its ratings need, not a task per shuffle partition and model."""
    ratings, context = _some_ratings(spark), spark.sparkContext
    tracker, tasks = context.statusTracker(), {}
    for epochs in (2, 8):
        context.setJobGroup(f"epochs-{epochs}", "fit")
        nmf.nmf_fit(ratings, 3, epochs)
        stages = {s for j in tracker.getJobIdsForGroup(f"epochs-{epochs}") for s in tracker.getJobInfo(j).stageIds}
        tasks[epochs] = sum(tracker.getStageInfo(s).numCompletedTasks for s in stages if tracker.getStageInfo(s))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks[8] - tasks[2] <= 6 * 3


def _flagged(spark, rows, restricted):
    ratings = spark.createDataFrame(rows, "userid string, brand_cd string, staytime_ratio double")
    rset = spark.createDataFrame([(b,) for b in restricted], "brd_id string")
    return restricted_exposure(ratings, rset, 1000), rset


def test_rank_suppress_and_format(spark):
    # One factor: device factor 1 and brand factor s make every prediction s.
    brands = [("R", 0.45), ("A", 0.2), ("B", 0.3996), ("C", 0.4004)]
    users = [("u1", 0.25), ("u2", 1.0), ("u3", 1.0)]
    flagged, rset = _flagged(spark, [
        ("u1", "R", 0.5), ("u1", "A", 0.3), ("u1", "B", 0.2),
        ("u2", "A", 0.6004), ("u2", "B", 0.3996),
        ("u3", "A", 0.5), ("u3", "B", 0.5),
    ], ["R"])
    model = _model(spark, users, brands)
    devices = scoring.device_rows(flagged, model)
    lists = {r.userid: (r.brands, r.scores) for r in scoring.ranked_lists(devices, model, rset, 3, 1000).collect()}
    assert lists["u1"] == (["R", "A", "B"], [0.5, 0.3, 0.2])
    # u2: A 0.6 observed, R 0.45 predicted, B 0.4 and C 0.4 tie, B wins the tie; R suppressed
    assert lists["u2"] == (["A", "B"], [0.6, 0.4])
    out = {r.userid: (r.brand, r.score, r.prdid) for r in
           ranking.format_output(scoring.ranked_lists(devices, model, rset, 3, 1000)).collect()}
    assert out["u2"] == ("A,B", "0.6,0.4", "")
    ranked = scoring.rank_brands(devices, model, rset, 1, 1000)
    collected = {r.userid: r.brands for r in ranking.collect_ranked_lists(ranked).collect()}
    assert collected["u3"] == ["A"]


def test_unexposed_device_can_end_with_empty_list(spark):
    flagged, rset = _flagged(spark, [("u3", "A", 0.5), ("u3", "B", 0.5)], ["R"])
    model = _model(spark, [("u3", 1.0)], [("R", 0.7), ("A", 0.5), ("B", 0.5)])
    devices = scoring.device_rows(flagged, model)
    got = scoring.ranked_lists(devices, model, rset, 1, 1000).collect()
    assert [(r.userid, r.brands, r.scores) for r in got] == [("u3", [], [])]
    out = ranking.format_output(scoring.ranked_lists(devices, model, rset, 1, 1000)).first()
    assert (out.brand, out.score, out.prdid) == ("", "", "")


def test_blocked_brands_give_the_same_lists(spark):
    flagged, rset = _flagged(spark, [
        ("u1", "A", 0.2), ("u1", "B", 0.1), ("u2", "C", 0.9), ("u2", "R", 0.05)], ["R"])
    model = _model(spark, [("u1", [1.0, 0.2]), ("u2", [0.3, 0.9])],
                   [("A", [0.1, 0.5]), ("B", [0.4, 0.4]), ("C", [0.9, 0.1]), ("D", [0.2, 0.3]), ("R", [0.6, 0.6])], n=2)
    devices = scoring.device_rows(flagged, model)
    one = {r.userid: (r.brands, r.scores) for r in scoring.ranked_lists(devices, model, rset, 3, 1000).collect()}
    blocks = {r.userid: (r.brands, r.scores) for r in scoring.ranked_lists(devices, model, rset, 3, 2).collect()}
    assert one == blocks


def test_cut_ties_count_brands_of_all_blocks(spark):
    # Every prediction equals the brand's factor; made-up ids.
    flagged, rset = _flagged(spark, [("u1", "A", 0.9), ("u2", "A", 0.7), ("u2", "F", 0.6)], ["R"])
    model = _model(spark, [("u1", 1.0), ("u2", 1.0)], [("A", 0.3), ("B", 0.5), ("C", 0.5), ("D", 0.5001), ("E", 0.2), ("F", 0.1)])
    devices = scoring.device_rows(flagged, model)
    ties = lambda k, rows: sorted(map(tuple, scoring.cut_ties(devices, model, rset, k, rows).collect()))
    for rows in (3, 1000):
        assert ties(2, rows) == [("u1", 0.5, 3, 1)]
        assert ties(3, rows) == [("u1", 0.5, 3, 2), ("u2", 0.5, 3, 1)]
        assert ties(5, rows) == [] and ties(6, rows) == [] and ties(9, rows) == []


def test_an_epoch_takes_a_task_per_core_until_tasks_hold_too_much():
    assert nmf._tasks(0, 12) == 1
    assert nmf._tasks(120_000, 12) == 3
    assert nmf._tasks(3_000_000, 12) == 12
    assert nmf._tasks(36_000_000, 12) == 72


def test_grid_cells_leave_a_task_as_one_row_per_device():
    block = {"brands": np.array(["A", "B", "C"], dtype=object), "q": np.array([[0.5], [2.0], [0.0]])}
    devices = pa.RecordBatch.from_pylist([{"userid": f"u{i}", "p": [1.0], "rated_brands": ["C"], "rated_scores": [0.25]} for i in range(4)])
    (out,) = scoring._make_grid(SimpleNamespace(value=block), 1)([devices])
    assert out.num_rows == 4
    assert out.to_pylist()[3] == {"userid": "u3", "est": [0.5, 1.0, 0.0], "score": [0.5, 1.0, 0.25], "observed": [False, False, True]}


def test_best_columns_put_ties_in_column_order():
    shown = np.random.default_rng(1).integers(0, 6, (50, 40)) / 5
    for k in (1, 7, 40):
        assert (scoring.best_columns(shown, k) == np.argsort(-shown, axis=1, kind="stable")[:, :k]).all()


def test_best_cells_are_those_of_all_scores_ranked():
    r = np.random.default_rng(3)
    brands = np.array([f"B{i:03d}" for i in range(90)], dtype=object)
    block = {"brands": brands, "q": np.round(r.random((90, 4)), 1) * (r.random((90, 1)) < 0.7), "restricted": np.zeros(90, bool)}
    devices = pd.DataFrame({"userid": [f"u{i}" for i in range(200)], "p": np.round(r.random((200, 4)) * r.random((200, 1)), 2).tolist()})
    devices["rated_brands"] = [sorted(r.choice(brands, i % 5, replace=False)) + ["unknown"] for i in range(200)]
    devices["rated_scores"] = [[*r.random(i % 5) * 1.2, 0.5] for i in range(200)]
    _, score, observed = scoring.score_chunk(devices, block, 4)
    shown = scoring.rounded(score)
    for k in (1, 10, 90):
        order = np.argsort(-shown, axis=1, kind="stable")[:, :k]
        for found, expected in zip(scoring.best_cells(devices, block, k), (order, np.take_along_axis(shown, order, 1), np.take_along_axis(observed, order, 1))):
            assert (found == expected).all()


def test_every_core_has_as_many_tasks_of_a_large_fit():
    assert [nmf._tasks(n, 8) for n in (1, 120_000, 4_000_000, 4_000_001, 9_000_000)] == [1, 3, 8, 16, 24]
