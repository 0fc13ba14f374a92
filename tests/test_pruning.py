"""Pruning cascade and density; device and brand ids are made up for the test."""

from pyspark.sql import functions as F

from brand_affinity.operators import pruning


def _edges(spark, pairs):
    rows = {}
    for u, b in pairs:
        rows[(u, b)] = rows.get((u, b), 0) + 1
    data = [(u, b, n, float(n)) for (u, b), n in rows.items()]
    return spark.createDataFrame(data, "userid string, brand_cd string, events bigint, dwell double")


CASE = [("u1", "A"), ("u1", "B"), ("u1", None), ("u2", "A"), ("u2", "B"), ("u3", "B"), ("u3", "C"),
        ("u4", "C"), ("u4", "D"), ("u5", "E"), ("u5", "E"), ("u6", None), ("u6", None)]


def test_cascade_rounds_and_core(spark):
    core, stats = pruning.core_edges(_edges(spark, CASE), 2, 2, with_stats=True)
    assert [s.rows for s in stats] == [10, 8, 7, 7]
    kept = {(r.userid, r.brand_cd): r.events for r in core.collect()}
    assert set(u for u, _ in kept) == {"u1", "u2", "u5"}
    assert kept[("u1", None)] == 1 and kept[("u5", "E")] == 2


def test_core_is_idempotent(spark):
    core, _ = pruning.core_edges(_edges(spark, CASE), 2, 2)
    again, stats = pruning.core_edges(core, 2, 2, with_stats=True)
    assert len(stats) == 1
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, core.collect()), key=str)


def test_density_counts_null_brand_once(spark):
    s = pruning.interaction_stats(_edges(spark, CASE)).first()
    assert (s.users, s.brands, s.events) == (6, 6, 13)
    assert round(s.density, 3) == 36.111


def test_density_is_null_when_empty(spark):
    empty = _edges(spark, [])
    s = pruning.interaction_stats(empty).first()
    assert s.events == 0 and s.density is None


def test_few_edges_are_kept_in_few_partitions(spark):
    edges = spark.createDataFrame([(f"u{i}", "A", 9, 1.0) for i in range(20)], "userid string, brand_cd string, events long, dwell double")
    core, _ = pruning.core_edges(edges, 1, 1)
    assert core.count() == 20 and core.rdd.getNumPartitions() == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_counting_does_not_shuffle_the_devices(spark):
    stats = pruning.interaction_stats(pruning.prepare_edges(_edges(spark, CASE), 3))
    assert stats.first()["users"] == 6 and stats.first()["brands"] == 6
    assert "hashpartitioning(userid" not in stats._jdf.queryExecution().executedPlan().toString()
