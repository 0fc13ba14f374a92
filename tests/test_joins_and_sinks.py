"""Size-checked joins and the atomic publish; all rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from brand_affinity.operators.joins import dimension_join
from brand_affinity.sources.sinks import publish_orc_table


def test_hot_key_split_equals_plain_join(spark):
    fact = spark.createDataFrame([("hot", i) for i in range(50)] + [("k1", 1), ("k2", 2), (None, 3)], "k string, v int")
    dim = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k3", "three")], "k string, name string")
    dim = dim.union(spark.createDataFrame([("k4", "four")], dim.schema))
    plain = sorted(map(tuple, fact.join(dim, "k").collect()))
    for how in ("inner", "left_semi", "left_anti"):
        expected = sorted(map(tuple, fact.join(dim, "k", how).collect()), key=str)
        parts = dimension_join(fact, dim, "k", how, max_broadcast_rows=2, hot_key_rows=10)
        assert "hot_task" in parts._jdf.queryExecution().optimizedPlan().toString()  # the hot key goes to several tasks
        split = sorted(map(tuple, parts.collect()), key=str)
        broadcast = sorted(map(tuple, dimension_join(fact, dim, "k", how).collect()), key=str)
        assert split == expected and broadcast == expected
    assert len(plain) == 51


def test_publish_replaces_whole_table_and_failure_keeps_old(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = spark.createDataFrame([("u1", "A", "0.5", "")], "userid string, brand string, score string, prdid string")
    publish_orc_table(first, "published_test", root)
    second = spark.createDataFrame([("u2", "B", "0.4", ""), ("u3", "", "", "")], first.schema)
    publish_orc_table(second, "published_test", root)
    assert sorted(r.userid for r in spark.table("published_test").collect()) == ["u2", "u3"]
    # A stage that fails while the new rows are computed leaves the table whole.
    failing = second.withColumn("score", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception):
        publish_orc_table(failing, "published_test", root)
    assert sorted(r.userid for r in spark.table("published_test").collect()) == ["u2", "u3"]


def test_publish_refuses_a_table_of_another_format(spark, tmp_path):
    rows = spark.createDataFrame([("u1", "A")], "userid string, brand string")
    rows.write.format("parquet").option("path", f"{tmp_path}/old").saveAsTable("parquet_output")
    with pytest.raises(ValueError, match="not as ORC"):
        publish_orc_table(rows, "parquet_output", str(tmp_path / "tables"))
    assert spark.table("parquet_output").count() == 1


def test_job_refuses_an_empty_window_and_keeps_the_table(spark, sf0001, tmp_path):
    from brand_affinity.config import JobParams
    from brand_affinity.operators.extract import EmptyInputError
    from brand_affinity.plans import jobs

    root = str(tmp_path / "tables")
    old = spark.createDataFrame([("u0", "A", "0.5", "")], "userid string, brand string, score string, prdid string")
    publish_orc_table(old, "guarded_output", root)
    empty_window = JobParams(target_date="2020-01-01", days=0)
    with pytest.raises(EmptyInputError):
        jobs.brand_preference(spark, sf0001, empty_window, table="guarded_output", location_root=root)
    assert [r.userid for r in spark.table("guarded_output").collect()] == ["u0"]


def test_large_dimensions_give_the_same_events_and_leave_nothing_behind(spark, sf0001, monkeypatch):
    from dataclasses import replace

    from brand_affinity.config import JobParams
    from brand_affinity.operators import extract, joins
    from brand_affinity.session import checkpoint_root, folder_names
    from brand_affinity.sources import read_parquet_tables

    tables, params = read_parquet_tables(spark, sf0001), JobParams.default()
    edges = lambda p: sorted((r.userid, str(r.brand_cd), r.events, round(r.dwell or 0, 6)) for r in extract.member_brand_edges(tables, p).collect())
    events = lambda p: sorted(map(str, extract.member_brand_events(tables, p).collect()))
    before = folder_names(spark, checkpoint_root(spark))
    want = edges(params), events(params)
    hot = joins.dimension_join.__defaults__
    monkeypatch.setattr(joins.dimension_join, "__defaults__", (*hot[:2], 100, *hot[3:]))  # many hot keys
    assert (edges(replace(params, max_broadcast_rows=1)), events(replace(params, max_broadcast_rows=1))) == want
    assert folder_names(spark, checkpoint_root(spark)) == before
