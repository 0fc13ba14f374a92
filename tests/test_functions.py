import hashlib

import pytest
from pyspark.sql import functions as F

from brand_affinity.functions import age_days, init_factor, round_score, score_text, window_bounds
from brand_affinity.functions.columns import score_list_text


def test_window_bounds_hold_days_plus_one():
    assert window_bounds("2020-03-01", 2) == ("20200228", "20200301")
    assert window_bounds("2020-03-01", 0) == ("20200301", "20200301")
    with pytest.raises(ValueError):
        window_bounds("2020-03-01", -1)


def test_round_halves_to_even_and_score_text(spark):
    df = spark.createDataFrame([(0.0125,), (0.0135,), (0.6004,), (0.5,), (1.0,), (0.0,), (0.25,), (12345.678,)], "x double")
    out = df.select(round_score("x").alias("r")).select("r", score_text("r").alias("t")).collect()
    assert [r.r for r in out][:3] == [0.012, 0.014, 0.6]
    assert [r.t for r in out] == ["0.012", "0.014", "0.6", "0.5", "1.0", "0.0", "0.25", "12345.678"]


def test_score_list_text_joins_without_spaces(spark):
    df = spark.createDataFrame([([0.5, 0.3, 0.2],), ([],)], "s array<double>")
    assert [r.t for r in df.select(score_list_text("s").alias("t")).collect()] == ["0.5,0.3,0.2", ""]


def test_age_days(spark):
    df = spark.createDataFrame([("20200301",), ("20200229",), ("20200228",)], "dt string")
    assert [r.a for r in df.select(age_days("dt", "2020-03-01").alias("a")).collect()] == [0, 1, 2]


def test_init_factor_matches_md5_rule(spark):
    df = spark.createDataFrame([("abc",)], "id string")
    got = df.select(init_factor(42, "u", "id", 3).alias("v")).first().v
    n = int(hashlib.md5(b"42|u|abc|3").hexdigest()[:8], 16)
    assert got == (n + 0.5) / 2**32
    assert 0 < got < 1
