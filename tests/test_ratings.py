from brand_affinity.operators import ratings


def _edges(spark, rows):
    return spark.createDataFrame(rows, "userid string, brand_cd string, events bigint, dwell double")


def test_shares_count_null_brand_dwell_in_total(spark):
    edges = _edges(spark, [
        ("u1", "A", 2, 60.0), ("u1", "B", 1, 20.0), ("u1", None, 1, 20.0),
        ("u2", "A", 1, 0.0), ("u2", "B", 1, None),
        ("u3", "A", 1, 5.0), ("u3", "B", 1, 0.0),
    ])
    shares = {(r.userid, r.brand_cd): r.staytime_ratio for r in ratings.dwell_share(edges).collect()}
    assert shares == {("u1", "A"): 0.6, ("u1", "B"): 0.2, ("u2", "A"): 0.0, ("u2", "B"): 0.0,
                      ("u3", "A"): 1.0, ("u3", "B"): 0.0}
    positive = {(r.userid, r.brand_cd) for r in ratings.positive_ratings(ratings.dwell_share(edges)).collect()}
    assert positive == {("u1", "A"), ("u1", "B"), ("u3", "A")}


def test_zero_total_with_nonzero_stay_is_null(spark):
    edges = _edges(spark, [("u1", "A", 1, 5.0), ("u1", "B", 1, -5.0)])
    shares = {r.brand_cd: r.staytime_ratio for r in ratings.dwell_share(edges).collect()}
    assert shares == {"A": None, "B": None}


def test_recency_decay_rounds_half_to_even(spark):
    ev = spark.createDataFrame(
        [("20201231", "u", "A", 100.0), ("20201230", "u", "A", 100.0), ("20201221", "u", "A", 100.0),
         ("20201231", "u", "A", None)],
        "dt string, userid string, brand_cd string, staytime double",
    )
    out = [r.staytime for r in ratings.recency_decay(ev, "2020-12-31", 0.96).collect()]
    assert out == [96, 92, 64, None]
