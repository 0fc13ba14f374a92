"""Products beside the brands of a list, against a plain loop (made-up ids)."""

import numpy as np
import pytest

from brand_affinity.operators import products


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_list_products_equal_a_plain_loop(spark, max_broadcast_rows):
    r = np.random.default_rng(4)
    brands = {f"p{i:02}": {f"b{i % 4}"} for i in range(30)}
    brands["p01"].add("b0")  # filed under two brands
    viewed = {(f"u{u}", f"p{p:02}") for u in range(12) for p in range(28) if r.random() < 0.3}
    viewed |= {("all", p) for p in brands if p != "p29"} | {("u1", "unlisted")}
    lists = {"u0": ["b3", "b0"], "u1": ["b1"], "all": ["b2", "b1"], "unseen": ["b0", "none"], "empty": []}
    devices = {p: sum(v == p for _, v in viewed) for p in brands}
    want = []
    for u, own in lists.items():
        for position, b in enumerate(own, 1):
            new = [p for p in brands if b in brands[p] and devices[p] and (u, p) not in viewed]
            want += [(u, b, i, position, p, devices[p]) for i, p in enumerate(sorted(new, key=lambda p: (-devices[p], p))[:3], 1)]
    catalog = [(p, b, "N") for p, own in brands.items() for b in own] + [("p00", None, "N"), ("p05", "b0", "Y"), ("p03", "b3", "N")]
    got = products.list_products(
        spark.createDataFrame(list(lists.items()), "userid string, brands array<string>"),
        spark.createDataFrame(sorted(viewed), "userid string, itemid string"),
        spark.createDataFrame(catalog, "prd_id string, brd_id string, deal_flag string"),
        3,
        max_broadcast_rows,
    )
    assert sorted(map(tuple, got.collect())) == sorted(want)
