import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelake.operators.quantiles import exact_quantiles


def _np(values, q):
    return float(np.quantile(np.array(values, dtype=float), q, method="linear"))


def test_grouped_quantiles_with_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot", float(rnd.randint(1, 50))) for _ in range(3000)]
    rows += [(k, float(rnd.randint(1, 1000))) for k in "abcdef" for _ in range(rnd.randint(1, 40))]
    rows += [("single", 7.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in exact_quantiles(df, "v", {"q10": 0.1, "q50": 0.5, "q90": 0.9}, ["k"]).collect()}
    assert "nulls" not in got
    for k in set(r[0] for r in rows) - {"nulls"}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        assert got[k]["n"] == len(vals)
        for name, q in [("q10", 0.1), ("q50", 0.5), ("q90", 0.9)]:
            assert abs(got[k][name] - _np(vals, q)) < 1e-9


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10 ** 6, max_value=10 ** 6), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.99, 1.0]))
def test_global_quantile_matches_numpy(spark, values, q):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    r = exact_quantiles(df, "v", {"x": q}, slices=3).first()
    assert r["n"] == len(values)
    assert abs(r["x"] - _np(values, q)) < 1e-6
