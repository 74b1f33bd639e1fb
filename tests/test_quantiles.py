import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.operators import quantiles


def _brute(values, p, kind):
    xs = sorted(values)
    n = len(xs)
    if kind == "nearest":
        r = math.ceil(round(p * 10**6) * n / 10**6)
    elif kind == "lower":
        r = math.floor((n - 1) * p) + 1
    else:
        r = min(math.floor((n - 1) * p) + 2, n)
    return xs[max(r, 1) - 1]


def test_nearest_rank_fences_example(spark):
    df = spark.createDataFrame([(float(v),) for v in [*range(1, 11), 100]], "v double")
    out = quantiles.exact_ranks(
        df, [], "v", [quantiles.RankRequest("a", 0.1), quantiles.RankRequest("b", 0.9)]
    ).collect()[0]
    assert (out["a"], out["b"]) == (2.0, 10.0)
    lo, hi = quantiles.fences(F.lit(out["a"]), F.lit(out["b"]), 1.5)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).collect()[0]
    assert (row["lo"], row["hi"]) == (-10.0, 22.0)


@pytest.mark.parametrize("partitions, max_candidates", [(1, quantiles.MAX_CANDIDATES), (7, quantiles.MAX_CANDIDATES), (5, 40)])
def test_exact_ranks_match_sorting_in_any_partitioning(spark, partitions, max_candidates):
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 5), ("b", 1000), ("c", 40000)):
        for _ in range(n):
            # repeated values on purpose: ties and copies must count
            rows.append((g, float(rng.randint(0, 300)) / 4 if g != "c" else rng.gauss(10, 3)))
    rows.append(("b", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(partitions)
    reqs = [
        quantiles.RankRequest("p10", 0.1),
        quantiles.RankRequest("p90", 0.9),
        quantiles.RankRequest("q1a", 0.25, "lower"),
        quantiles.RankRequest("q1b", 0.25, "upper"),
        quantiles.RankRequest("p50", 0.5),
    ]
    got = {
        r["g"]: r
        for r in quantiles.exact_ranks(df, ["g"], "v", reqs, accuracy=1000, max_candidates=max_candidates).collect()
    }
    for g in ("a", "b", "c"):
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g]["n"] == len(values)
        for req in reqs:
            assert got[g][req.name] == _brute(values, req.p, req.kind), (g, req)


def test_empty_input_gives_no_groups(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert quantiles.exact_ranks(df, ["g"], "v", [quantiles.RankRequest("a", 0.5)]).count() == 0


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=300),
    p=st.sampled_from([0.1, 0.25, 0.5, 0.75, 0.9]),
    partitions=st.integers(min_value=1, max_value=6),
)
def test_exact_ranks_property(spark, values, p, partitions):
    df = spark.createDataFrame([(float(v) / 4,) for v in values], "v double").repartition(partitions)
    reqs = [
        quantiles.RankRequest("near", p),
        quantiles.RankRequest("lo", p, "lower"),
        quantiles.RankRequest("hi", p, "upper"),
    ]
    got = quantiles.exact_ranks(df, [], "v", reqs, accuracy=100, max_candidates=8).collect()[0]
    xs = [float(v) / 4 for v in values]
    for req in reqs:
        assert got[req.name] == _brute(xs, req.p, req.kind)
