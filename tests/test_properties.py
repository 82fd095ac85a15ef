"""Property tests of the distributed order statistics against NumPy."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.operators.ordered import exact_quantiles, prefix_sums

PROBS = [0.0, 0.1, 0.2, 0.33, 0.5, 0.66, 0.7, 0.9, 0.95, 1.0]

values = st.lists(st.one_of(st.integers(-5, 5).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                  min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(values, min_size=1, max_size=3))
def test_exact_quantiles_match_numpy(spark, groups):
    rows = [(g, v) for g, vs in enumerate(groups) for v in vs]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.quantiles for r in
           exact_quantiles(df, "v", PROBS, by=["g"]).collect()}
    for g, vs in enumerate(groups):
        np.testing.assert_allclose(got[g], np.quantile(np.array(vs), PROBS), rtol=1e-12, atol=1e-9)


def test_exact_quantiles_on_a_large_tied_column(spark):
    """Above the small-sample size the sketch window is used; ties dominate."""
    n = 30_000
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit(7.0))
                               .otherwise((F.col("id") * 7919) % 10007).cast("double").alias("v"))
    got = exact_quantiles(df, "v", PROBS).first().quantiles
    want = np.quantile(np.array([r.v for r in df.collect()]), PROBS)
    np.testing.assert_allclose(got, want, rtol=1e-12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(vs=st.lists(st.integers(0, 20), min_size=1, max_size=80))
def test_prefix_sums_are_running_totals(spark, vs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vs)], "id long, v long")
    out = prefix_sums(df, order=["v", "id"], sums=["v"], num_partitions=3)
    got = [r.cum_v for r in out.orderBy("v", "id").collect()]
    order = sorted(range(len(vs)), key=lambda i: (vs[i], i))
    assert got == list(np.cumsum([vs[i] for i in order]))
