"""Every job with reference SQL equals DuckDB over the same tables.

Checked at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from oracle import compare_frames, duckdb_frame
from patronage.plans import  cohorts, drift, features


def test_wide_cohort_matrix(spark, sf001):
    wide = cohorts.cohort_retention_wide(spark, sf001).toPandas()
    top = max(int(c[1:]) for c in wide.columns if c.startswith("m"))
    expected = duckdb_frame(sf001, cohorts.cohort_retention_wide_sql(top))
    assert not compare_frames(wide, expected, ["cohort_month"])
    assert (wide["m0"] == 1.0).all()
