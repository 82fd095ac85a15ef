"""The approximate queries stay within their stated error bounds."""

from __future__ import annotations

import numpy as np

from patronage.plans import kpis, playbook, rfm


def test_approx_business_overview(spark, sf001):
    exact = kpis.business_overview(spark, sf001).first()
    approx = kpis.approx_business_overview(spark, sf001).first()
    assert abs(approx.customers - exact.customers) <= 0.05 * exact.customers
    assert (approx.transactions, approx.revenue, approx.avg_order_value) == \
        (exact.transactions, exact.revenue, exact.avg_order_value)


def test_approx_clv_summary_ranks(spark, sf001):
    values = np.sort(np.array([r.predicted_clv for r in
                               playbook.unified(spark, sf001).select("predicted_clv").collect()]))
    n = len(values)
    approx = kpis.approx_clv_summary(spark, sf001).first()
    exact = kpis.clv_summary(spark, sf001).first()
    assert (approx.customers, approx.mean_clv) == (exact.customers, exact.mean_clv)
    for q, got in ((0.5, approx.median_clv), (0.95, approx.p95_clv)):
        ranks = np.nonzero(values == got)[0] + 1
        assert len(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_approx_rfm_scores_differ_only_near_edges(spark, sf001):
    table = rfm.rfm_table(spark, sf001).toPandas().set_index("customer_id")
    exact = rfm.rfm_scores(spark, sf001).toPandas().set_index("customer_id")
    approx = rfm.approx_rfm_scores(spark, sf001).toPandas().set_index("customer_id")
    for measure, score in (("recency", "R_score"), ("frequency", "F_score"), ("monetary", "M_score")):
        values = table[measure].dropna().to_numpy(dtype=float)
        bands = [(np.quantile(values, k / 5 - 0.01), np.quantile(values, k / 5 + 0.01))
                 for k in range(1, 5)]
        diff = (approx[score] - exact[score]).abs()
        moved = diff[diff > 0].index
        for cid in moved:
            x = table.loc[cid, measure]
            inside = sum(lo <= x <= hi for lo, hi in bands)
            assert inside >= 1 and diff[cid] <= inside
