"""Small hand-derived cases, one per documented rule or edge case."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from patronage.operators import cohorts, drift, features, kpis, logs, playbook, rfm
from patronage.operators.ordered import exact_quantiles
from patronage.schemas import CUSTOMER_STATUS, PURCHASES

D = dt.datetime


def purchases(spark, rows):
    """rows of (customer_id, order_id, order_date, amount[, category, channel])."""
    full = []
    for r in rows:
        cid, oid, when, amount = r[:4]
        cat = r[4] if len(r) > 4 else "A"
        chan = r[5] if len(r) > 5 else "web"
        full.append((cid, str(oid), when, None if amount is None else str(amount), cat, chan,
                     1, None, None, None, None))
    return spark.createDataFrame(full, PURCHASES)


@pytest.fixture()
def shared(spark):
    # Five small purchases, made up for the test.
    return purchases(spark, [
        (1, 10, D(2024, 1, 5), 100, "A", "web"),
        (1, 11, D(2024, 1, 10), 150, "B", "web"),
        (2, 20, D(2024, 2, 1), 70, "A", "app"),
        (2, 21, D(2024, 2, 10), 90, "C", "ref"),
        (3, 30, D(2024, 3, 1), 200, "B", "web"),
    ])


def by_id(df, key="customer_id"):
    return {r[key]: r for r in df.collect()}


def test_feature_store_of_shared_table(shared):
    cut = features.label_cutoff(shared).first()["cutoff"]
    assert cut == D(2024, 2, 8, 4, 48)
    fs = by_id(features.feature_store(shared, None))
    expected = {1: (52, 2, 250, 6, 2, 1, 1.0, 0), 2: (21, 2, 160, 10, 2, 2, 1.0, 90),
                3: (1, 1, 200, 1, 1, 1, 1.0, 200)}
    for cid, (rec, freq, mon, ten, cat, chan, xs, fut) in expected.items():
        r = fs[cid]
        assert (r.recency, r.frequency, r.monetary, r.tenure) == (rec, freq, mon, ten)
        assert (r.category_diversity, r.channel_diversity, r.cross_sell_rate) == (cat, chan, xs)
        assert r.future_clv == fut and r.total_revenue == mon and r.cart_conversion_rate == 0.0
        assert (r.persona, r.is_subscriber, r.subscription_plan, r.is_churned) == ("Unknown", 0, "None", 0)


def test_rfm_of_shared_table(shared):
    seg = by_id(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_table(shared))))
    expected = {1: (52, 2, 125.0, 5, 250.0, 533, "Loyal"), 2: (21, 2, 80.0, 9, 160.0, 331, "Loyal"),
                3: (1, 1, 200.0, 0, 200.0, 115, "Hibernating")}
    for cid, want in expected.items():
        r = seg[cid]
        assert (r.recency, r.frequency, r.monetary, r.tenure_days, r.total_revenue,
                r.RFM_score, r.rfm_segment) == want


def test_cohorts_of_shared_table(shared):
    ret = cohorts.cohort_retention(cohorts.cohort_activity(shared)).collect()
    assert sorted((r.cohort_month.month, r.cohort_index, r.cohort_size, r.retention) for r in ret) == [
        (1, 0, 1, 1.0), (2, 0, 1, 1.0), (3, 0, 1, 1.0)]


@pytest.fixture()
def rfm_rows(spark):
    # Four small purchases, made up for the test.
    return purchases(spark, [
        (1, 10, D(2024, 1, 1), 100), (1, 11, D(2024, 2, 1), 120),
        (2, 20, D(2024, 1, 10), 60), (3, 30, D(2024, 3, 1), 80),
    ])


def test_rfm_test_table(rfm_rows):
    seg = by_id(rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_table(rfm_rows))))
    expected = {1: (30, 2, 110.0, 31, 220.0, 335, "Loyal"), 2: (52, 1, 60.0, 0, 60.0, 511, "At Risk"),
                3: (1, 1, 80.0, 0, 80.0, 113, "Hibernating")}
    for cid, want in expected.items():
        r = seg[cid]
        assert (r.recency, r.frequency, r.monetary, r.tenure_days, r.total_revenue,
                r.RFM_score, r.rfm_segment) == want


def test_cohort_retention_fills_future_offsets(rfm_rows):
    ret = cohorts.cohort_retention(cohorts.cohort_activity(rfm_rows)).collect()
    got = {(r.cohort_month.month, r.cohort_index): (r.cohort_size, r.retention) for r in ret}
    assert got == {(1, 0): (2, 1.0), (1, 1): (2, 0.5), (3, 0): (1, 1.0), (3, 1): (1, 0.0)}


def quantile_scores(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    edges = exact_quantiles(df, "v", rfm.QUINTILES).select("quantiles").scalar()
    scored = df.withColumn("_e", edges).select("id", rfm.quantile_score(F.col("v"), F.col("_e")).alias("s"))
    return [r.s for r in scored.orderBy("id").collect()]


def test_collapsed_bins_share_scores(spark):
    assert quantile_scores(spark, [1, 1, 1, 1, 1, 1, 2, 3, 4, 9]) == [1, 1, 1, 1, 1, 1, 2, 2, 3, 3]


def test_constant_column_scores_one_and_tiers_high(spark):
    assert quantile_scores(spark, [3, 3, 3]) == [1, 1, 1]
    df = spark.createDataFrame([(i, 3.0) for i in range(3)], "customer_id long, predicted_clv double")
    tiers = [r.value_tier for r in playbook.with_tiers(df).collect()]
    assert tiers == ["High"] * 3


def test_part_of_a_day_is_zero_days(spark):
    rows = purchases(spark, [(1, 1, D(2024, 1, 1, 23), 10), (1, 2, D(2024, 1, 2, 1), 10)])
    assert rfm.rfm_table(rows).first().tenure_days == 0
    assert features.purchase_features(rows).first().tenure == 1


def test_dirty_amounts_and_categories(spark):
    # Deliberately malformed amounts, made up for the test.
    rows = purchases(spark, [
        (1, 1, D(2024, 1, 1), "abc"), (1, 2, D(2024, 1, 1), "NaN"), (1, 3, D(2024, 1, 1), None),
        (1, 4, D(2024, 1, 1), " 12.5 "), (1, 5, D(2024, 1, 1), "12,50"), (1, 6, D(2024, 1, 1), "-3"),
        (1, 7, D(2024, 1, 1), "1.2.3"), (1, 8, D(2024, 1, 1), ""),
    ]).withColumn("category", F.when(F.col("order_id") == "1", None).otherwise(F.col("category")))
    clean = {r.order_id: r for r in features.clean_purchases(rows).collect()}
    assert [clean[str(i)].amount for i in range(1, 9)] == [0.0, 0.0, 0.0, 12.5, 0.0, -3.0, 0.0, 0.0]
    assert clean["1"].category == "Unknown" and clean["2"].category == "A"
    table = rfm.rfm_table(rows).first()
    assert table.monetary == pytest.approx(4.75) and table.total_revenue == pytest.approx(9.5)


def test_customer_without_status_gets_defaults(spark, shared):
    # Status rows made up for the test (customer 1 sent twice, 9 never bought).
    status = spark.createDataFrame(
        [(1, "Loyalist", 1, None, None, None, None, None, None, None, None),
         (1, "Loyalist", 1, None, None, None, None, None, None, None, None),
         (9, "DealSeeker", 0, "Pro", 1, None, None, None, None, None, None)], CUSTOMER_STATUS)
    fs = by_id(features.feature_store(shared, status))
    assert len(fs) == 3
    assert (fs[1].persona, fs[1].is_subscriber, fs[1].subscription_plan, fs[1].is_churned) == \
        ("Loyalist", 1, "None", 0)
    assert (fs[2].persona, fs[2].is_subscriber, fs[2].subscription_plan, fs[2].is_churned) == \
        ("Unknown", 0, "None", 0)


def test_rounding_ties_to_even(spark):
    from patronage.functions import round_half_even
    row = spark.range(1).select(round_half_even(F.lit(1 / 16)).alias("a"),
                                round_half_even(F.lit(203 / 400)).alias("b")).first()
    assert (row.a, row.b) == (0.062, 0.507)


def test_playbook_rules(spark):
    df = spark.createDataFrame(
        [(1, 100.0, "loyalist", 0), (2, 1000.0, "DealSeeker", 0), (3, 2000.0, "Loyalist", 0),
         (4, 5000.0, "HighSpender", 1)],
        "customer_id long, predicted_clv double, persona string, is_churned int")
    tier = playbook.value_tier(F.col("predicted_clv"), F.lit(991.0), F.lit(1980.0))
    cost = playbook.campaign_cost(F.col("predicted_clv"), tier)
    uplift = F.col("predicted_clv") * playbook.uplift_factor(F.col("persona"), F.col("is_churned"))
    got = df.select("customer_id", tier.alias("t"), cost.alias("c"), uplift.alias("u"),
                    (uplift - cost).alias("r")).orderBy("customer_id").collect()
    want = [("Low", 50, 12, -38), ("Medium", 50, 100, 50), ("High", 160, 300, 140),
            ("High", 400, 540, 140)]
    for r, (t, c, u, roi) in zip(got, want):
        assert r.t == t and r.c == pytest.approx(c) and r.u == pytest.approx(u)
        assert r.r == pytest.approx(roi)


def test_action_and_offer_rules(spark):
    df = spark.createDataFrame(
        [(1, "High", "Others", "HighSpender", 0, 1), (2, "Low", "Champions", "Loyalist", 0, 0),
         (3, "Low", "Loyal", "DealSeeker", 0, 0), (4, "Medium", "At Risk", "x", 1, 0),
         (5, "Low", "Hibernating", "loyalist", 0, 0), (6, "Medium", "Others", "y", 0, 0)],
        "id int, tier string, seg string, persona string, sub int, churned int")
    got = df.select(
        playbook.recommended_action(F.col("churned"), F.col("tier"), F.col("seg")).alias("a"),
        playbook.suggested_offer(F.col("persona"), F.col("sub"), F.col("tier")).alias("o")
    ).collect()
    assert [r.a for r in got] == [playbook.ACTION_WIN_BACK_PREMIUM, playbook.ACTION_CHAMPIONS,
                                  playbook.ACTION_LOYAL, playbook.ACTION_AT_RISK,
                                  playbook.ACTION_HIBERNATING, playbook.ACTION_DEFAULT]
    assert [r.o for r in got] == [playbook.PERSONA_OFFERS["HighSpender"],
                                  playbook.PERSONA_OFFERS["Loyalist"],
                                  playbook.PERSONA_OFFERS["DealSeeker"], playbook.OFFER_SUBSCRIBER,
                                  playbook.OFFER_LOW_TIER, playbook.OFFER_DEFAULT]


def samples(spark, base, current, feature="x"):
    rows = [("baseline", feature, float(v)) for v in base] + \
           [("current", feature, float(v)) for v in current]
    return spark.createDataFrame(rows, "side string, feature string, value double")


def test_identical_samples_show_no_drift(spark):
    s = samples(spark, range(50), range(50))
    assert drift.psi_own_bins(s).first().psi == 0.0
    assert drift.psi_baseline_bins(s).first().psi == 0.0
    ks = drift.ks_two_sample(s).first()
    assert (ks.ks_stat, ks.ks_p_value) == (0.0, 1.0)


def test_pure_shift(spark):
    s = samples(spark, range(1, 101), range(101, 201))
    assert drift.psi_own_bins(s).first().psi == pytest.approx(0.0, abs=1e-9)
    # nine empty current buckets (floored at 0.0001) and one holding everything
    want = 9 * (0.1 - 0.0001) * math.log(0.1 / 0.0001) + (0.1 - 1.0) * math.log(0.1 / 1.0)
    assert drift.psi_baseline_bins(s).first().psi == pytest.approx(want, rel=1e-12)
    ks = drift.ks_two_sample(s).first()
    assert ks.ks_stat == 1.0 and ks.ks_p_value < 0.05


def test_ks_p_value_series(spark):
    from patronage.functions import ks_p_value
    d, n, m = 0.2, 100, 120
    lam = d * math.sqrt(n * m / (n + m))
    want = min(max(2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam)
                           for k in range(1, 101)), 0.0), 1.0)
    got = spark.range(1).select(ks_p_value(F.lit(d), F.lit(n), F.lit(m)).alias("p")).first().p
    assert got == pytest.approx(want, rel=1e-12)


def test_retrain_reasons(spark):
    rows = spark.createDataFrame([(0.3, 0.01), (0.1, 0.5), (None, None), (0.26, 0.9)],
                                 "psi double, ks_p_value double")
    got = drift.retrain_decision(rows).collect()
    assert [(r.retrain, r.reason) for r in got] == [
        (True, "psi=0.3000 > 0.25; ks_p=0.010000 < 0.05"), (False, "No significant drift"),
        (True, "no model or drift statistics"), (True, "psi=0.2600 > 0.25")]


# Log lines below are made up for the test.
LINES = [
    ("h", "app.log", 1, "2024-01-01 10:00:59,123 — etl — ERROR — a — b"),
    ("h", "app.log", 2, "2024-01-01 10:01:00,000 — etl — DEBUG — hidden"),
    ("h", "app.log", 3, "Traceback (most recent call last):"),
    ("h", "app.log", 4, "2024-01-01 10:01:02,000 — api — INFO — no errors"),
    ("h", "app.log", 5, "2024-36-01 10:01:02,000 — api — WARNING — bad month"),
    ("h", "app.log", 6, "2024-01-01 10:01:03,000 — api — info — lower case"),
    ("h", "app.log.1", 1, "2023-12-31 23:59:59,000 — old — CRITICAL — rotated ERROR"),
    ("h", "app.log", 7, ""),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "host string, file string, line_no long, value string")


def test_log_parsing(lines):
    recs = {(r.file, r.line_no): r for r in logs.parse_logs(lines).collect()}
    assert set(recs) == {("app.log", 1), ("app.log", 4), ("app.log", 5), ("app.log.1", 1)}
    first = recs[("app.log", 1)]
    assert (first.timestamp, first.logger, first.level, first.msg) == (
        D(2024, 1, 1, 10, 0, 59), "etl", "ERROR", "a — b")
    assert recs[("app.log", 5)].timestamp is None


def test_log_filters_and_severity(lines):
    hits = sorted(r.line_no for r in logs.filter_logs(lines, "", "ERROR").collect())
    assert hits == [1, 4]  # "no errors" passes; rotated file excluded
    sev = {(r.file, r.line_no): r.severity for r in logs.line_severity(lines).collect()}
    assert sev[("app.log", 4)] == "INFO" and sev[("app.log.1", 1)] == "ERROR"
    assert sev[("app.log", 6)] == "other" and sev[("app.log", 3)] == "other"
    tail = logs.tail_logs(lines, 2).collect()
    assert sorted((r.file, r.line_no) for r in tail) == [("app.log", 6), ("app.log", 7), ("app.log.1", 1)]


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4]], "x double")
    h = {r.bin: r.customers for r in kpis.histogram(df, "x", 4).collect()}
    assert h == {1: 1, 2: 1, 3: 1, 4: 2}
    same = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = kpis.histogram(same, "x", 40).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r.customers) for r in rows] == [(1, 5.0, 5.0, 2)]


def log_records(spark, rows):
    """rows of (timestamp, level, msg[, host]), log records made up for the test."""
    return spark.createDataFrame(
        [(r[3] if len(r) > 3 else "h1", "app.log", n, r[0], "shop", r[1], r[2]) for n, r in enumerate(rows)],
        "host string, file string, line_no long, timestamp timestamp_ntz, logger string, level string, msg string")


@pytest.mark.parametrize("errors, spikes", [(2, []), (3, [(D(2024, 5, 1, 11, 0), 3, 40 / 60)])])
def test_error_spike_needs_more_than_three_times_the_hour_before(spark, errors, spikes):
    rows = [(D(2024, 5, 1, 9, 59, 30), "INFO", "start")]
    rows += [(D(2024, 5, 1, 10, 0 + n, 5), "ERROR", "x") for n in range(40)]
    rows += [(D(2024, 5, 1, 11, 0, n), "CRITICAL", "x") for n in range(errors)]
    rows += [(None, "ERROR", "no valid time")]
    assert [tuple(r) for r in logs.error_spikes(log_records(spark, rows)).collect()] == spikes


def test_error_spikes_skip_minutes_without_a_full_baseline(spark):
    rows = [(D(2024, 5, 1, 10, 0), "INFO", "start")]
    rows += [(D(2024, 5, 1, 10, 59), "ERROR", "x")] * 5
    assert logs.error_spikes(log_records(spark, rows)).collect() == []


def test_errors_that_differ_in_numbers_share_a_pattern(spark):
    early, late = D(2024, 5, 1, 10), D(2024, 5, 2, 10)
    found = logs.error_patterns(log_records(spark, [
        (late, "ERROR", "timeout after 12.5s"), (early, "ERROR", "timeout after 3.25s", "h2"),
        (None, "ERROR", "timeout after 0.1s"), (early, "INFO", "timeout after 1.1s")])).collect()
    assert [tuple(r) for r in found] == [("ERROR", "shop", "timeout after #.#s", 3, 2, early, late)]


def test_cart_abandonment_is_over_known_outcomes(spark):
    carts = spark.createDataFrame([("A", None, 1), ("A", None, 0), ("A", None, 0), ("A", None, None)],
                                  "category string, channel string, converted int")
    assert [tuple(r) for r in kpis.cart_abandonment(carts).collect()] == [("A", "Unknown", 4, 3, 2, 2 / 3)]


def test_keywords_match_letter_by_letter(spark):
    # Made-up log lines. A final sigma is the same letter as one inside a word.
    lines = spark.createDataFrame([("h", "app.log", 1, "\u039f\u0394\u039f\u03a3\u0391 ERROR"), ("h", "app.log", 2, "x ERROR")],
                                  "host string, file string, line_no long, value string")
    assert [r.line_no for r in logs.filter_logs(lines, "\u039f\u0394\u039f\u03a3").collect()] == [1]


def test_ks_p_value_of_billions_of_rows(spark):
    from patronage.functions import ks_p_value

    n = F.lit(4_000_000_000).cast("long")
    row = spark.range(1).select(ks_p_value(F.lit(0.0), n, n).alias("same"), ks_p_value(F.lit(0.01), n, n).alias("far"))
    assert row.first().same == 1.0 and row.first().far < 1e-9


def test_quantiles_of_narrowed_windows(spark, monkeypatch):
    import numpy as np

    from patronage.operators import ordered

    # Small limits stand for a table too large to rank its windows as they are.
    monkeypatch.setattr(ordered, "RANKED_AT_ONCE", 300)
    monkeypatch.setattr(ordered, "CELLS", 20)
    ranked, pick = [], ordered._pick_ranks

    def watched(base, windows, keys, inner, few):
        bounds = windows.first()
        ranked.extend(base.where(F.col("_v").between(bounds[f"_lo{j}"], bounds[f"_hi{j}"])).count() for j, _ in inner)
        return pick(base, windows, keys, inner, few)

    monkeypatch.setattr(ordered, "_pick_ranks", watched)
    table = spark.range(400_000).select((F.xxhash64("id") % 1_000_003 / 7).alias("v"))
    got = exact_quantiles(table, "v", [0.1, 0.5, 0.7]).first()
    want = np.quantile(table.toPandas()["v"], [0.1, 0.5, 0.7])
    assert got.quantiles == pytest.approx(list(want), rel=1e-12)
    assert max(ranked) <= 300


def test_repurchase_curve_keeps_open_customers_at_risk(spark):
    # Waits of 1 and 3 days, and one customer still open after 2.
    rows = purchases(spark, [(1, 1, D(2024, 1, 1), 1), (1, 2, D(2024, 1, 2), 1), (2, 3, D(2024, 1, 1), 1),
                             (2, 4, D(2024, 1, 4), 1), (2, 4, D(2024, 1, 4), 1), (3, 5, D(2024, 1, 2), 1),
                             (4, 6, None, 1)])
    got = [(r.day, r.at_risk, r.reordered, round(r.reorder_share, 9))
           for r in cohorts.repurchase_curve(rows).orderBy("day").collect()]
    assert got == [(1, 3, 1, round(1 / 3, 9)), (3, 1, 1, 1.0)]


def test_category_pairs_and_lift(spark):
    from patronage.operators.baskets import category_affinity

    rows = purchases(spark, [(1, 1, None, 1, "Books"), (1, 2, None, 1, " books "), (1, 3, None, 1, "Toys"),
                             (2, 4, None, 1, "TOYS"), (3, 5, None, 1, "Books"), (3, 6, None, 1, "toys"),
                             (4, 7, None, 1, "Garden"), (5, 8, None, 1, None), (6, 9, None, 1, "  ")])
    # Four customers buy anything: 2 of them books, 3 toys, 2 both.
    assert [tuple(r) for r in category_affinity(rows).collect()] == [
        ("books", "toys", 2, 3, 2, pytest.approx(2 * 4 / 6))]


def test_each_fault_of_the_purchase_feed(spark):
    from patronage.operators import quality

    when = D(2024, 1, 1)
    rows = purchases(spark, [
        (1, "fine", when, "1.5", "A", "web"), (1, "fine", when, "1.5", "A", "web"), (2, "amount", when, "12,50", "A", "web"),
        (3, "date", None, "1", "A", "web"), (4, "blank", when, "1", " ", "web"), (5, "none", when, "1", "A", None),
        (6, "spelled", when, "1", "a ", "WEB"), (7, "many", None, None, None, "web")])
    faulty = quality.faulty_rows(rows)
    assert {r.order_id: sorted(r.issues) for r in faulty.collect()} == {
        "fine": ["repeated_row"], "amount": ["bad_amount"], "date": ["missing_date"], "blank": ["missing_category"],
        "none": ["missing_channel"], "spelled": ["variant_category", "variant_channel"],
        "many": ["bad_amount", "missing_category", "missing_date"]}
    counts = {r.issue: (r.rows, r.share) for r in quality.issue_counts(faulty, F.lit(8)).collect()}
    assert counts["any"] == (7, 7 / 8) and counts["bad_amount"] == (2, 0.25) and len(counts) == 8


def test_backtest_counts_spend_after_the_score(spark):
    from patronage.operators.backtest import score_backtest

    scored = D(2024, 2, 1)
    scores = spark.createDataFrame(
        [(1, "v1", 90.0, scored), (1, "v1", 90.0, scored), (2, "v1", 10.0, scored), (3, "v1", None, scored),
         (4, "v1", float("nan"), scored), (2, "v2", 5.0, scored)],
        "customer_id long, model_version string, predicted_clv double, scored_at timestamp_ntz")
    orders = purchases(spark, [(1, 1, D(2024, 1, 1), 500), (1, 2, scored, 500), (1, 3, D(2024, 3, 1), 40),
                               (1, 4, D(2024, 3, 1), -10), (2, 5, D(2024, 3, 1), "n/a"), (3, 6, D(2024, 3, 1), 7)])
    got = {(r.model_version, r.decile): tuple(r)[2:] for r in score_backtest(scores, orders).collect()}
    # Two customers fill deciles 1 and 6. A version without later revenue has no shares.
    assert got == {("v1", 1): (1, 90.0, 30.0, 1.0), ("v1", 6): (1, 10.0, 0.0, 0.0), ("v2", 1): (1, 5.0, 0.0, None)}


def test_moves_between_segments(spark):
    frame = lambda rows: spark.createDataFrame(rows, "customer_id long, rfm_segment string")
    now = frame([(1, "Loyal"), (2, "At Risk"), (3, "At Risk")])
    got = rfm.segment_migration(frame([(1, "Loyal"), (2, "Loyal")]), now).collect()
    assert {tuple(r) for r in got} == {("Loyal", "Loyal", 1, 0.5), ("Loyal", "At Risk", 1, 0.5), ("New", "At Risk", 1, 1.0)}
