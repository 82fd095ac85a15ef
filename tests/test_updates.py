"""Stored figures that batches are merged into equal the same figures made at once.

The orders and cart events written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import compare_frames, duckdb_frame
from patronage.operators import features as feature_ops
from patronage.operators import sessions as ops
from patronage.plans import activity
from patronage.schemas import CART_EVENTS, PURCHASES
from patronage.sources import read_cart_events, read_customer_status, read_purchases
from patronage.streaming.features import update_features
from patronage.streaming.partials import add_partial, read_partials
from patronage.streaming.sessions import cart_session_stream, raise_alarms, read_alarms, read_sessions

START = dt.datetime(2024, 1, 1, 12)


def scattered(df, batches: int):
    """Batches that ignore time: most rows arrive before or after their turn."""
    tagged = df.withColumn("_at", F.pmod(F.xxhash64(*df.columns), F.lit(batches)))
    return [tagged.where(F.col("_at") == i).drop("_at") for i in range(batches)]


def carts(spark, *events):
    """Cart events of customer 1: minutes after noon, category, value, converted."""
    rows = [(1, f"E{i}", START + dt.timedelta(minutes=m), v, c, None, None, k)
            for i, (m, c, v, k) in enumerate(events)]
    names = ["customer_id", "event_id", "event_date", "cart_value", "category", "channel", "persona", "converted"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[n] for n in CART_EVENTS.names) for r in rows], CART_EVENTS)


def orders(spark, *days):
    """Orders as (customer, days after the start)."""
    blank = dict.fromkeys(PURCHASES.names)
    rows = [blank | {"customer_id": c, "order_id": f"O{c}-{d}", "order_date": START + dt.timedelta(days=d),
                     "amount": "1.00"} for c, d in days]
    return spark.createDataFrame([tuple(r[n] for n in PURCHASES.names) for r in rows], PURCHASES)


def test_batches_are_merged_and_replays_count_once(spark, tmp_path):
    path = str(tmp_path / "sums")
    merge = lambda parts: parts.groupBy("k").agg(F.sum("n").alias("n"))
    assert read_partials(spark, path) is None
    for batch in [0, 1, 2, 3, 3, 4, 5, 5]:
        add_partial(spark.range(1).select(F.lit("x").alias("k"), F.lit(10 ** batch).cast("long").alias("n")),
                    path, batch, merge, merged=2)
    assert merge(read_partials(spark, path)).first().n == 111111
    assert read_partials(spark, path).count() == 2  # batches 0-3 and 4-5
    assert merge(read_partials(spark, path, before=3)).first().n == 111


def test_sessions_follow_pauses(spark):
    events = carts(spark, (0, "Books", 5.0, 0), (30, " books ", None, None), (61, "Beauty", float("nan"), 1),
                   (61, "Beauty", 2.5, 1), (700, " ", 1.0, 0), (725, None, 1.0, 0))
    rows = ops.session_table(ops.cart_spells(events)).orderBy("session_start").collect()
    minutes = [((r.session_start - START).seconds // 60, (r.session_end - START).seconds // 60) for r in rows]
    # 30 minutes belong together, 31 do not; 11:40 pm and 0:05 am do, across midnight.
    assert minutes == [(0, 30), (61, 61), (700, 725)]
    assert [(r.events, r.categories, r.cart_value, r.conversions) for r in rows] == [
        (2, 1, 5.0, 0), (2, 1, 2.5, 2), (2, 0, 2.0, 0)]


def test_a_late_event_unites_two_sessions(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    follow = lambda: cart_session_stream(spark, source, out, progress).awaitTermination()
    carts(spark, (0, "Books", 1.0, 0), (50, "Books", 1.0, 0)).write.parquet(source)
    follow()
    assert read_sessions(spark, out).count() == 2
    carts(spark, (25, "Fitness", 1.0, 1)).write.mode("append").parquet(source)
    follow()
    follow()
    row, = read_sessions(spark, out).collect()
    assert (row.events, row.categories, row.cart_value, row.conversions) == (3, 2, 3.0, 1)


def test_sessions_do_not_depend_on_batches(spark, odd):
    events = read_cart_events(spark, os.path.join(odd, "cart_events.parquet"))
    parts = None
    for batch in scattered(events, 3):
        spells = ops.cart_spells(batch)
        parts = spells if parts is None else parts.unionByName(spells)
    got = ops.session_table(ops.unite_sessions(parts)).toPandas()
    assert not compare_frames(got, duckdb_frame(odd, activity.CART_SESSIONS_SQL), ["customer_id", "session_start"])
    assert got["events"].sum() == events.count()


def test_each_lapse_raises_one_alarm(spark, tmp_path):
    out = str(tmp_path / "out")
    found = lambda: sorted((r.customer_id, (r.last_order_date - START).days) for r in read_alarms(spark, out).collect())
    raised = lambda: sorted((r.customer_id, (r.last_order_date - START).days)
                            for r in read_partials(spark, f"{out}/alarms").collect())
    raise_alarms(orders(spark, (1, 0), (2, 0), (2, 90)), 0, out)
    assert found() == []  # customer 1 may still order on day 90 itself
    raise_alarms(orders(spark, (3, 100)), 1, out)
    assert found() == [(1, 0)]  # though customer 1 sent nothing further
    raise_alarms(orders(spark, (3, 100)), 1, out)
    raise_alarms(orders(spark, (3, 300)), 2, out)
    assert found() == raised() == [(1, 0), (2, 90), (3, 100)]
    # Late orders: customer 2 never lapsed on day 90, but did on day 150.
    raise_alarms(orders(spark, (2, 150)), 3, out)
    assert found() == [(1, 0), (2, 150), (3, 100)]
    assert raised() == [(1, 0), (2, 90), (2, 150), (3, 100)]


def test_updated_features_equal_a_full_build(spark, odd, tmp_path):
    purchases = read_purchases(spark, os.path.join(odd, "purchases.parquet"))
    status = read_customer_status(spark, os.path.join(odd, "customer_status.parquet"))
    out = str(tmp_path / "out")
    stored = lambda: spark.read.parquet(f"{out}/store").toPandas()
    update_features(purchases.limit(0), 0, out, status)
    assert stored().empty
    batches = scattered(purchases, 2)
    for number in (1, 1, 2):
        update_features(batches[number - 1], number, out, status)
    update_features(purchases.limit(0), 3, out, status)
    assert not compare_frames(stored(), feature_ops.feature_store(purchases, status).toPandas(), ["customer_id"])


def test_undated_orders_have_features_but_no_label(spark, tmp_path):
    undated = orders(spark, (1, 0)).withColumn("order_date", F.lit(None).cast("timestamp_ntz"))
    update_features(undated, 0, str(tmp_path), None)
    row, = spark.read.parquet(f"{tmp_path}/store").collect()
    assert (row.recency, row.frequency, row.tenure, row.total_revenue, row.future_clv) == (0.0, 1.0, 0, 1.0, 0.0)


def test_a_replaced_file_is_counted_anew(spark, fresh_workspace, tmp_path):
    from patronage.plans.logs import purchase_stream_revenue
    table = tmp_path / "purchases.parquet"
    table.mkdir()

    def put(name, *days):
        made = str(tmp_path / f"{name}-{len(days)}")
        orders(spark, *days).coalesce(1).write.parquet(made)
        part, = [f for f in os.listdir(made) if f.endswith(".parquet")]
        os.replace(os.path.join(made, part), table / f"{name}.parquet")

    counted = lambda: sum(r.orders for r in purchase_stream_revenue(spark, str(tmp_path)).collect())
    put("a", (1, 0), (1, 1))
    assert counted() == 2
    put("b", (1, 2))
    assert counted() == counted() == 3
    put("a", (1, 0), (1, 1), (1, 3), (1, 4))
    assert counted() == counted() == 5
