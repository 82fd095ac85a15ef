"""Shopping sessions and lapse alarms kept up to date from streams.

Neither needs a watermark: what a batch adds is stored as spells of activity,
and a row that arrives weeks late extends a stored spell or joins two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.operators import sessions as ops
from patronage.schemas import CART_EVENTS, PURCHASES
from patronage.streaming.partials import add_partial, read_partials
from patronage.streaming.sources import parquet_stream, with_trigger

ALARMS = "customer_id long, last_order_date timestamp_ntz, lapsed_at timestamp_ntz"


def cart_session_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        gap: dt.timedelta = ops.SESSION_GAP, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Follow the cart events and keep their sessions in ``output``, see :func:`read_sessions`."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_partial(ops.cart_spells(batch, gap), output, batch_id, lambda parts: ops.unite_sessions(parts, gap))

    writer = (parquet_stream(spark, source, CART_EVENTS).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return with_trigger(writer, available_now, processing_time).start()


def read_sessions(spark: SparkSession, output: str, gap: dt.timedelta = ops.SESSION_GAP) -> DataFrame:
    """The sessions of all events that the stream has delivered."""
    parts = read_partials(spark, output)
    if parts is None:
        parts = ops.cart_spells(spark.createDataFrame([], CART_EVENTS), gap)
    return ops.session_table(ops.unite_sessions(parts, gap))


def raise_alarms(batch: DataFrame, batch_id: int, output: str, lapse: dt.timedelta = ops.LAPSE) -> None:
    """Add a batch of purchases and raise an alarm for each lapse that has none yet.

    A batch that is delivered again raises the same alarms in the same place.
    """
    spark = batch.sparkSession
    add_partial(ops.order_spells(batch, lapse), f"{output}/spells", batch_id,
                lambda parts: ops.unite_orders(parts, lapse))
    found = ops.lapses(ops.unite_orders(read_partials(spark, f"{output}/spells"), lapse), lapse)
    raised = read_partials(spark, f"{output}/alarms", before=batch_id)
    if raised is not None:
        found = found.join(raised, ["customer_id", "last_order_date"], "left_anti")
    add_partial(found, f"{output}/alarms", batch_id, lambda parts: parts)


def lapse_alarm_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       lapse: dt.timedelta = ops.LAPSE, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Follow the purchases and raise one alarm for each lapse, see :func:`read_alarms`."""
    writer = (parquet_stream(spark, source, PURCHASES).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: raise_alarms(batch, batch_id, output, lapse)))
    return with_trigger(writer, available_now, processing_time).start()


def read_alarms(spark: SparkSession, output: str, lapse: dt.timedelta = ops.LAPSE) -> DataFrame:
    """The alarms that still hold: a late order may have shown that a customer never lapsed."""
    raised = read_partials(spark, f"{output}/alarms")
    if raised is None:
        return spark.createDataFrame([], ALARMS)
    held = ops.lapses(ops.unite_orders(read_partials(spark, f"{output}/spells"), lapse), lapse)
    return raised.join(held.select("customer_id", "last_order_date"), ["customer_id", "last_order_date"], "left_semi")
