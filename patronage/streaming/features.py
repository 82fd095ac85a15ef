"""The feature store kept current from the purchase feed read as a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.operators import feature_updates as ops
from patronage.schemas import PURCHASES
from patronage.sources.store import write_table
from patronage.streaming.partials import add_partial, read_partials
from patronage.streaming.sources import parquet_stream, with_trigger


def update_features(batch: DataFrame, batch_id: int, output: str, status: DataFrame | None) -> None:
    """Merge a batch of purchases into the stored figures and write the feature store anew.

    A batch that is delivered again after a stop replaces its own figures.
    """
    spark = batch.sparkSession
    totals, taken = f"{output}/totals", f"{output}/takings"
    add_partial(ops.customer_totals(batch), totals, batch_id, ops.merge_totals)
    add_partial(ops.takings(batch), taken, batch_id, ops.merge_takings)
    store = ops.store_from_totals(ops.merge_totals(read_partials(spark, totals)), read_partials(spark, taken), status)
    write_table(store, f"{output}/store")


def feature_store_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         status: Callable[[], DataFrame | None], available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Follow the purchases and keep the feature store at ``output``/store.

    ``status`` reads the customers' status as it stands when a batch arrives.
    """
    writer = (parquet_stream(spark, source, PURCHASES).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: update_features(batch, batch_id, output, status())))
    return with_trigger(writer, available_now, processing_time).start()
