"""Monthly revenue kept up to date from the purchase feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions import MONEY, month_start
from patronage.operators.features import amount_of
from patronage.streaming.sources import parquet_stream, with_trigger
from patronage.schemas import PURCHASES


def monthly_revenue_updates(purchases: DataFrame) -> DataFrame:
    """Streaming aggregate: revenue (exact decimal) and rows per calendar month.

    No watermark: late rows, however late, still update their month. The
    state holds one row per calendar month, so it stays small without one.
    """
    dated = purchases.where(F.col("order_date").isNotNull())
    return (dated.groupBy(month_start("order_date").alias("month"))
            .agg(F.sum(amount_of(purchases).cast(MONEY)).alias("_revenue"),
                 F.count(F.lit(1)).alias("orders"))
            .select("month", F.col("_revenue").cast("double").alias("revenue"), "orders"))


def monthly_revenue_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from Parquet files at ``source``.

    Every micro-batch rewrites the (small) monthly table at ``output`` from
    the aggregation state, which is idempotent if a batch is replayed after a
    failure. Progress and state live in ``checkpoint``.
    """
    stream = parquet_stream(spark, source, PURCHASES)
    updates = monthly_revenue_updates(stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (updates.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    return with_trigger(writer, available_now, processing_time).start()
