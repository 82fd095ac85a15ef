"""Log lines followed as a stream: filtered delivery and per-minute counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.operators import logs as ops
from patronage.streaming.partials import add_partial, read_partials
from patronage.streaming.sources import parquet_stream, with_trigger
from patronage.schemas import LOG_LINES


def log_filter_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      keyword: str = "", level: str = "ERROR", available_now: bool = True,
                      processing_time: str | None = "2 seconds") -> StreamingQuery:
    """Append the raw lines matching the filter to a Parquet table.

    The file sink commits each batch once through its log, so every
    matching line is delivered exactly once across stops and restarts.
    """
    stream = parquet_stream(spark, source, LOG_LINES)
    matched = ops.filter_logs(stream, keyword, level)
    writer = (matched.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now, processing_time).start()


def log_count_updates(lines: DataFrame, keyword: str = "", level: str = "ALL",
                      watermark: str | None = None) -> DataFrame:
    """Streaming per-minute record counts by level of live ``.log`` files.

    Without ``watermark`` no line is ever dropped as late and the state keeps
    one row per (minute, level) seen; a watermark bounds the state at the
    price of ignoring lines later than it.
    """
    live = ops.live_files(lines).where(ops.line_filter(keyword, level))
    records = ops.parse_logs(live).where(F.col("timestamp").isNotNull())
    if not watermark:
        return ops.timeline(records)
    # Watermarks need a zone-aware event time; grouping by a window on it lets
    # the state of closed minutes be dropped. The minute returns to the
    # zone-less type through the same session zone, so values are unchanged.
    event = records.withColumn("_event", F.col("timestamp").cast("timestamp"))
    counts = (event.withWatermark("_event", watermark)
              .groupBy(F.window("_event", "1 minute").alias("_w"), "level")
              .agg(F.count(F.lit(1)).alias("lines")))
    return counts.select(F.col("_w.start").cast("timestamp_ntz").alias("minute"), "level", "lines")


def log_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                      keyword: str = "", level: str = "ALL", watermark: str | None = None,
                      available_now: bool = True,
                      processing_time: str | None = "2 seconds") -> StreamingQuery:
    """Keep per-minute counts up to date in ``output``.

    Each micro-batch stores only the counts it changed; the current table is
    the newest count per key, see :func:`read_log_counts`.
    """
    stream = parquet_stream(spark, source, LOG_LINES)
    updates = log_count_updates(stream, keyword, level, watermark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        add_partial(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), output, batch_id, latest_counts)

    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return with_trigger(writer, available_now, processing_time).start()


def latest_counts(updates: DataFrame) -> DataFrame:
    """The newest count of every (minute, level) among the batch updates."""
    return (updates.groupBy("minute", "level")
            .agg(F.max_by("lines", "batch_id").alias("lines"), F.max("batch_id").alias("batch_id")))


def read_log_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current per-minute counts kept by :func:`log_counts_stream`."""
    updates = read_partials(spark, output)
    if updates is None:
        return spark.createDataFrame([], "minute timestamp_ntz, level string, lines long")
    return latest_counts(updates).drop("batch_id")
