"""Log analytics and the streaming jobs over logs and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import logs as ops
from patronage.plans.layout import layout_for, stream_paths
from patronage.sources import read_log_lines, read_table, table_exists, write_and_reload
from patronage.sources.tables import is_missing_path
from patronage.streaming import logs as log_streams
from patronage.streaming import purchases as purchase_streams

LOG_TABLE = "log_records"

# --- reference SQL (DuckDB) ---------------------------------------------------

_PATTERN = (r"^(\d{4}-\d{2}-\d{2}.*?\d{2}:\d{2}:\d{2}).*?— (.*?) — "
            r"(INFO|WARNING|ERROR|CRITICAL) — (.*)")


def _parse_sql(where: str = "TRUE") -> str:
    return f"""
SELECT host, file, line_no, TRY_CAST(ts AS TIMESTAMP) AS timestamp, logger, level, msg
FROM (SELECT host, file, line_no,
             regexp_extract(value, '{_PATTERN}', 1) AS ts,
             regexp_extract(value, '{_PATTERN}', 2) AS logger,
             regexp_extract(value, '{_PATTERN}', 3) AS level,
             regexp_extract(value, '{_PATTERN}', 4) AS msg
      FROM log_lines WHERE {where})
WHERE level <> ''
"""


#: Records of all files.
PARSE_LOGS_SQL = _parse_sql()

#: Records of live .log files.
LOG_INGEST_SQL = _parse_sql("suffix(file, '.log')")

#: Records per level.
LOG_LEVEL_COUNTS_SQL = f"SELECT level, count(*) AS lines FROM ({LOG_INGEST_SQL}) GROUP BY level"

#: Records per minute and level.
LOG_TIMELINE_SQL = f"""
SELECT date_trunc('minute', timestamp) AS minute, level, count(*) AS lines
FROM ({LOG_INGEST_SQL}) WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

#: Minutes with at least two errors and over three times the mean of the hour before.
LOG_ERROR_SPIKES_SQL = f"""
WITH records AS (SELECT * FROM ({LOG_INGEST_SQL}) WHERE timestamp IS NOT NULL),
errors AS (SELECT date_trunc('minute', timestamp) AS minute, count(*) AS errors
           FROM records WHERE level IN ('ERROR', 'CRITICAL') GROUP BY 1)
SELECT minute, errors, earlier / 60 AS baseline
FROM (SELECT *, coalesce(sum(errors) OVER (ORDER BY minute RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING
                                           AND INTERVAL 1 MINUTE PRECEDING), 0) AS earlier FROM errors)
WHERE errors >= 2 AND errors * 60 > 3 * earlier
  AND minute >= (SELECT date_trunc('minute', min(timestamp)) FROM records) + INTERVAL 60 MINUTE
"""

#: Error messages with their numbers masked.
LOG_ERROR_PATTERNS_SQL = f"""
SELECT level, logger, regexp_replace(msg, '[0-9]+', '#', 'g') AS pattern, count(*) AS lines,
       count(DISTINCT host) AS hosts, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({LOG_INGEST_SQL}) WHERE level IN ('ERROR', 'CRITICAL') GROUP BY 1, 2, 3
"""

#: Raw lines of live files containing ERROR in any case.
FILTER_LOGS_SQL = """
SELECT host, file, line_no, value FROM log_lines
WHERE suffix(file, '.log') AND contains(upper(value), 'ERROR')
"""

#: The 300 last lines of every file.
TAIL_LOGS_SQL = """
SELECT host, file, line_no, value FROM (
  SELECT *, row_number() OVER (PARTITION BY host, file ORDER BY line_no DESC) AS rn FROM log_lines)
WHERE rn <= 300
"""

#: Display severity of every line.
LINE_SEVERITY_SQL = """
SELECT host, file, line_no,
       CASE WHEN contains(value, 'ERROR') THEN 'ERROR' WHEN contains(value, 'CRITICAL') THEN 'CRITICAL'
            WHEN contains(value, 'WARNING') THEN 'WARNING' WHEN contains(value, 'INFO') THEN 'INFO'
            ELSE 'other' END AS severity
FROM log_lines
"""

# --- jobs ---------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log_lines(spark, layout_for(spark, data_dir).table("log_lines"))


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records parsed from the lines of every file, rotated ones included."""
    return ops.parse_logs(_lines(spark, data_dir))


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the live .log files and write the records as the log table."""
    layout = layout_for(spark, data_dir)
    records = ops.parse_logs(ops.live_files(_lines(spark, data_dir)))
    return write_and_reload(records, layout.output(LOG_TABLE))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    path = layout_for(spark, data_dir).output(LOG_TABLE)
    if table_exists(spark, path):
        return read_table(spark, path)
    return log_ingest_job(spark, data_dir)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per level across the live log files."""
    return ops.level_counts(_records(spark, data_dir))


def log_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per minute and level."""
    return ops.timeline(_records(spark, data_dir))


def log_error_spikes(spark: SparkSession, data_dir: str, window: int = 60, factor: float = 3,
                     min_errors: int = 2) -> DataFrame:
    """Minutes in which errors surge over the mean of the minutes before."""
    return ops.error_spikes(_records(spark, data_dir), window, factor, min_errors)


def log_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring errors: messages that differ only in numbers, how often, where and since when."""
    return ops.error_patterns(_records(spark, data_dir))


def filter_logs(spark: SparkSession, data_dir: str, keyword: str = "",
                level: str = "ERROR") -> DataFrame:
    """Raw lines of live files matching a keyword and a level, case-insensitively."""
    return ops.filter_logs(_lines(spark, data_dir), keyword, level)


def tail_logs(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    """The latest n lines of every file."""
    return ops.tail_logs(_lines(spark, data_dir), n)


def line_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A display severity for every raw line."""
    return ops.line_severity(_lines(spark, data_dir))


def _read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stream's output table; empty when no batch has written one yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except Exception as exc:
        if not is_missing_path(exc):
            raise
        return spark.createDataFrame([], schema)


def log_stream_filter(spark: SparkSession, data_dir: str, keyword: str = "",
                      level: str = "ERROR") -> DataFrame:
    """Follow the log lines as a stream and deliver the matching ones exactly once.

    Runs the stream over everything available and returns the delivered lines.
    """
    source = layout_for(spark, data_dir).table("log_lines")
    output, checkpoint = stream_paths(spark, data_dir, source, "log_stream_filter", keyword, level)
    query = log_streams.log_filter_stream(spark, source, output, checkpoint, keyword, level)
    query.awaitTermination()
    return _read_output(spark, output, "host string, file string, line_no long, value string")


def log_stream_job(spark: SparkSession, data_dir: str, keyword: str = "",
                   level: str = "ALL") -> DataFrame:
    """Per-minute record counts by level, kept up to date from the log stream."""
    source = layout_for(spark, data_dir).table("log_lines")
    output, checkpoint = stream_paths(spark, data_dir, source, "log_counts", keyword, level)
    query = log_streams.log_counts_stream(spark, source, output, checkpoint, keyword, level)
    query.awaitTermination()
    return log_streams.read_log_counts(spark, output)


def purchase_stream_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and orders, kept up to date from the purchase feed as a stream."""
    source = layout_for(spark, data_dir).table("purchases")
    output, checkpoint = stream_paths(spark, data_dir, source, "purchase_stream_revenue")
    query = purchase_streams.monthly_revenue_stream(spark, source, output, checkpoint)
    query.awaitTermination()
    return _read_output(spark, output, "month date, revenue double, orders long")
