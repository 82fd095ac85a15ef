"""Application log analytics over raw log lines.

A record line reads ``yyyy-MM-dd HH:mm:ss,SSS — logger — LEVEL — message``
with em dashes; the message may itself contain `` — ``. Parsing is one
anchored regular expression per line, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import lowered, minute_start

#: Levels a record may carry (upper case only).
LEVELS = ("INFO", "WARNING", "ERROR", "CRITICAL")
#: Display severities, tested in this order on the raw line (case-sensitive).
SEVERITY_ORDER = ("ERROR", "CRITICAL", "WARNING", "INFO")
OTHER = "other"
ALL_LEVELS = "ALL"
LIVE_SUFFIX = ".log"

#: Record pattern: date, the shortest run up to the seconds, the shortest run
#: up to an em dash and a space, the logger up to " — LEVEL — ", the message.
#: (?d) makes "." stop only at "\n", like Python's default.
RECORD_PATTERN = (r"(?d)^(\d{4}-\d{2}-\d{2}.*?\d{2}:\d{2}:\d{2}).*?— (.*?) — "
                  r"(INFO|WARNING|ERROR|CRITICAL) — (.*)")


def live_files(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in ``.log`` (rotated ``.log.N`` files excluded)."""
    return lines.where(F.col("file").endswith(LIVE_SUFFIX))


def parse_logs(lines: DataFrame) -> DataFrame:
    """Records among raw lines: timestamp (to the second), logger, level, message.

    DEBUG, lower-case levels, tracebacks, empty and other lines give no row.
    An impossible date (month 36) gives a null timestamp.
    """
    value = F.col("value")
    level = F.regexp_extract(value, RECORD_PATTERN, 3)
    parsed = lines.select(
        "host", "file", "line_no",
        F.regexp_extract(value, RECORD_PATTERN, 1).alias("_ts"),
        F.regexp_extract(value, RECORD_PATTERN, 2).alias("logger"),
        level.alias("level"),
        F.regexp_extract(value, RECORD_PATTERN, 4).alias("msg"))
    return parsed.where(F.col("level") != "").select(
        "host", "file", "line_no",
        F.col("_ts").try_cast("timestamp_ntz").alias("timestamp"),
        "logger", "level", "msg")


def level_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("level").agg(F.count(F.lit(1)).alias("lines"))


def timeline(records: DataFrame) -> DataFrame:
    """Records per minute and level (null timestamps left out)."""
    return (records.where(F.col("timestamp").isNotNull())
            .groupBy(minute_start("timestamp").alias("minute"), "level")
            .agg(F.count(F.lit(1)).alias("lines")))


def line_filter(keyword: str = "", level: str = "ERROR") -> Column:
    """Case-insensitive substring tests on the whole raw line.

    An empty keyword or the level ``ALL`` switches that test off. The level
    test is a substring test anywhere in the line, so an INFO line saying
    "no errors" passes the ERROR filter.
    """
    cond = F.lit(True)
    if keyword:
        cond = cond & lowered("value").contains(lowered(F.lit(keyword)))
    if level and level.upper() != ALL_LEVELS:
        cond = cond & F.upper(F.col("value")).contains(level.upper())
    return cond


def filter_logs(lines: DataFrame, keyword: str = "", level: str = "ERROR") -> DataFrame:
    return live_files(lines).where(line_filter(keyword, level)).select(
        "host", "file", "line_no", "value")


def tail_logs(lines: DataFrame, n: int = 300) -> DataFrame:
    """The n lines with the largest line_no of every (host, file).

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a huge file sends at most n rows per map task.
    """
    w = Window.partitionBy("host", "file").orderBy(F.desc("line_no"))
    return (lines.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).select("host", "file", "line_no", "value"))


def severity(value: Column) -> Column:
    """First of ERROR, CRITICAL, WARNING, INFO contained in the line, else other."""
    chain = None
    for word in SEVERITY_ORDER:
        chain = (F.when(value.contains(word), word) if chain is None
                 else chain.when(value.contains(word), word))
    return chain.otherwise(OTHER)


def line_severity(lines: DataFrame) -> DataFrame:
    return lines.select("host", "file", "line_no", severity(F.col("value")).alias("severity"))


def _errors(records: DataFrame) -> DataFrame:
    return records.filter(F.col("level").isin("ERROR", "CRITICAL"))


def error_spikes(records: DataFrame, window: int = 60, factor: float = 3, min_errors: int = 2) -> DataFrame:
    """Minutes with more errors than ``factor`` times the mean of the minutes before.

    The baseline is the number of ERROR and CRITICAL records in the ``window``
    minutes before a minute, divided by ``window``. Minutes with fewer than
    ``min_errors`` errors are no spikes, and the first ``window`` minutes of
    the log have no full baseline, so they give no row.
    """
    dated = records.filter(F.col("timestamp").isNotNull())
    errors = (_errors(dated).groupBy(minute_start(F.col("timestamp")).alias("minute"))
              .agg(F.count(F.lit(1)).alias("errors")))
    # Each minute adds its errors to the baselines of the minutes after it.
    before = (errors.select("minute", "errors", F.explode(F.sequence(F.lit(1), F.lit(window))).alias("later"))
              .groupBy((F.col("minute") + F.make_dt_interval(mins=F.col("later"))).alias("minute"))
              .agg(F.sum("errors").alias("earlier")))
    start = dated.select(minute_start(F.min("timestamp")) + F.make_dt_interval(mins=F.lit(window))).scalar()
    earlier = F.coalesce("earlier", F.lit(0))
    return (errors.join(before, "minute", "left")
            .filter((F.col("errors") >= min_errors) & (F.col("errors") * window > earlier * factor)
                    & (F.col("minute") >= start))
            .select("minute", "errors", (earlier / F.lit(float(window))).alias("baseline")))


def error_patterns(records: DataFrame) -> DataFrame:
    """Error messages that differ only in numbers, with their count, hosts and times.

    Every run of digits in a message becomes one ``#``. Records without a
    valid time count, but do not affect first_seen and last_seen.
    """
    return (_errors(records)
            .groupBy("level", "logger", F.regexp_replace("msg", "[0-9]+", "#").alias("pattern"), "host")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .groupBy("level", "logger", "pattern")
            .agg(F.sum("lines").alias("lines"), F.count("host").alias("hosts"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
