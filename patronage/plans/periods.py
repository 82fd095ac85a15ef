"""Shifts between periods, from daily summaries that only new files are added to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import summaries as ops
from patronage.plans.layout import layout_for
from patronage.sources import read_cart_events, read_purchases, read_table, table_exists, write_and_reload, write_table

#: Sketches per input file and day, the files they cover, and the merged sketch of each day.
PARTS, FILES, DAYS = "summaries/parts", "summaries/files", "summaries/days"
SPAN = 30
RESULT = ("measure string, bucket int, upper_edge double, baseline_share double, current_share double, psi double")
FILE = ["measure", "file", "size", "changed"]


def daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summary of each measure and day, brought up to date.

    Only files that are new or have changed are read. A day for which late
    rows arrive gets a further sketch from their file, and its summary is
    merged anew. What came from files that are gone or replaced drops out.
    """
    layout = layout_for(spark, data_dir)
    parts, files = layout.kept(PARTS), layout.kept(FILES)
    present = None
    for name, read, values in (("purchases", read_purchases, ops.order_amounts),
                               ("cart_events", read_cart_events, ops.cart_values)):
        rows = read(spark, layout.table(name))
        if not rows.inputFiles():
            continue
        rows = values(rows)
        held = rows.select(*FILE).distinct()
        present = held if present is None else present.unionByName(held)
        fresh = held.join(read_table(spark, files), FILE, "left_anti") if table_exists(spark, files) else held
        fresh = fresh.collect()
        if fresh:
            new = rows.where(F.col("file").isin([r["file"] for r in fresh]))
            write_table(ops.sketched(new, "file", "size", "changed"), parts, mode="append")
            write_table(spark.createDataFrame(fresh, held.schema), files, mode="append")
    if present is None:
        return spark.createDataFrame([], "measure string, day date, sketch binary, n long")
    # A run that stopped between its two writes leaves sketches that the next one writes again.
    current = read_table(spark, parts).dropDuplicates([*FILE, "day"]).join(present, FILE, "left_semi")
    return write_and_reload(ops.merged(current, "measure", "day"), layout.output(DAYS))


def period_drift_job(spark: SparkSession, data_dir: str, baseline: tuple[dt.date, dt.date] | None = None,
                     current: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Compare order amounts and cart values between two spans of days, both ends included.

    By default the 30 days up to the latest in either table are compared with
    the 30 days before them. Per measure: the baseline's deciles, both spans'
    shares between them and the population stability index.
    """
    days = daily_summaries(spark, data_dir)
    last = days.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], RESULT)
    current = current or (last - dt.timedelta(SPAN - 1), last)
    baseline = baseline or (current[0] - dt.timedelta(SPAN), current[0] - dt.timedelta(1))
    inside = lambda span: F.col("day").between(*map(F.lit, span))
    found = [ops.span_drift(days, measure, inside(baseline), inside(current)) for measure in ("amount", "cart_value")]
    result = spark.createDataFrame([], RESULT)
    for drift in found:
        result = result if drift is None else result.unionByName(drift)
    return result
