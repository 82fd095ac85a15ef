"""Structured Streaming jobs.

Each job reads its source as a stream, keeps its progress and its state in
a checkpoint folder (so a restart resumes where it stopped and nothing is
counted twice) and keeps an output table up to date with ``foreachBatch`` or
the file sink. ``run_available`` processes everything that has arrived and
stops, which is also how the jobs are run as batch catch-ups.
"""

from patronage.streaming.logs import log_counts_stream, log_filter_stream
from patronage.streaming.purchases import monthly_revenue_stream

__all__ = ["log_counts_stream", "log_filter_stream", "monthly_revenue_stream"]
