"""Customer-value analytics on Spark.

From a purchase feed, a customer status export, cart events, published model
scores and application log lines, the package builds a per-customer feature
store, RFM segments, cohort retention and revenue KPIs; trains, evaluates and
explains a boosted-tree forecast of each customer's future spend; turns the
forecasts into a costed retention playbook; watches features and predictions
for drift; and analyses log lines in batch or as a stream.

Layout:

* ``patronage.functions`` -- Column expressions (money parsing, day counts,
  seeded key hashes, rounding, the KS p-value).
* ``patronage.operators`` -- ``DataFrame -> DataFrame`` building blocks, one
  module per domain, plus distributed exact quantiles and prefix sums.
* ``patronage.sources`` -- readers with declared schemas and the sinks.
* ``patronage.plans`` -- named jobs that read a folder of tables, run the
  operators and write their results.
* ``patronage.streaming`` -- Structured Streaming versions of the revenue and
  log jobs.
"""

__version__ = "0.1.0"
