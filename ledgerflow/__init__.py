"""ledgerflow: a Spark-native Bronze -> Silver -> Gold pipeline for bank transactions.

Delivered transaction messages are validated into an append-only Bronze table,
cleaned and deduplicated into Silver (one row per transaction id), and rolled
up into Gold tables of totals per transaction type and per type and UTC hour.
Around that core sit data-quality gates, observability reports, account
masking, incremental refresh, date-range backfill and Structured Streaming
versions of the same steps.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst keeps filters pushed down and expressions inside
whole-stage code generation. Results never depend on the session time zone:
hours and dates are computed on UTC instants.
"""

__version__ = "0.1.0"
