"""tickframe: the daily stock-data batch job as composable Spark DataFrame operations.

The package turns a watchlist of symbols plus landed daily price bars, income-statement
line items and raw quote pages into typed, numbered, cleaned tables; computes
price/earnings ratios at fiscal year ends; and exports the results as CSV.

Layout:

* ``sources``    declared-schema readers, the provider fan-out, storage and CSV sinks
* ``functions``  column expressions (timestamps, values, the quote-panel parser)
* ``operators``  reusable DataFrame -> DataFrame building blocks (numbering, dedup, pivot)
* ``plans``      the jobs: ingest, quotes, cleaning, valuation, quality reports, staging,
                 exports, incremental merges and the daily refresh
* ``streaming``  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
