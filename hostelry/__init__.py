"""hostelry: hotel service-operations and guest-commerce analytics on Spark.

The package turns the raw tables of a hotel's complaint -> task -> quote ->
todo workflow, its notifications, change feed, client action log, guest
orders and catalog into work queues, notifications, access audits,
data-quality checks, priced orders and reports.  Every job is a plain
DataFrame / SQL / Structured Streaming plan.

Layout:
    sources    typed table scans, change-feed and action-log decoding, sinks
    functions  reusable column expressions (text, time, money, ranking)
    operators  DataFrame -> DataFrame building blocks, grouped by domain
    plans      named jobs: (spark, root) -> DataFrame over a table folder
    streaming  Structured Streaming forms of the feed-driven jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
