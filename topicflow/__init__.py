"""topicflow: keyed-event analytics on Spark.

Raw topics (one row per record as a consumer receives it: ``seq``, ``topic_part``,
``rec_ts``, ``rec_key``, ``payload``) are decoded, joined, windowed and folded with
DataFrame operators that run in batch and in Structured Streaming.

Packages:

* ``sources``    – reading topics and keyed-line files, de-duplicating re-deliveries.
* ``functions``  – column expressions: strict JSON decoding, instants, text helpers.
* ``operators``  – reusable DataFrame operators: arrival-order scans, changelog
  tables, as-of and interval joins, top-k, event-time windows.
* ``plans``      – the batch jobs (sentiment, leaderboard, vitals, device twins).
* ``streaming``  – the same jobs as Structured Streaming queries.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
