"""Batch jobs. Every query is a function ``(spark, tables_dir) -> DataFrame``:

* ``decode``      – typed topics with reject reasons, tables, history, quality counts
* ``sentiment``   – tweets to scored entity mentions
* ``leaderboard`` – enriched scores and the best three distinct scores per key
* ``vitals``      – heart rate per minute and SIRS alerts
* ``twin``        – shutdown commands and device twins with expiry
"""
