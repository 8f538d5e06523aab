"""Music listening analytics on Spark.

Play events arrive either as listening-history CSV files or as keyed JSON
messages on a topic. The package turns both into clean play events, sets bad
records aside, and computes per-artist totals, rankings, hourly activity,
recent plays, per-minute window reports and a live leaderboard, in batch and
as Structured Streaming jobs.

Layout:

* ``functions`` - column expressions (integer text, rounding, hour labels, JSON members)
* ``sources``   - readers and writers (history rows and CSV files, the message topic, reports)
* ``operators`` - DataFrame -> DataFrame building blocks shared by batch and streaming
* ``plans``     - runnable batch jobs over a data folder
* ``streaming`` - Structured Streaming jobs with checkpoints and snapshot tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
