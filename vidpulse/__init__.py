"""vidpulse: video channel analytics on Spark.

Tracks channels, their uploads and view counts over time. Raw API replies,
topic messages and seed lists become typed tables; keyed merges keep the
channel and video tables current; the polling cycle, dashboards, leaderboards
and history reports are DataFrame plans that Catalyst optimises end to end.

Modules:

- ``functions``: column expressions shared by every job (parsing, rounding,
  tiers, thumbnails).
- ``sources``: table, reply, seed and message readers and the writers.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs composed from operators.
- ``streaming``: the channel topic stream jobs.
- ``jobs``: every job bound to a folder of tables, as ``fn(spark, root)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
