"""Trending-video analytics on Spark.

Daily snapshots of videos on a trending list are landed from CSV exports and
topic messages into a lake, typed, joined to their categories, reduced to each
video's latest observation (overall, per year, per month) and ranked.  The
rankings are gathered into eight insight documents that can be written as JSON,
published to a store keyed by document id and read back section by section.

Sub-packages:

* ``functions``  -- Column expressions: text parsing and engagement metrics.
* ``operators``  -- DataFrame-to-DataFrame building blocks (typing, latest rows,
  top-k, per-group rank, rollups, sketches).
* ``sources``    -- table loading, CSV export parsing, topic messages, lake and
  document files.
* ``plans``      -- the rankings, documents, report, store and the jobs that run
  them over a folder of tables.
* ``streaming``  -- Structured Streaming ingestion and streaming state.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
