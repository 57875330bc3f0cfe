"""Cadenza: a Spark-native warehouse for song-listening data.

The package turns five raw feeds (artists, tracks, listeners, region changes
and plays) into a star schema -- a calendar, artist and track dimensions, a
type-2 user dimension and a fact table of plays -- checks keys and value rules
while loading, and reports each region's top artists by hours listened.

Layout:

* ``cadenza.functions``  -- column expressions (dates, business keys, rounding)
* ``cadenza.sources``    -- raw source readers and the warehouse table store
* ``cadenza.operators``  -- DataFrame -> DataFrame builders, checks and reports
* ``cadenza.plans``      -- jobs: full refresh, incremental loads, named queries
* ``cadenza.streaming``  -- Structured Streaming loaders for the plays and
  region-change feeds
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
