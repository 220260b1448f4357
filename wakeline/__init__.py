"""wakeline: vessel position (AIS) analytics on Spark.

The package turns raw AIS position reports into validated, deduplicated
positions and daily products (tracks, port presence, cell-hour traffic,
speed-anomaly scores), plus profiling reports over the raw feed.

Layout:
  functions/  column expressions (haversine, H3 grid, validation rules)
  sources/    readers for the delivered tables, archives and port index
  operators/  DataFrame -> DataFrame building blocks
  plans/      ready-to-run jobs taking (spark, data_dir)
  streaming/  landing -> bronze -> silver streams and the incremental daily run
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
