"""Spatial and temporal analysis of city-cab trip records on Apache Spark.

The package turns delivered trip CSV lines into a typed, hour-partitioned
Parquet trip store, reads neighbourhood GeoJSON documents into a zone
table, and answers questions over both: busiest drop-off hours, pickups in
a region or a zone, rankings, streaming counters and a few approximate and
model-based summaries.

Every operator is a plain function over DataFrames or Columns, built from
Spark's own expressions so Catalyst can push filters into the scans, prune
columns, and pick the join and aggregation strategy.
"""

from tripscope import config, schemas

__all__ = ["config", "schemas"]
