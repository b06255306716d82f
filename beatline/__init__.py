"""beatline: reconcile and analyse police incident feeds with Spark.

Street (incident) and outcomes feeds are merged into one deduplicated
six-column dataset, loaded idempotently into a keyed store with a point
location, and analysed for the busiest district and the most and least
common incident types, overall and per district.
"""

__version__ = "0.1.0"
