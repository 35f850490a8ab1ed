"""Trip volume, fare and zone aggregates for dashboards.

Trip-level data only goes through broadcast joins and aggregations. Window functions run on the
aggregated rows, whose cardinality is bounded by the time and zone dimensions.
"""
