"""Graph analytics on the zone network.

Spark handles all work that scales with data volume, aggregating trips to one value per route.
Staging accepts 265 zones, so the adjacency matrix is under a megabyte regardless of trip count.
Graph algorithms then run on the driver in milliseconds, whereas iterating on the cluster would take
hundreds of tiny jobs.
"""
