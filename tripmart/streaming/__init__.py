"""Streaming jobs that update tables incrementally as raw files arrive.

Late data is always accepted, so no job uses a watermark. State bounded by the date range lives in
Spark's state store. State that grows with trip volume lives in a journal table, from which each
micro-batch reads only the affected hours. Micro-batch processing is idempotent.
"""
