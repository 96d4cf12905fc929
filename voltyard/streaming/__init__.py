"""Streaming queries that update the warehouse's live tables as files arrive.

Corrections can arrive days late, so no watermark is used to drop late data. State is kept in Spark's state store or
in warehouse tables. Each micro-batch writes only what it changes, and the resulting tables are the same regardless of
input order, batching or replays.
"""
