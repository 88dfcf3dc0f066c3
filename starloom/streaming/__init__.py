"""Structured Streaming versions of the incremental loads.

Feed files landing in a folder are read as a stream with a declared text
schema.  Each micro-batch is merged into a snapshot table from
``foreachBatch``; snapshots are named by batch id and a batch whose snapshot
already exists is skipped, so a restart from the checkpoint neither loses nor
repeats rows.
"""

from starloom.streaming.dimensions import start_customer_dim_stream, start_product_dim_stream

__all__ = [
    "start_customer_dim_stream",
    "start_product_dim_stream",
]
