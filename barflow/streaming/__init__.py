"""Streaming jobs that incrementally update tables from landed files and resume from checkpoints on restart.

None of them uses a watermark. Data can arrive arbitrarily late and must still be processed, so state
is retained indefinitely: in tables for wide rows, and in Spark's state store for narrow rows.
On a cluster, use the RocksDB state store to keep that state off-heap.
"""
