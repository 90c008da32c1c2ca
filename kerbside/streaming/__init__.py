"""Streaming jobs that update tables incrementally as trip files arrive.

Trips can arrive months late or with timestamps that are years off, and duplicates can arrive at any
time. A watermark would drop such rows, and without one Spark's state store would grow without
bound. These jobs therefore keep their state in Parquet tables partitioned by pickup month, and each
micro-batch reads only the dates it affects.

Spark replays the last micro-batch after a failure, so all writes are idempotent.
"""
