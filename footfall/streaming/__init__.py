"""Structured Streaming jobs whose tables match a full rebuild, however late data arrives.

A watermark would drop late rows, and without one operator state grows unbounded, so each job
persists its state in tables. History is partitioned by day, and small per-device or per-person
index tables identify the days a micro-batch can affect. Each micro-batch reads only those
partitions and writes only changed rows.
"""
