"""Structured Streaming versions of the trip jobs.

Feeds are read as streams of Parquet files arriving in a landing folder.
Every query keeps its progress and state in a checkpoint folder, writes
through an exactly-once sink, and can be stopped and restarted at any point.
"""
