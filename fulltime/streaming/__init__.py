"""Structured Streaming versions of the incremental jobs.

Every query takes a streaming DataFrame, writes to a sink with a checkpoint folder, and can be
stopped and restarted from that checkpoint without losing or repeating input. No query uses a
watermark: late rows of any age are counted in full, so aggregation state is kept for every key.
"""
