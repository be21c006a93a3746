"""Checkpointed Structured Streaming jobs of the pipeline.

Layout: the landing zone (raw responses, hub messages, incident log) feeds
``foreachBatch`` jobs that write silver tables (readings, rejects, decoded hub
readings) one folder per micro-batch; downstream streams read those tables as
file streams and keep windows, heatmap cells, alerts and snapshots current.
Every sink is idempotent under batch replay: a batch overwrites only its own
folder, and keyed tables resolve each key at read time.
"""
