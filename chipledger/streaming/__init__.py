"""Streaming jobs that incrementally update stored tables from file sources.

Each job processes the data that has arrived since its last run on the same `target`, stops, and
returns its table. Late rows are never dropped, and the result does not depend on arrival order,
micro-batch boundaries or restarts.

Without a watermark, Spark can never evict streaming state, so only low-cardinality aggregates use
the state store. State that grows with the feed is kept in tables and merged with joins.
"""
