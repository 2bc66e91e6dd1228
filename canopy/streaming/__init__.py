"""Structured Streaming jobs over listing pages as they arrive.

Every job is a ``foreachBatch`` sink that merges a micro-batch into tables
of its own with anti-joins, so the stored tables are the state: keys never
expire, a replayed or restarted batch appends nothing twice, and the
stream's checkpoint records which input files were consumed.
"""
