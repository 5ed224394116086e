"""Structured Streaming versions of the loads and of the gold and signal upkeep.

Row windows such as ``lag`` are not allowed on streams, and a watermark would drop the late bars
the raw bar table must accept, so the streams carry no window state: each micro-batch runs the
batch load (and refresh) through ``foreachBatch``, and the raw tables are the state. Progress is
recorded in the query's checkpoint, and every batch function is idempotent, so a batch re-run
after a failure changes nothing twice.
"""
