"""The speed layer, implemented as Structured Streaming jobs.

Each job has a `start_*` function that takes its paths and returns the running query, a `read_*`
function for its output table, and a named query that backfills it from the tables in a data
directory. No job uses a watermark, because late rows must never be dropped: results are
independent of batching, arrival order and restarts.
"""
