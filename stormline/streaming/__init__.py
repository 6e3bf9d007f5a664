"""Structured Streaming jobs over the two topics.

Running aggregates use Spark's own state (update mode); band joins use
stream-stream joins with watermarks; outputs that must stay exact under any
disorder are kept by a ``foreachBatch`` job that stages each micro-batch and
recomputes only the keys it touched.
"""
