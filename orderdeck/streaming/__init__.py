"""Structured Streaming jobs over order-line extracts as they land.

Extract files arrive in a folder; :func:`order_line_stream` reads them as a
stream. What is known of each line is kept in Spark's state store by built-in
aggregates, so no row passes through Python. Every micro-batch writes its
results to a folder of its own, which a replayed batch simply writes again.
"""
