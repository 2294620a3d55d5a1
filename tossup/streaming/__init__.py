"""Structured Streaming versions of the jobs.

Feeds resend rows and deliver them weeks late, and no row may be dropped, so no stream uses a
watermark. State is kept per key in Spark's state store, at multiple levels where a late row needs
its neighboring rows. Results are independent of arrival order, batching and restarts.
"""
