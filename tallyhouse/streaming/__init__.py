"""Structured Streaming jobs.

Writer builders such as ``stream_payment_orders`` take a streaming DataFrame from any source and return a
writer that is ready to ``start()``. Jobs such as ``stream_payment_upsert`` replay a stored table through
that writer and return the resulting table.
"""
