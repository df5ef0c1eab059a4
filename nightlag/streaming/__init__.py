"""Streaming pipelines that incrementally update stored tables.

Rows may arrive weeks late and must never be dropped, so no stream uses a watermark. Each pipeline produces
the same final tables regardless of input order, micro-batch boundaries or restarts.
"""
