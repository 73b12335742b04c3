"""Structured Streaming jobs that process files as they arrive.

None uses a watermark, because late figures and audit rows must never be dropped. Each job stores its
checkpoint next to its target table and handles replayed batches idempotently, so it can be stopped
and restarted at any point.
"""
