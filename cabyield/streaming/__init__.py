"""Structured Streaming jobs that read from the landing area.

Trips arrive weeks late, so no job relies on a watermark to drop rows or evict state. Small, bounded
aggregates use Spark's state store. State that grows with trip volume is stored in tables, and each
micro-batch reads only the dates it affects. All writes are idempotent, so restarts are safe.
"""
