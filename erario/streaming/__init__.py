"""Structured Streaming jobs that incrementally update tables as archives and filings arrive.

Per-line and per-name state is kept in Spark's state store. Filings can arrive weeks late and must
never be dropped, so there is no watermark. The aggregations run in update mode, and each
micro-batch appends only its changed keys to a change log. Those rows are totals, not deltas,
so replaying a batch after a restart is idempotent.
"""
