"""Structured Streaming versions of the jobs, plus feed monitors.

Lines can arrive months late and some are future-dated, so no watermark would be both safe and useful.
The streams therefore use no watermark and never drop late data. State holds only keys, never full lines, and is
persisted in stored tables, from which a micro-batch reads at most the weeks it affects. Micro-batches are
idempotent, so replaying one after a restart is safe.
"""
