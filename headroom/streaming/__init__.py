"""Structured Streaming jobs over telemetry and an incrementally merged rollup table.

Progress and state live in checkpoint folders, outputs are written so that a
replayed micro-batch overwrites its own output, and every job resumes after a
stop from where it left off.
"""
