"""Structured Streaming jobs that incrementally update tables as quotes arrive.

Each job takes a streaming DataFrame and an output directory, and returns a `Stream` for the caller
to start. The checkpoint is stored inside the output directory, and records are processed exactly
once across restarts.
"""
