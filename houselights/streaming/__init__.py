"""Structured Streaming jobs.

Each `start_` function watches an inbox (a landing folder for Parquet files) and writes its tables
and checkpoint to `out_dir`. Restarting with the same `out_dir` resumes from the checkpoint. Each
`stream_` function replays a recorded feed through the same job and returns the result.
"""
