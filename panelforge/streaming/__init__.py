"""Structured Streaming jobs that incrementally update tables as sales arrive.

Each job takes a stream of raw sales and a folder for its output tables and checkpoint. It processes
all available data and then returns, so it can be run on a schedule. When rerun on the same folder,
it resumes from the checkpoint with exactly-once semantics. There is no watermark, because a sale
counts towards its month however late it arrives.
"""
