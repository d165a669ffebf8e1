"""Structured Streaming jobs that process new files in a raw table's directory.

Each ``stream_`` function processes all available input and returns its stored result. Rerunning with
the same ``output_dir`` resumes from the previous run; passing ``every`` keeps the job running at that
trigger interval. Results are independent of row arrival order and batch boundaries.
"""
