"""Jobs that write their results to storage. Each is safe to interrupt at any point and rerun.

If ``output_dir`` is omitted, a job writes to a new folder in the application's scratch space.
"""
