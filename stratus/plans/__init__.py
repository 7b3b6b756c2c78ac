"""Named analytics jobs.

Each module exposes DataFrame-level functions (pure transformations, usable in batch or streaming)
and ``run_<job>(spark, tables_dir)`` entry points that read the input tables from
``<tables_dir>/<table>.parquet``, run the job, perform its writes and return the result frame.
"""
