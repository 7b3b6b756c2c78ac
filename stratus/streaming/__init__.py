"""Incremental, checkpointed versions of the jobs (Structured Streaming).

Every job takes a *streaming* DataFrame (for example :func:`read_landing` over a folder where
files land), an output path and a checkpoint path, and returns the started ``StreamingQuery``.
The transformations are the batch ones from :mod:`stratus.plans` and :mod:`stratus.operators`.
Outputs are exactly-once: either Spark's file sink, or a ``foreachBatch`` writer that keys each
write by its batch id so a replayed batch rewrites the same output.
"""

from stratus.streaming.common import await_idle, read_landing, start

__all__ = ["await_idle", "read_landing", "start"]
