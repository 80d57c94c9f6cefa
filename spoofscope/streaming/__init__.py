"""Structured Streaming jobs for live ingest, live epoch statistics and live verdicts.

Every job reads its table as a stream with a declared schema, processes
micro-batches with ``foreachBatch`` and writes each batch under a name derived
from the batch id. A batch replayed after a restart keeps its output if complete,
so results are exactly-once whatever the trigger or the stop point. Stream
checkpoints live under the session's shared ``spark.checkpoint.dir``.
"""
