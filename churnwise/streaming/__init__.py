"""Structured Streaming jobs that keep reports current as rows arrive.

Each job reads an append-only folder of Parquet files, keeps its progress and
state in a checkpoint folder, and writes results keyed by micro-batch id:
a batch replayed after a failure overwrites its own output, so a restart
neither loses nor double-counts rows.  By default a job processes what has
arrived and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep
it running and get the running query back.
"""
