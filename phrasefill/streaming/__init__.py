"""Structured Streaming versions of the ingest and lookup jobs.

Every job reads a folder of Parquet files as a stream, keeps its state in a
checkpoint folder, and writes each micro-batch idempotently: batch ``N`` goes
to a fresh, committed attempt folder under ``batch_id=N``, and readers use
the newest committed attempt of each batch, so a batch replayed after a
restart never adds rows twice. Keyed results are kept as a change log of
updated rows; the current table is the newest row per key (see
``sinks.current_view``).
"""
