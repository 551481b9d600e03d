"""Structured Streaming versions of the rollup, health, completeness and ingest jobs.

Each query reads a folder of Parquet files as a stream, keeps its state in
a checkpoint folder, and writes every micro-batch to ``batch=<id>`` under
its output folder with overwrite, so a batch replayed after a stop replaces
itself instead of adding rows. Aggregating queries run in update mode; the
current result is the latest row per key across batches.
"""
