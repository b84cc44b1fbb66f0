"""Batch jobs that build reports or tables from raw files. Each exposes ``run(spark, path, ...)``."""
