"""Structured Streaming jobs that incrementally update stored results.

The jobs never drop late data, so they use no watermarks. Spark's state store holds only running
totals; state that grows with the row count is stored in Parquet, where each batch reads only the
affected days.
"""
