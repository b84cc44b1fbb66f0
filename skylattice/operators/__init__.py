"""Batch operators: DataFrame transformations grouped by domain.

Each package has a ``queries`` module that applies its operators to a folder of Parquet tables.
"""
