"""Schemas, readers and writers for flight records and plain text."""
