"""Shared execution patterns: checkpointing, skew handling and ranking."""
