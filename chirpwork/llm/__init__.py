"""Preparing a training corpus: filters, deduplication, mixing, packing and chat formatting."""
