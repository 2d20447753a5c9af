"""Preparing text collections for training language models: filters, near duplicates, counts, packing and shards."""
