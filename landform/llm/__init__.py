"""Operators for preparing language-model training data: token files, packing, deduplication, filters, scoring."""
