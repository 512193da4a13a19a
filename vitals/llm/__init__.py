"""Preparing text corpora for language-model training: de-duplication, filtering, sanitising and packing."""
