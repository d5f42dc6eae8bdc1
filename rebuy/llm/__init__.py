"""Preparing text corpora for model training: filtering, deduplication,
decontamination, sharding, tokenization, packing and chat formatting."""
