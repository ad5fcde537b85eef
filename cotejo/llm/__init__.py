"""Prepare text corpora for training language models: filter, deduplicate, score, mix, tokenize and search."""
