"""Preparation of text corpora for training: identify, filter, deduplicate, redact, tokenise and pack documents."""
