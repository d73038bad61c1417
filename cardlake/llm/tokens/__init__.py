"""Tokenization, detokenization and token shard files."""
