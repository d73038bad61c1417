"""Deduplication: near-duplicate documents, duplicate lines and fingerprints."""
