"""Merkle manifests: a root digest for a dataset and a compact inclusion proof for each row."""
