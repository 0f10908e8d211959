"""Operators that prepare text corpora for training: near-copies, extraction, secrets, mixing, packing."""
