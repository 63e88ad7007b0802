"""Corpus preprocessing for LLM training: filtering, deduplication, mixing, tokenization and layout.

Nothing else in the library depends on this subpackage.
"""
