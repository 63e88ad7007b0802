"""Prepare cleaned filings for retrieval: section splitting, chunking and embedding."""
