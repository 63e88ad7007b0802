"""Passage retrieval over filings for analyst questions, and retrieval evaluation."""
