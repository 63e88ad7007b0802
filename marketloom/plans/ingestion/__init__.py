"""Ingest data from the market data provider and the filing registry into keyed raw tables."""
