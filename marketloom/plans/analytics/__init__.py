"""Analytics over cleaned prices, income statements, economic indicators and company data."""
