"""Train models with MLlib, evaluate them on held-out data and save them with their metrics."""
