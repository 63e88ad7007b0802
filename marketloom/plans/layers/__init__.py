"""Build and incrementally refresh the cleaned (silver) and business (gold) tables."""
