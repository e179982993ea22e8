"""Storage for intermediate results, output tables and models."""
