"""Storage for results and intermediate data: published tables and shared scratch space."""
