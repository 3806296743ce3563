"""Storage layer: shared scratch space, published output folders and versioned tables."""
