"""Storage layer: landing zones, Parquet zones, scratch space and the warehouse catalog."""
