"""Table-level transformations, each ``DataFrame -> DataFrame`` unless noted."""
