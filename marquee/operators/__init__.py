"""DataFrame-in, DataFrame-out transformations."""
