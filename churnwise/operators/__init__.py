"""DataFrame-in, DataFrame-out operators over the three input tables."""
