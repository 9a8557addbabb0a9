"""DataFrame transformations for clustering and item frequency analysis."""
