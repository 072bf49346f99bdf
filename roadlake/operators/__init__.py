"""DataFrame transformations. Multi-pass operators materialize their intermediate results."""
