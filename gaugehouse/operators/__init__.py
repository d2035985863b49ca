"""DataFrame-to-DataFrame transformations that do not modify tables."""
