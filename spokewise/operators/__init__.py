"""DataFrame transformations for analytics, independent of paths and storage formats."""
