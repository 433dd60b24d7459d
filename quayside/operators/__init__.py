"""DataFrame transformations. Nothing in this package accesses the catalog."""
