"""Declarative table and load definitions. Nothing in this package reads row data."""
