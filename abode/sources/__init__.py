"""Readers for landed inputs: extract tables, the file manifest, rates, boundaries and feed pages."""
