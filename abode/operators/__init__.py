"""DataFrame -> DataFrame operators of each stage, and their reports."""
