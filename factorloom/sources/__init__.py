"""Readers that parse and validate input tables, and writers for results."""
