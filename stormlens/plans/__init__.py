"""Whole jobs (input and output locations as arguments) and one function per named query."""
