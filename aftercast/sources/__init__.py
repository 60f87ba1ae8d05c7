"""Readers and writers for input tables, landing directories, provider formats and stored tables."""
