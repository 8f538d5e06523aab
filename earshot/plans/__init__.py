"""Batch jobs over a data folder holding the history and topic tables."""
