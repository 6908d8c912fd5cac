"""Aggregates kept up to date while new files land, with progress in a checkpoint."""
