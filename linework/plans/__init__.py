"""Ready-made queries over the line tables and path-to-path batch jobs."""
