"""Batch jobs that select the days to process, run operators on them and write the results."""
