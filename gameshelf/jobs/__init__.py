"""End-to-end batch jobs that read input paths, combine operators and write results."""
