"""End-to-end jobs that read input files, run an analysis, and publish a report or table."""
