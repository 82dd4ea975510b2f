"""Batch jobs that read input paths, apply operators and write tables to an output directory."""
