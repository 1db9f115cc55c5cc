"""Batch jobs that read input paths and write output paths. A rerun overwrites the output or resumes from it."""
