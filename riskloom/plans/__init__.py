"""Batch jobs. Each reads from an input folder, writes to an output folder and is safe to rerun."""
