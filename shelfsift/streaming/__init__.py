"""Streaming jobs. Each call processes all available files and returns the current result.

A later call with the same ``output_dir`` resumes from the checkpoint stored there.
"""
