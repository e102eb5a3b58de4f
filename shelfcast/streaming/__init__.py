"""Structured Streaming jobs over incoming files.

Each job processes the available files, then stores and returns its result. When rerun with the same
`output_dir`, it resumes from its checkpoint and reads only new files.
"""
