"""Structured Streaming jobs on the player tables.

Each job processes the available files, writes its results and stops. When rerun with the same
``output_dir``, it resumes from its checkpoint, even after a failure. No job uses a watermark,
because late data must not be dropped: state holds one small row per key, never the raw history.
"""
