"""Structured Streaming jobs over an export that grows by loads.

New loads of the observation export land as Parquet files in a landing
folder.  The jobs read that folder as a file stream with the export's explicit
schema, in arrival order, and keep their progress in a checkpoint folder, so a
stopped job resumes where it left off without losing or repeating a row.
"""

__all__ = []
