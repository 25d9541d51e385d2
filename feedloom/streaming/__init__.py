"""Structured Streaming jobs that incrementally update stored tables as feed data arrives.

Each job takes streaming DataFrames and an output directory, and returns a ``DataStreamWriter`` for the caller
to set a trigger on and start. The directory holds both the job's tables and its checkpoint, so restarting with
the same directory resumes without losing or duplicating rows. Replayed and late-arriving records can be
months late, so no job uses a watermark to drop rows.
"""
