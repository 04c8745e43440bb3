"""Structured Streaming jobs.

Each job is a function that starts its queries on a :class:`~fleetwake.streaming.job.StreamJob` and
returns their output tables. A companion function taking ``(spark, data_dir)`` runs the job to completion
over the archived topics in a data directory and returns the result. Given the ``home`` directory of a
previous run, it resumes incrementally and reads only new files.
"""
