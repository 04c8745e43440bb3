"""Batch jobs, grouped by domain.

Each job is a DataFrame transformation paired with a ``(spark, data_dir)`` entry point that runs it
on the tables in a data directory. Jobs that write output take a new directory as ``target``, which
defaults to a path under the session's shared directory.
"""
