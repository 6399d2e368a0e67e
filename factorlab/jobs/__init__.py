"""Runnable jobs over a data folder: each takes ``(spark, folder)`` plus keyword parameters and
returns a DataFrame. The folder holds the input tables by name (see ``factorlab.tables``)."""
