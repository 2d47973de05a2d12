"""Batch jobs, organised into one package per subject area.

A job is a function that takes (spark, data_dir) and returns a DataFrame. Jobs that publish tables also take
`out_dir`; thresholds and dates are keyword arguments. Each package lists its jobs in `__all__`.
"""
