"""Reports and jobs, each exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

The store at ``data_dir`` is never modified. Jobs are sandboxed: each runs in full on a fork of the
store in scratch space and returns what it wrote there. Time parameters default to the February 2025
close and can be overridden with keyword arguments.

Where a result can be expressed in SQL, a constant next to the function holds a DuckDB reference
query. It is written for readability rather than speed, and the tests compare the two results.
"""
