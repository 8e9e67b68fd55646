"""Warehouse jobs, with one package per subject area.

In each package, `queries` contains predefined jobs with the signature `job(spark, folder)`, and
`sql` contains the DuckDB reference queries that the tests compare them with.
"""
