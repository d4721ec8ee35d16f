"""Predefined queries over a table folder: each `query(spark, folder)` returns a DataFrame.

The folder holds both the stored tables and the landed inputs, and is never modified. A query that
runs a job does so on a fork of the folder in the shared scratch space.

Each module has a matching `*_sql` module with reference implementations in DuckDB SQL, written for
clarity rather than speed. The tests compare their results.
"""
