"""Batch jobs over the modelling tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write data take an
``output`` directory, which defaults to a new directory under the shared directory.

Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module's deterministic
results, written for clarity rather than speed. The tests validate the jobs against it.
"""
