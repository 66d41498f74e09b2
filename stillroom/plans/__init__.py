"""Batch jobs.

A job takes a session and the folder that holds the input tables, and returns its report. Jobs that
also write tables take an ``output`` folder, which defaults to a new scratch folder.

Each ``*_sql`` module restates the jobs of its namesake in DuckDB SQL. The jobs never use those
statements; the tests compare the two.
"""
