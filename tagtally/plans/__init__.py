"""Batch jobs and reports. Each takes a session and the folder that holds the tables.

A module ``x_sql`` states the results of module ``x`` once more in plain DuckDB SQL. The jobs
never run that SQL; it is there to read, and the tests hold the jobs to it.
"""
