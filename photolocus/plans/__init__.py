"""Batch jobs. Each takes a session and a folder of tables, writes its outputs and returns its result.

A ``*_sql`` module beside a job module states the same results in plain DuckDB SQL, for the tests.
"""
