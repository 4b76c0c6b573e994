"""Structured Streaming implementations of ingestion, deduplication, merging and monitoring.

``feeds`` reads landing directories and runs queries, ``state`` contains the stateful
transformations, and ``jobs`` combines them into jobs. ``jobs_sql`` defines each job's expected
final result in DuckDB SQL for the tests.
"""
