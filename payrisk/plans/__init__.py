"""Predefined queries.

Every query takes a SparkSession, an export directory or a ``Tables`` instance, and optional settings.
``Book`` defines the shared pipeline stages, and ``sql/`` holds a reference SQL implementation of each
query that the tests compare against.
"""
