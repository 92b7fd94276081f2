"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables also accept a ``location``, which defaults to a new warehouse in the cluster's shared
directory. Where a result can be expressed in plain SQL, its definition is in ``sql/``.
"""
