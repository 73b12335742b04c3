"""Predefined queries. Each takes ``spark`` and ``data_dir``, a directory of published files, and returns a DataFrame.

Queries that write data use a new scratch warehouse or backup store in the cluster's shared
directory, so they never touch production tables. To use a persistent warehouse, call ``jobs`` directly.

Each ``<module>_sql`` companion module is a reference implementation in plain DuckDB SQL, not designed
to scale. The tests compare every query against it.
"""
