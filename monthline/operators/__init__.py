"""Relational building blocks: each takes and returns DataFrames.

Entity key columns (``keys``) default to ``("region_id",)``.  Windows are
always partitioned by the entity (and series), never over the whole table,
and aggregations that precede a window group by the finer key first so that
one hot entity cannot send all of its raw rows to a single task.
"""
