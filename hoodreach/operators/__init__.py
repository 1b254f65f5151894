"""Reusable DataFrame transformations, independent of storage paths and table names.

Spatial operators use projected coordinates in metres: points are stored in the ``x`` and ``y`` columns,
and boundaries in ``shape``. Column names that start with an underscore are reserved for internal use.
"""
