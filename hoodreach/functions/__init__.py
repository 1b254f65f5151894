"""Column expressions that use only Spark's built-in functions.

The geometry modules (``projection``, ``shapes``, ``segments``, ``grid``) take and return Spark SQL
strings. This keeps formulas readable, lets them nest inside ``transform`` and ``aggregate``, and sends
them to the JVM in one call; pass the result to ``selectExpr`` or ``expr``. The other modules work on Columns.
"""
