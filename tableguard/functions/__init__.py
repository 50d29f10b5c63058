"""Scalar expressions, built as Spark SQL strings.

Every function takes column names or SQL expressions and returns SQL for ``selectExpr``, ``where``,
``F.expr`` or ``spark.sql``. SQL strings need no active session, so table rules can be plain constants,
and they compile to the same generated code as the Column API.
"""
