"""Spark SQL expression builders.

Each function takes column names or SQL expressions and returns a SQL string for ``selectExpr``,
``where`` or ``F.expr``. The expressions use only built-in functions, so they support whole-stage
code generation and work on both batch and streaming DataFrames.
"""
