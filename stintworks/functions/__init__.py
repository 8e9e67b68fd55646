"""Builders for scalar Spark SQL expressions.

Each function takes a SQL expression string, usually a column name, and returns one for use in
`selectExpr`, `where` or `expr`. None of them raises on bad data, with or without ANSI mode.
"""
