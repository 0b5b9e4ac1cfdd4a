"""Spark SQL expression builders for column logic.

Each function takes SQL expressions (usually just column names) and returns one, for use in
`selectExpr`, `where` or `expr`. All of them compile to built-in functions and run in the JVM.
"""
