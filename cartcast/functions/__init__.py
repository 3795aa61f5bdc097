"""Row-level logic as Spark SQL expressions.

Every function here takes and returns SQL strings for use in `selectExpr`, `where` or
`pyspark.sql.functions.expr`. The expressions run inside the JVM and use no UDFs.
"""
