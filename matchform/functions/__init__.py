"""Column expressions, built as Spark SQL strings.

Tables in this project have up to a hundred columns. A SQL string reaches the JVM in one call,
whereas the equivalent tree of ``Column`` objects takes dozens, and Catalyst produces the same plan
for both. Column names must be plain SQL identifiers.
"""
