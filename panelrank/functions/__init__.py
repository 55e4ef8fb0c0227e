"""Row-level Spark SQL expression builders.

Each builder takes column names or Spark SQL expressions and returns a SQL string for ``selectExpr``
or ``expr``. Feature tables contain hundreds of expressions, and a string takes a single JVM call,
whereas a chain of ``Column`` operators takes one call per operator.

Long lists of similar expressions are built with ``transform`` rather than unrolled. Unrolling them
generates a method too large for the JVM to compile, which runs several times slower.
"""
