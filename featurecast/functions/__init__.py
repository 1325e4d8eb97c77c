"""Row-level SQL expression builders.

Each function takes Spark SQL expression strings and returns an expression string. An entire feature
then needs only one JVM call, whereas a tree of ``Column`` objects needs several calls per node.
"""
