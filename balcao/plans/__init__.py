"""Jobs: each reads the raw tables under a source folder and returns a DataFrame.

``sales``, ``payments`` and ``users`` hold one function per query, the loads
that publish tables, and the DuckDB reference SQL of each query beside it.
"""
