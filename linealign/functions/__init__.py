"""Column functions: edition cleaning, alignment repairs and metrics, geometry.

All of them are built from Spark's JVM-side functions, so they stay inside
whole-stage code generation and never move rows to Python.
"""
