"""Reusable helpers, mostly column expressions.

Arguments are column names or SQL expressions. All expressions are evaluated in the JVM.
"""
