"""Helpers to write column expressions as Spark SQL text.

Building an expression from many small Column calls costs one JVM round trip per call; a
SQL expression string is analysed in one call, and Catalyst compiles both to the same plan.
"""

from __future__ import annotations


def lit(s: str) -> str:
    """A Spark SQL string literal for `s` (backslashes and quotes escaped)."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"
