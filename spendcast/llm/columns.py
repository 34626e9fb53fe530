"""Keeping a caller's own columns apart from the columns an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, name: str = "doc") -> DataFrame:
    """All columns of ``rows`` in one struct column, so that no other name can clash with them."""
    return rows.select(F.struct("*").alias(name))


def unpacked(rows: DataFrame, fields: list[str], added: dict[str, Column], name: str = "doc") -> DataFrame:
    """The packed columns again plus ``added``; an added column replaces one of the same name in place."""
    names = [*fields, *(c for c in added if c not in fields)]
    return rows.select(*[(added[c] if c in added else F.col(name)[c]).alias(c) for c in names])
