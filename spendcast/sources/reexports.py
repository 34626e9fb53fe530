"""Merging original exports with later re-exports of the same invoice lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.session import materialize

#: The columns that make two rows the same invoice line.
LINE = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def is_reexport() -> Column:
    return F.coalesce(F.contains("source_file", F.lit("_reexport")), F.lit(False))


def lines_to_keep(lines: DataFrame) -> DataFrame:
    """Re-exported lines that no original file holds, each with the one file whose rows stay; stored once.

    That is the file loaded first, ties going to the smaller name. Originals are
    only searched for the lines of re-exports, which are few beside them.
    """
    sent_again = materialize(
        lines.filter(is_reexport()).groupBy(*LINE).agg(F.min(F.struct("loaded_at", "source_file")).alias("first")), "reexports"
    )
    originals = lines.filter(~is_reexport()).select(*LINE)
    known = originals.join(sent_again, _same(originals, sent_again, LINE), "left_semi").distinct()
    new = sent_again.join(known, _same(sent_again, known, LINE), "left_anti")
    return materialize(new.select(*LINE, F.col("first.source_file").alias("source_file")), "reexports")


def merge_reexports(lines: DataFrame, keep: DataFrame) -> DataFrame:
    """All rows of original files, and of re-exports those named by ``keep``; rows stay as they are.

    Merging the result once more changes nothing.
    """
    sent_again = lines.filter(is_reexport())
    return lines.filter(~is_reexport()).unionByName(
        sent_again.join(keep, _same(sent_again, keep, [*LINE, "source_file"]), "left_semi")
    )


def dropped_rows(lines: DataFrame, merged: DataFrame) -> DataFrame:
    """Per re-export: its rows, and how many of them the merge dropped."""
    before = lines.filter(is_reexport()).groupBy("source_file").agg(F.count("*").alias("n_rows"))
    after = merged.filter(is_reexport()).groupBy("source_file").agg(F.count("*").alias("_kept"))
    dropped = F.col("n_rows") - F.coalesce("_kept", F.lit(0))
    return before.join(after, "source_file", "left").select("source_file", "n_rows", dropped.alias("dropped"))
