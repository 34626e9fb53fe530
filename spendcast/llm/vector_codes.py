"""Compresses vectors to a few bytes: each part becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers, so results are the same on every machine and
for any partitioning. Distances come from matrix products, which BLAS computes in
floating point. To keep them exact, the vectors' numbers are split into two limbs
small enough that no product sum reaches 2**53; the products are put together
again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.session import materialize

#: A component x counts as floor(SCALE * x), kept within +-LARGEST.
SCALE = 256
LARGEST = (1 << 25) - 1
LIMB_BITS = 13
PARTS, ENTRIES, ROUNDS = 16, 64, 2

_CHUNK = 4096


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` of 64-bit integers within +-LARGEST, exactly, for up to 2**14 columns."""
    high = x >> LIMB_BITS
    low = x - (high << LIMB_BITS)
    other = y.T.astype(np.float64)
    upper, lower = (limb.astype(np.float64) @ other for limb in (high, low))
    return (upper.astype(np.int64) << LIMB_BITS) + lower.astype(np.int64)


@dataclass
class Codebooks:
    """The entries of each part: whole numbers in an array (part, entry, place)."""

    entries: np.ndarray

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row and part: the first of the nearest entries, and the squared distance to it."""
        parts, _, width = self.entries.shape
        cut = rows.reshape(len(rows), parts, width)
        code = np.empty((len(rows), parts), dtype=np.int64)
        distance = np.empty_like(code)
        for p, entries in enumerate(self.entries):
            x = np.ascontiguousarray(cut[:, p])
            far = (entries * entries).sum(axis=1) - 2 * exact_products(x, entries)
            code[:, p] = far.argmin(axis=1)
            distance[:, p] = far.min(axis=1) + (x * x).sum(axis=1)
        return code, distance

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width)


def _first_codebooks(usable: DataFrame, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the smallest ids."""
    ids = [r["vec_id"] for r in usable.select("vec_id").distinct().orderBy("vec_id").limit(entries).collect()]
    first = usable.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").collect()
    width = len(first[0]["embedding"])
    rows = _whole_numbers(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), width)
    return Codebooks(rows.reshape(-1, parts, width // parts).transpose(1, 0, 2).copy())


def _improved(usable: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts that are nearest to it; unused entries stay."""
    parts, entries, width = books.entries.shape
    shared = usable.sparkSession.sparkContext.broadcast(books)  # entries times components

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            rows = _whole_numbers(batch.column(0), parts * width)
            for at in range(0, len(rows), _CHUNK):
                some = rows[at : at + _CHUNK]
                slot = (shared.value.nearest(some)[0] + np.arange(parts) * entries).ravel()
                order = np.argsort(slot, kind="stable")
                used, first = np.unique(slot[order], return_index=True)
                total[used, :width] += np.add.reduceat(some.reshape(-1, width)[order], first)
                total[used, width] += np.diff(np.append(first, len(slot)))
        used = np.flatnonzero(total[:, width])
        slot, place = np.repeat(used, width + 1), np.tile(np.arange(width + 1), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(place), pa.array(total[used].ravel())], ["slot", "place", "total"])

    added = usable.select("embedding").mapInArrow(sums, "slot long, place long, total long")
    found = added.groupBy("slot", "place").agg(F.sum("total").alias("total")).toPandas()  # entries times components
    table = np.zeros((parts * entries, width + 1), dtype=np.int64)
    table[found["slot"], found["place"]] = found["total"]
    count = table[:, width:]
    means = np.where(count > 0, table[:, :width] // np.maximum(count, 1), books.entries.reshape(-1, width))
    return Codebooks(means.reshape(books.entries.shape))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding is not null or empty and holds only finite numbers."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.coalesce(~bad & (F.size("embedding") > 0), F.lit(False)))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """(vec_id, label, code, error) per usable row of ``vectors`` (vec_id, embedding, label), and the codebooks.

    ``code`` has two hex digits for each part, the number of its entry; ``error`` is
    the squared distance between the vector's whole numbers and the entries. The
    codebooks start as the ``entries`` vectors with the smallest ids, or fewer if
    there are no more, and improve in ``rounds`` rounds. Left out are rows without
    a vec_id, vectors that are null, empty or not finite, and those whose length
    differs from that of the smallest vec_id. Repeated rows are coded each, but
    start one entry. Components beyond +-131071 count as that. An empty table
    gives an empty one and no codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds up to 256 entries")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    usable = usable_vectors(rows.where("vec_id is not null"))
    width = usable.agg(F.min(F.struct("vec_id", F.size("embedding").alias("width")))["width"]).first()[0]
    if width is None:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("embedding") == width)
    books = _first_codebooks(usable, parts, entries)
    for _ in range(rounds):
        books = _improved(usable, books)
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.pandas_udf("code string, error long")
    def coded(embeddings: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(embeddings), _CHUNK):
            some = pa.array(embeddings.iloc[at : at + _CHUNK], pa.list_(pa.float64()))
            code, distance = shared.value.nearest(_whole_numbers(some, width))
            text = code.astype(np.uint8).tobytes().hex()
            found = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            out.append(pd.DataFrame({"code": found, "error": distance.sum(axis=1)}))
        return pd.concat(out) if out else pd.DataFrame({"code": [], "error": []})

    return usable.select("vec_id", "label", coded("embedding").alias("coded")).select("vec_id", "label", "coded.*"), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the errors summed over all rows with the same label; null labels count as one."""
    coded = materialize(coded, "vector_codes")
    sums = materialize(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "vector_codes")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
