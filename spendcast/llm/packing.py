"""Packs tokenized documents into training sequences of fixed length, as few as it can.

Lengths are whole numbers up to the sequence length, so the packing is planned
on their histogram, whose size does not depend on the data:

1. Large lengths are put in order and dealt into groups of equal cardinality;
   within a group each counts as the longest.
2. With so few sizes, the best mix of configurations (which sizes share a
   sequence) is a linear program, solved by generating configurations.
3. The actual lengths, mostly shorter, take the places of the rounded ones.
4. Small pieces, and the few large ones left by rounding, go where they fit best.

The plan says, for each length, which sequence the piece of each rank goes to;
ranks are computed in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.texthash import pieces as frames_of
from spendcast.session import materialize

SEQUENCE_LENGTH = 1024
END_ID = 2
#: Groups of large lengths; lengths up to SMALL_SHARE of a sequence are small.
GROUPS = 500
SMALL_SHARE = 0.45
RANKED_TOGETHER = 50_000

Run = tuple[int, int, int, int, int]


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cuts each document's token ids, with ``end_id`` after them, into pieces of at most ``length``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids_crc32
    (of the ids as little-endian unsigned 32-bit numbers). Only the first piece
    of a document may be shorter than the others. A null text is an empty one.
    """
    from spendcast.llm.tokens import shared_encoder

    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(model.value)
        for frame in frames_of(frames):
            out = []
            for doc, ids in zip(frame["doc_id"], encoder.encode(frame["text"].tolist())):
                raw = np.append(ids, end_id).astype("<u4").tobytes()
                total = len(raw) // 4
                ends = range((total - 1) % length + 1, total + 1, length)
                for k, end in enumerate(ends):
                    start = ends[k - 1] if k else 0
                    out.append((doc, k, start, end - start, zlib.crc32(raw[4 * start : 4 * end])))
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").cast("string").alias("doc_id"), "text")
    cut_rows = rows.mapInPandas(cut, "doc_id string, piece int, start long, length long, ids_crc32 long")
    return cut_rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations (how many of each size share a bin) and how many bins take each, rounded down.

    Solves the fractional packing by the simplex method; a knapsack over the
    sizes' prices finds the next configuration worth using.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = room - sizes
            worth = np.where(fits >= 0, prices + best[fits], 0.0)
            top = int(worth.argmax())
            if worth[top] > best[room - 1] + 1e-12:
                best[room], choice[room] = worth[top], top
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + 1e-4:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        amounts, rate = np.linalg.solve(basis, np.array([counts, column], dtype=float).T).T
        ratio = np.where(rate > 1e-9, np.maximum(amounts, 0) / np.where(rate > 1e-9, rate, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    bins = np.maximum(np.floor(np.linalg.solve(basis, counts.astype(float)) + 1e-6), 0).astype(int)
    return [(basis[:, k].astype(int), int(n)) for k, n in enumerate(bins) if n]


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH, groups: int = GROUPS) -> list[Run]:
    """Where pieces go: runs (length, first rank, end rank, first sequence, offset).

    The piece of that length with rank r goes to sequence ``first sequence + r -
    first rank``. ``histogram`` counts the pieces of each length from 1 to
    ``capacity``; the number of runs depends on the capacity, not on the counts.
    """
    runs: list[Run] = []
    taken: dict[int, int] = defaultdict(int)
    open_bins: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, bins)
    sequences = 0

    def put(size: int, first: int, bins: int, free: int) -> None:
        runs.append((size, taken[size], taken[size] + bins, first, capacity - free))
        taken[size] += bins

    left = {size: count for size, count in sorted(histogram.items(), reverse=True) if count > 0}
    large = [size for size in left if size > capacity * SMALL_SHARE]
    number = sum(left[size] for size in large)
    if number:
        queues: list[list[list[int]]] = [[]]
        each, room = -(-number // groups), -(-number // groups)
        for size in large:
            count = left[size]
            while count:
                if not room:
                    queues.append([])
                    room = each
                part = min(count, room)
                queues[-1].append([size, part])
                count, room = count - part, room - part
        rounded = np.array([q[0][0] for q in queues])
        counts = np.array([sum(n for _, n in q) for q in queues])
        sizes, same = np.unique(rounded, return_inverse=True)
        merged = [[part for q, k in zip(queues, same) if k == i for part in q] for i in range(len(sizes))]
        totals = np.bincount(same, weights=counts).astype(int)
        for column, bins in configurations(sizes, totals, capacity):
            parts = [(sequences, bins, capacity)]
            sequences += bins
            for kind in np.repeat(np.arange(len(sizes)), column)[::-1]:
                placed = []
                for first, n, free in parts:
                    while n and merged[kind]:
                        size, there = merged[kind][0]
                        some = min(n, there)
                        put(size, first, some, free)
                        left[size] -= some
                        placed.append((first, some, free - size))
                        first, n = first + some, n - some
                        merged[kind][0][1] -= some
                        if not merged[kind][0][1]:
                            merged[kind].pop(0)
                    if n:
                        placed.append((first, n, free))
                parts = placed
            for first, n, free in parts:
                open_bins[free].append((first, n))
    for size, count in left.items():
        while count:
            free = min((f for f, bins in open_bins.items() if f >= size and bins), default=None)
            if free is None:
                per_bin = min(capacity // size, count)
                bins = count // per_bin
                for k in range(per_bin):
                    put(size, sequences, bins, capacity - k * size)
                open_bins[capacity - per_bin * size].append((sequences, bins))
                sequences, count = sequences + bins, count - per_bin * bins
                continue
            first, n = open_bins[free].pop()
            some = min(n, count)
            put(size, first, some, free)
            open_bins[free - size].append((first, some))
            if n > some:
                open_bins[free].append((first + some, n - some))
            count -= some
    return runs


def pack_pieces(cut: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length from 1 to ``capacity``, and more).

    Sequences are filled from offset 0 without gaps. An empty table gives an
    empty one; repeated rows are packed as pieces of their own. Other columns stay.
    """
    spark = cut.sparkSession
    cut = materialize(cut, "packing")
    buckets = 1 + cut.count() // RANKED_TOGETHER
    own = cut.columns
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).alias("_bucket")
    cut = cut.select(F.struct("*").alias("row"), "length", bucket)
    counts = cut.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")
    counts = counts.select(F.col("length").alias("_length"), F.col("_bucket").alias("_b"), before.alias("_before"), "_n")
    histogram = counts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()  # a row per length at most
    runs = plan_packing({r._length: r.n for r in histogram}, capacity)
    schema = "_run_length long, _first long, _end long, _sequence long, offset long"
    table = spark.createDataFrame(pd.DataFrame(runs, columns=["a", "b", "c", "d", "e"]).astype("int64"), schema) if runs else spark.createDataFrame([], schema)
    within = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy("row.doc_id", "row.piece")) - 1
    ranked = cut.withColumn("_within", within).join(
        counts, (F.col("length") == F.col("_length")) & (F.col("_bucket") == F.col("_b"))
    )
    rank = F.col("_within") + F.col("_before")
    placed = ranked.withColumn("_rank", rank).join(
        F.broadcast(table),  # the number of runs is bounded by the capacity
        (F.col("length") == F.col("_run_length")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")),
    )
    kept = [F.col("row")[c].alias(c) for c in own if c not in ("sequence_id", "offset")]
    return placed.select(*kept, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) and packs them into sequences of at most ``length`` tokens."""
    return pack_pieces(token_pieces(docs, tokenizer, length), length)
