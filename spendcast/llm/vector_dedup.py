"""Links near-equal vectors by binary codes, without comparing all pairs.

A vector is rotated at random and only the signs are kept. Vectors that share
a key, some consecutive signs of one of several tables, are candidates. The signs also
estimate inner products: divided by a stored factor (how well the vector's own
signs agree with it) the estimate is unbiased, and its error is known. Pairs whose
upper confidence bound lies below the threshold are dropped; the cosines of all
others are computed from the vectors themselves.

Every table here has as many rows as there are vectors, keys or links, and takes far
less room in its files than in memory. So all joins are merge joins: a broadcast,
chosen by the size of the files, would bring such a table to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.components import connected_components
from spendcast.session import materialize

#: Share of pairs exactly at the threshold that may share no key; closer pairs are missed far less often.
MISSED_SHARE = 0.01
#: Signs kept for estimates, and the standard errors that a confidence bound allows for.
CODE_SIGNS = 256
CONFIDENCE = 4.5
#: Of the first 128 signs, candidates differ in no more than the expected number and six standard errors.
QUICK_SIGNS = 128


def rotations(size: int, signs: int, seed: int = 0) -> np.ndarray:
    """``signs`` directions, in blocks of random orthogonal bases of ``size`` dimensions."""
    rng = np.random.default_rng(seed)
    blocks = [np.linalg.qr(rng.standard_normal((size, size)))[0] for _ in range(-(-signs // size))]
    return np.concatenate(blocks, axis=1)[:, :signs]


def table_shape(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs per key, so that keys keep apart as many vectors as there are, and the number of tables that takes."""
    signs = min(max(round(math.log2(vectors + 1)), 8), 48)
    agree = 1 - math.acos(threshold) / math.pi
    return signs, math.ceil(math.log(MISSED_SHARE) / math.log1p(-(agree**signs)))


def _codes(vectors: DataFrame, threshold: float, signs: int, tables: int) -> DataFrame:
    """vec_id, size, unit vector, sign code, its factor, two quick codes and the key in each table."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turned: dict[int, np.ndarray] = {}
        for frame in frames:
            for size, some in frame.groupby(frame["embedding"].str.len()):
                if size not in turned:
                    turned[size] = rotations(size, max(signs * tables, CODE_SIGNS))
                for at in range(0, len(some), 2000):
                    part = some.iloc[at : at + 2000]
                    rows = np.stack(part["embedding"].to_list()).astype(float)
                    rows /= np.abs(rows).max(axis=1, keepdims=True)
                    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
                    spun = rows @ turned[size]
                    bits = spun > 0
                    keys = bits[:, : signs * tables].reshape(len(part), tables, signs) @ (1 << np.arange(signs))
                    code = np.packbits(bits[:, :CODE_SIGNS], axis=1)
                    factor = np.abs(spun[:, :CODE_SIGNS]).sum(axis=1) / CODE_SIGNS
                    quick = code[:, : QUICK_SIGNS // 8].copy().view(np.int64)
                    yield pd.DataFrame({
                        "vec_id": part["vec_id"], "size": size, "unit": [r.tobytes() for r in rows],
                        "code": [c.tobytes() for c in code], "factor": factor,
                        "q0": quick[:, 0], "q1": quick[:, 1], "keys": list(keys),
                    })

    schema = "vec_id long, size long, unit binary, code binary, factor double, q0 long, q1 long, keys array<long>"
    return vectors.mapInPandas(encode, schema)


def _candidates(coded: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b), a < b, that share a key and do not differ in too many of their first signs."""
    rows = coded.select("size", "vec_id", "q0", "q1", F.posexplode("keys").alias("table", "key"))
    other = rows.select("size", "table", "key", *[F.col(c).alias(f"o_{c}") for c in ("vec_id", "q0", "q1")])
    differ = math.acos(threshold) / math.pi
    most = QUICK_SIGNS * differ + 6 * math.sqrt(QUICK_SIGNS * differ * (1 - differ))
    apart = F.bit_count(F.col("q0").bitwiseXOR(F.col("o_q0"))) + F.bit_count(F.col("q1").bitwiseXOR(F.col("o_q1")))
    pairs = rows.join(other.hint("merge"), ["size", "table", "key"]).where((F.col("vec_id") < F.col("o_vec_id")) & (apart <= most))
    return pairs.select(F.col("vec_id").alias("a"), F.col("o_vec_id").alias("b")).distinct()


def _close(pairs: DataFrame, coded: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose cosine is at least ``threshold``: by estimate and bound first, then exactly."""

    def likely(sizes: pd.Series, units: pd.Series, codes: pd.Series, factors: pd.Series) -> pd.Series:
        out = np.zeros(len(units), dtype=bool)
        for size in set(sizes):
            at = np.flatnonzero(sizes == size)
            spin = rotations(size, CODE_SIGNS)
            for k in range(0, len(at), 4000):
                some = at[k : k + 4000]
                query = np.frombuffer(b"".join(units.iloc[some]), dtype=float).reshape(len(some), -1) @ spin
                code = np.frombuffer(b"".join(codes.iloc[some]), dtype=np.uint8).reshape(len(some), -1)
                sign = np.unpackbits(code, axis=1) * 2.0 - 1
                # Over s signs of d dimensions a unit vector's turned length is sqrt(s / d).
                agreement = factors.iloc[some].to_numpy() * math.sqrt(size)
                guess = (query * sign).mean(axis=1) / factors.iloc[some].to_numpy()
                error = np.sqrt(np.maximum(1 - agreement**2, 0)) / agreement / math.sqrt(CODE_SIGNS - 1)
                out[some] = guess + CONFIDENCE * error >= threshold
        return pd.Series(out)

    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), dtype=float) for s in (left, right))
        starts = np.concatenate(([0], np.cumsum([len(v) // 8 for v in left])))[:-1]
        return pd.Series(np.add.reduceat(x * y, starts) if len(starts) else [], dtype=float)

    left = coded.select(F.col("vec_id").alias("a"), F.col("unit").alias("x"), "size")
    right = coded.select(F.col("vec_id").alias("b"), "code", "factor")
    joined = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
    kept = joined.where(F.pandas_udf(likely, "boolean")("size", "x", "code", "factor"))
    exact = kept.select("a", "b", "x").join(coded.select(F.col("vec_id").alias("b"), F.col("unit").alias("y")).hint("merge"), "b")
    return exact.where(F.pandas_udf(near, "double")("x", "y") >= threshold).select("a", "b")


def link_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors found with a cosine of at least
    ``threshold``; component_id is the smallest vec_id reachable by links, and
    ``kept`` marks the vector that stands for its component. Equal vectors are
    compared once. A vector that is null, empty, zero or holds a null or
    non-finite component links with nothing, nor do vectors of different
    length. Rows without a vec_id are left out. An empty table gives an empty one.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    same = F.when(usable, F.sha2(F.array_join(F.transform("embedding", lambda x: (x + 0.0).cast("string")), ",").cast("binary"), 256))
    named = materialize(rows.select("vec_id", same.alias("same")), "vector_dedup")
    classes = named.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = materialize(classes, "vector_dedup")
    first = rows.join(classes.select(F.col("first_id").alias("vec_id")).hint("merge"), "vec_id", "left_semi").where(usable)
    coded = materialize(_codes(first.dropDuplicates(["vec_id"]), threshold, *table_shape(classes.count(), threshold)), "vector_dedup")
    links = materialize(_close(_candidates(coded, threshold), coded, threshold), "vector_dedup")

    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    others = both.select(F.col("l.a").alias("first_id"), F.col("l.b").alias("other"))
    sizes = classes.select(F.col("first_id").alias("other"), "copies")
    linked = others.join(sizes.hint("merge"), "other").groupBy("first_id").agg(F.sum("copies").alias("near"))
    groups = connected_components(links).select(F.col("id").alias("first_id"), "component")
    summed = classes.join(linked.hint("merge"), "first_id", "left").join(groups.hint("merge"), "first_id", "left").select(
        "same",
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component"),
    )
    found = named.join(summed.hint("merge"), "same", "left")
    component = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
