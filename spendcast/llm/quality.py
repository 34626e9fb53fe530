"""Quality rules: fixed limits first, then outliers among the texts of the same language and source.

Each text's statistics make a vector. Per language and source, its centre and
covariance are estimated from the half to three quarters of the texts that lie
closest together (minimum covariance determinant), so that the junk to be found
does not shape them. A text too far away in Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.texthash import mix, pieces, text_words, windows
from spendcast.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WORDS = 8

#: Share of a group's texts that its estimates rest on, and the steps that settle which.
CORE_SHARE = 0.75
STEPS = 3
#: Smaller groups use the estimates of their language, or of all texts.
MIN_GROUP = 200
#: Squared distance beyond which a text is rejected. Clean prose stays below about 45.
MAX_DISTANCE = 75.0
#: A text's distance counts by words / (words + SHORT_WORDS): statistics of short texts vary more.
SHORT_WORDS = 60
#: Least spread of each feature, so that a statistic that is equal for most texts does not reject the rest.
LEAST_SPREAD = 0.1
#: Median of the chi-squared distribution with four degrees of freedom, one per feature.
CHI2_MEDIAN = 3.357

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
FEATURES = ["x0", "x1", "x2", "x3"]


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(characters)] = 1
    return table


_SYMBOLS = _members(b"#*$%&|<>")
_CAPITALS = _members(bytes(range(65, 91)))
_MARKS = _members(bytes([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
_CHARACTERS = 1 - _members(bytes([*range(9, 14), 32, *range(0x80, 0xC0)]))  # one byte of each character but spaces


def text_statistics(texts: list[str | None]) -> pd.DataFrame:
    """The counts of COUNTS for each text; zeros for a null text.

    word_chars counts characters in words, n_symbols those of ``#*$%&|<>``,
    n_dup_lines the lines with a word that equal an earlier line, n_repeat_words
    the words in eight-word runs found twice or more in the text, n_marks ASCII
    punctuation, and n_capitals A-Z.
    """
    words, bounds = text_words(texts)
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    begins = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts])))[:-1]
    runs, owner, at = windows(words, bounds, REPEAT_WORDS)
    runs = runs ^ mix(owner.astype(np.uint64))  # runs of different texts differ
    order = np.argsort(runs, kind="stable")
    equal = runs[order][1:] == runs[order][:-1]
    hit = at[order[np.append(equal, False) | np.concatenate(([False], equal))]] if len(runs) else at
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, hit, 1)
    np.add.at(steps, np.minimum(hit + REPEAT_WORDS, len(words)), -1)
    repeated = np.concatenate(([0], np.cumsum(np.cumsum(steps[:-1]) > 0)))
    duplicates = []
    for part in parts:
        lines = [line for line in part.split(b"\n") if line and not line.isspace()]
        duplicates.append(len(lines) - len(set(lines)))

    def count(table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[data], begins, dtype=np.int64)

    return pd.DataFrame({
        "n_words": np.diff(bounds),
        "word_chars": count(_CHARACTERS),
        "n_symbols": count(_SYMBOLS),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated[bounds[1:]] - repeated[bounds[:-1]],
        "n_marks": count(_MARKS),
        "n_capitals": count(_CAPITALS),
    })


def _text_id() -> Column:
    """Tells rows without a doc_id apart by what they are judged by; 0 for the others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text", "lang", "source")).otherwise(F.lit(0))


def _statistics(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, language and source of every row with its counts, limits and features."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            found = text_statistics(frame["text"].tolist())
            for name in ("doc_id", "text_id", "lang", "source"):
                found.insert(0, name, frame[name].to_numpy())
            yield found

    rows = docs.select(F.col("doc_id").cast("string"), _text_id().alias("text_id"), "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    schema = "source string, lang string, text_id long, doc_id string, " + ", ".join(f"{c} long" for c in COUNTS)
    rows = rows.mapInPandas(count, schema).withColumn("doc_id", F.col("doc_id").cast("long"))
    chars = F.greatest("word_chars", F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return rows.withColumns({
        "base_failed": failed,
        "x0": F.log(chars / F.greatest("n_words", F.lit(1))),
        "x1": F.log(0.02 + F.col("n_marks") / chars),
        "x2": F.log(0.02 + F.col("n_capitals") / chars),
        "x3": F.log(0.02 + F.col("n_symbols") / chars),
    })


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's ``centre`` by its ``precision`` (row-major)."""
    off = [F.col(x) - F.col("centre")[i] for i, x in enumerate(FEATURES)]
    size = len(FEATURES)
    terms = [off[i] * off[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size)]
    return sum(terms[1:], terms[0])


def _inverse(means: pd.Series, products: pd.Series) -> pd.Series:
    """Inverse covariance from means of the features and of their products."""
    size = len(FEATURES)
    out = []
    for mean, product in zip(means, products):
        spread = np.array(product).reshape(size, size) - np.outer(mean, mean)
        out.append(np.linalg.inv(spread + np.eye(size) * LEAST_SPREAD**2).ravel())
    return pd.Series(out)


def _with_groups(rows: DataFrame) -> DataFrame:
    """Adds ``group``: language and source if enough texts share them, else language, else all."""
    sizes = rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    language_n = F.sum("n").over(Window.partitionBy("lang"))
    named = sizes.select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        F.when(F.col("n") >= MIN_GROUP, F.to_json(F.array("lang", "source")))
        .when(language_n >= MIN_GROUP, F.to_json(F.array("lang")))
        .otherwise("[]")
        .alias("group"),
    )
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(named, same).drop("_lang", "_source")


def _core_estimates(rows: DataFrame) -> DataFrame:
    """Centre, precision and scale per group, from the texts that lie closest together.

    Starts from medians and moves to the mean and covariance of the closest
    CORE_SHARE of the texts; each step can only shrink the determinant. The group of a
    language, or of all, that small sources use rests on all texts of the language, or of
    the table, not only on those of the small sources.
    """
    used = materialize(rows.select("group").distinct(), "quality")
    labels = F.array_distinct(F.array("group", F.to_json(F.array("lang")), F.lit("[]")))
    rows = rows.where("not base_failed").select(F.explode(labels).alias("group"), *FEATURES).join(used, "group", "left_semi")
    start = rows.groupBy("group").agg(*[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(x) for x in FEATURES])
    size = len(FEATURES)
    spread = [F.greatest((F.col(x)[2] - F.col(x)[0]) / 1.35, F.lit(LEAST_SPREAD)) for x in FEATURES]
    diagonal = [1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    inverse = F.pandas_udf(_inverse, "array<double>")
    estimates = start.select("group", F.array(*[F.col(x)[1] for x in FEATURES]).alias("centre"), F.array(*diagonal).alias("precision"))
    for _ in range(STEPS):
        estimates = materialize(estimates, "quality")
        measured = rows.join(estimates, "group").withColumn("distance", _distance())
        limits = materialize(  # stored, so known to be small: the texts of a large group are not sent to one task
            measured.groupBy("group").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")), "quality"
        )
        core = measured.join(limits, "group").where("distance <= limit").groupBy("group").agg(
            F.array(*[F.avg(x) for x in FEATURES]).alias("centre"),
            F.array(*[F.avg(F.col(x) * F.col(y)) for x in FEATURES for y in FEATURES]).alias("products"),
        )
        estimates = core.select("group", "centre", inverse("centre", "products").alias("precision"))
    estimates = materialize(estimates, "quality")
    scale = rows.join(estimates, "group").groupBy("group").agg((F.percentile_approx(_distance(), 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    return materialize(estimates.join(scale, "group"), "quality")


def _judged(docs: DataFrame) -> DataFrame:
    """Statistics of every row with ``distance`` and ``kept``, as ``judge_quality`` describes them."""
    rows = materialize(_with_groups(materialize(_statistics(docs), "quality")), "quality")
    judged = rows.join(_core_estimates(rows), "group", "left")
    weight = F.col("n_words") / (F.col("n_words") + SHORT_WORDS)
    distance = F.coalesce(_distance() / F.greatest("scale", F.lit(1.0)) * weight, F.lit(0.0))
    return judged.withColumns({"distance": distance, "kept": ~F.col("base_failed") & (distance <= MAX_DISTANCE)})


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict per row of ``docs`` (doc_id, text, lang, source).

    base_failed: under 20 words, or over 30 % of the words in repeated
    eight-word runs. ``kept`` is false for those and for texts whose
    ``distance`` from the typical text of their language and source is over
    MAX_DISTANCE. A null text has no words and fails; null languages and
    sources are groups of their own. An empty table gives an empty one.
    """
    return _judged(docs).select("doc_id", *COUNTS[:5], "base_failed", "kept", "distance")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` rejects; rows without a doc_id are judged by their text."""
    kept = _judged(docs).where("kept").select(F.col("doc_id").alias("_kept"), F.col("text_id").alias("_text")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]) & (_text_id() == kept["_text"]), "left_semi")
