"""Recognises a text's language by its nearest centroid.

A text is a vector of hashed character n-grams, weighted by frequency in the
text and rarity among the texts learned from, with length one. Each language has
several centroids, found by clustering its sample, so that different kinds of
text don't blur into one mean. The closest centroid by cosine names the language;
a text farther from it than nearly all of its own texts were is marked rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.llm.columns import packed
from spendcast.llm.texthash import pieces

DIMENSIONS = 4096
#: Texts of each language that the centroids are learned from, at most.
SAMPLE_PER_LANGUAGE = 300
CENTROIDS = 4
#: Share of a centroid's own texts that lie farther away than its rejection distance.
REJECTED_SHARE = 0.005

_CHUNK = 256


def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(1 << 16)])


def text_vectors(texts: list[str], letters: np.ndarray) -> np.ndarray:
    """Counts of hashed runs of one to three characters; all but letters count as one kind of gap."""
    encoded = [np.frombuffer(f" {t.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32) for t in texts]
    code = np.concatenate(encoded)
    code = np.where((code > 0xFFFF) | letters[np.minimum(code, 0xFFFF)], code, 32).astype(np.uint32)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * DIMENSIONS, [len(e) for e in encoded])
    counts = np.zeros(len(texts) * DIMENSIONS)
    gram = np.zeros(len(code), dtype=np.uint32)
    for n in range(3):
        gram = gram[: len(code) - n] * np.uint32(0x01000193) + code[n:]
        place = ((gram ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(20)
        inside = row[: len(place)] == row[n:]
        counts += np.bincount((row[: len(place)] + place)[inside], minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    nearest_allowed: np.ndarray
    rarity: np.ndarray

    def predict(self, texts: list[str | None], letters: np.ndarray) -> pd.DataFrame:
        """lang_pred, score (cosine, 0 to 1) and rejected for each text; "und" without a letter."""
        out = []
        for at in range(0, len(texts), _CHUNK):
            some = texts[at : at + _CHUNK]
            worded = [any(map(str.isalpha, t or "")) for t in some]
            near = _normed(_weighted(text_vectors([t or "" for t in some], letters), self.rarity)) @ self.centroids.T
            best = near.argmax(axis=1)
            for ok, k, row in zip(worded, best, near):
                if ok:
                    out.append((self.languages[k], float(min(max(row[k], 0.0), 1.0)), bool(row[k] < self.nearest_allowed[k])))
                else:
                    out.append(("und", 0.0, True))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.log1p(counts) * rarity


def _normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``k`` centroids of unit vectors by cosine, and the number of the one each row belongs to.

    Starts from rows that are each the farthest from those before.
    """
    chosen = [int((rows @ rows.mean(axis=0)).argmax())]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((rows @ rows[chosen].T).max(axis=1).argmin()))
    centres = rows[chosen]
    for _ in range(20):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _normed(np.array([rows[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(len(centres))]))
    return centres, (rows @ centres.T).argmax(axis=1)


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learns from at most ``per_language`` texts of each language of ``labelled`` (text, lang); None without any.

    The sample is drawn by a hash of the text, and copies of a text count once; the driver gets its vectors, not its texts.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    known = labelled.where("lang is not null and text is not null").select("lang", "text", draw.alias("draw"))
    sizes = known.groupBy(F.col("lang").alias("_lang")).agg((2.0 * per_language / F.approx_count_distinct("draw")).alias("share"))
    some = known.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where("draw < share")  # a row per language
    some = some.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("draw")
    some = some.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for frame in pieces(frames, size=1 << 20):
            rows = text_vectors(frame["text"].tolist(), letters).astype(np.float32)
            yield pd.DataFrame({"lang": frame["lang"], "counts": [r.tobytes() for r in rows]})

    sample = some.select("lang", "text").mapInPandas(count, "lang string, counts binary").toPandas()
    if not len(sample):
        return None
    sample = sample.sort_values(["lang", "counts"])
    counts = np.frombuffer(b"".join(sample["counts"]), dtype=np.float32).reshape(-1, DIMENSIONS).astype(float)
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
    rows = _normed(_weighted(counts, rarity))
    languages, centroids, allowed = [], [], []
    for language in sorted(set(sample["lang"])):
        own = rows[(sample["lang"] == language).to_numpy()]
        centres, member = _cluster(own, CENTROIDS)
        for i, centre in enumerate(centres):
            if (member == i).any():
                languages.append(language)
                centroids.append(centre)
                allowed.append(np.quantile(own[member == i] @ centre, REJECTED_SHARE))
    return LanguageModel(languages, np.array(centroids), np.array(allowed), rarity)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with lang_pred, score and rejected, from their texts alone, by a model of ``labelled`` (text, lang).

    A null text or one without a letter is "und", and so is every text if
    nothing is labelled. Other columns stay; those three are replaced if there.
    """
    model = learn_languages(labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for texts in batches:
            if shared.value is None:
                yield pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "rejected": True})
            else:
                yield shared.value.predict(texts.tolist(), letters)

    rows = packed(docs).withColumn("found", predict("doc.text"))
    own: list[Column] = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return rows.select(*own, "found.*")
