"""Scores texts for toxicity, seeing through disguised spelling.

A disguised word ("1d10t", "l o s e r", "stuuupid") is taken for a plain one sent
through a noisy channel. Every sign it may stand for makes a lattice, and the
Viterbi algorithm finds the reading that a character language model of the whole
corpus finds likeliest. Plain and restored words, and their first letters, are then
scored by how likely each alone makes a text toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.columns import packed
from spendcast.llm.texthash import pieces, slices, span_hashes
from spendcast.session import materialize

#: Labelled texts of each class that the word weights are learned from, at most.
SAMPLE_PER_CLASS = 10_000
#: Least number of toxic texts, and share of them, that a word or stem must be in to count.
MIN_TEXTS, MIN_SHARE = 3, 0.002
FEATURES = 20_000
#: Clean texts that every feature is taken to be in besides those seen.
CAUTION = 1.0
ROUNDS = 100
#: Stems are the first bytes of a word.
STEMS = (4, 5)

#: Readings of spaced letters count down to this log-likelihood below the best one.
SPACED_MARGIN = 6.0

#: What a sign in a disguised word may stand for, besides itself.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}

_SIGNS = "".join(STANDS_FOR)
_DISGUISED = re.compile(rf"[{re.escape(_SIGNS)}]*[a-z][a-z{re.escape(_SIGNS)}]*")
_LONG_RUN = re.compile(r"(.)\1{3,}", re.DOTALL)

_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[128:] = _IN_WORD[48:58] = _IN_WORD[65:91] = _IN_WORD[97:123] = True
_IS_SIGN = np.zeros(256, dtype=bool)
_IS_SIGN[[ord(c) for c in _SIGNS]] = True


def _joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text followed by two line ends, and where each begins."""
    parts = [(t or "").encode("utf-8", "surrogatepass") + b"\n\n" for t in texts]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others (27 x 27 x 27; 0 is a word's edge), counted over all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(27**3, dtype=np.int64)
        for frame in pieces(frames):
            data = _joined(frame["text"].tolist())[0]
            for a, b in slices(data):
                code = _LETTER[data[a:b]].astype(np.int64)
                if len(code) > 2:
                    total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        yield pd.DataFrame({"gram": np.flatnonzero(total), "times": total[total > 0]})

    counts = np.full(27**3, 0.1)
    rows = docs.where("text is not null").select("text").mapInPandas(count, "gram long, times long")
    for row in rows.groupBy("gram").agg(F.sum("times").alias("times")).collect():  # 27^3 rows at most
        counts[row.gram] += row.times
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _choices(word: str) -> list[list[str]]:
    """What each character of a disguised word may stand for; "" where it may be a mere repeat."""
    out = []
    for sign, run in groupby(word):
        length = len(list(run))
        out += [[*STANDS_FOR.get(sign, sign), *([""] if length > 2 and k else [])] for k in range(length)]
    return out


def _step(reached: dict, choices: list[str], model: np.ndarray) -> dict:
    """One step of the Viterbi algorithm: per last two letters, the best score and the spelling that leads there."""
    out: dict = {}
    for (x, y), (score, spelling) in reached.items():
        for letter in choices:
            state, total, longer = (x, y), score, spelling
            if letter:
                state = (y, int(_LETTER[ord(letter)]))
                total, longer = score + model[x, y, state[1]], (spelling, letter)
            if state not in out or total > out[state][0]:
                out[state] = (total, longer)
    return out


def _best_end(reached: dict, model: np.ndarray) -> tuple[float, str]:
    """Score and letters of the likeliest word that ends here."""
    score, _, spelling = max((score + model[x, y, 0], (x, y), spelling) for (x, y), (score, spelling) in reached.items())
    letters = []
    while spelling:
        spelling, letter = spelling
        letters.append(letter)
    return score, "".join(reversed(letters))


def restore(word: str, model: np.ndarray) -> list[str]:
    """The likeliest plain spellings of a disguised word (lower case).

    A sign stands for a letter, and a letter written three times or more may stand for
    fewer. Signs at the word's ends may also be no part of it ("1d10t!"), so there is a
    spelling for each place where it can end, with and without the signs before it.
    """
    word = _LONG_RUN.sub(r"\1\1\1", word)
    first, last = len(word) - len(word.lstrip(_SIGNS)), len(word.rstrip(_SIGNS))
    choices = _choices(word)
    found = set()
    for begin in {0, first}:
        reached = {(0, 0): (0.0, None)}
        for i in range(begin, len(word)):
            reached = _step(reached, choices[i], model)
            if i + 1 >= last:
                found.add(_best_end(reached, model)[1])
    return sorted(found)


def restore_spaced(word: str, model: np.ndarray) -> list[str]:
    """Plain words in a row of spaced letters ("a l o s e r"; lower case, without the spaces).

    A word may end after each letter. The letters alone can't always tell "a loser" from
    "aloser", so the words of all readings come back that are at most exp(SPACED_MARGIN)
    times less likely than the likeliest.
    """
    choices = _choices(_LONG_RUN.sub(r"\1\1\1", word))
    size = len(choices)

    def with_gaps(reached: dict) -> dict:
        out = dict(reached)
        for (x, y), (score, _) in reached.items():
            total = score + model[x, y, 0]
            if y and ((y, 0) not in out or total > out[y, 0][0]):
                out[y, 0] = (total, None)
        return out

    before = [{(0, 0): (0.0, None)}]
    for some in choices:
        before.append(with_gaps({k: (score, None) for k, (score, _) in _step(before[-1], some, model).items()}))
    after = [{(x, y): model[x, y, 0] if y else 0.0 for x, y in before[-1]}]  # best score of the rest, from each state
    for i in range(size - 1, -1, -1):
        rest = {}
        for state in before[i]:
            ways = with_gaps(_step({state: (0.0, None)}, choices[i], model))
            rest[state] = max(score + after[-1][k] for k, (score, _) in ways.items())
        after.append(rest)
    after.reverse()
    least = after[0][0, 0] - SPACED_MARGIN
    found = set()
    for begin in range(size):
        reached = {k: v for k, v in before[begin].items() if not k[1] and v[0] + after[begin][k] >= least}
        for i in range(begin, size):
            reached = {k: v for k, v in _step(reached, choices[i], model).items() if k[1] and v[0] + after[i + 1][k] >= least}
            if not reached:
                break
            ending = {k: v for k, v in reached.items() if v[0] + model[k[0], k[1], 0] + after[i + 1][k[1], 0] >= least}
            if ending:
                found.add(_best_end(ending, model)[1])
    return sorted(found)


def disguised_words(data: np.ndarray) -> list[tuple[int, str, bool]]:
    """Words of the bytes that may be disguised, with their places: with signs, or letters three times in a row.

    Rows of spaced letters come as one word each, marked True. Words are lower case,
    with one character per byte.
    """
    letter = _LETTER[data] > 0
    sign = _IS_SIGN[data]
    raw = data.tobytes()
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letter | sign | (data >= 128), [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    marked = sign.copy()
    folded = _LETTER[data]
    marked[2:] |= letter[2:] & (folded[2:] == folded[1:-1]) & (folded[2:] == folded[:-2])
    out = []
    if len(starts):
        both = np.logical_or.reduceat(letter, starts) & np.logical_or.reduceat(marked, starts)
        out = [(a, raw[a:b].lower().decode("latin-1"), False) for a, b in zip(starts[both].tolist(), ends[both].tolist())]
    alone = np.zeros(len(data), dtype=bool)
    alone[1:-1] = (letter | sign)[1:-1] & ~(_IN_WORD[data[:-2]] | _IN_WORD[data[2:]])
    spaced = np.flatnonzero(alone[:-4] & alone[2:-2] & alone[4:]) if len(data) > 4 else []
    last = -1
    for at in spaced:
        if at < last:
            continue
        end = at
        while end < len(data) and alone[end]:
            end += 2
        last = end
        word = raw[at:end:2].decode("ascii", "replace").lower()
        if _DISGUISED.fullmatch(word):
            out.append((int(at), word, True))
    return out


def text_features(texts: list[str | None], model: np.ndarray, known: dict[str, list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct words and stems of each text, restored words included: text number and hash."""
    data, begins = _joined(texts)
    places, hashes = [], []

    def add(some: np.ndarray, at: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        places.append(at)
        hashes.append(span_hashes(some, starts, ends, lower=True))
        for length in STEMS:
            long = ends - starts > length
            places.append(at[long])
            hashes.append(span_hashes(some, starts[long], starts[long] + length, lower=True) + np.uint64(length))

    for a, b in slices(data):
        edges = np.flatnonzero(np.diff(np.concatenate(([False], _IN_WORD[data[a:b]], [False])).view(np.int8)))
        add(data[a:b], edges[::2] + a, edges[::2], edges[1::2])
    restored: list[tuple[int, bytes]] = []
    for at, word, spaced in disguised_words(data):
        key = " ".join(word) if spaced else word
        if key not in known:
            if len(known) > 200_000:
                known.clear()
            known[key] = [plain.encode("latin-1") for plain in (restore_spaced if spaced else restore)(word, model)]
        restored += [(at, plain) for plain in known[key]]
    if restored:
        some = np.frombuffer(b" ".join([w for _, w in restored]), dtype=np.uint8)
        ends = np.cumsum([len(w) + 1 for _, w in restored]) - 1
        add(some, np.array([at for at, _ in restored]), ends - [len(w) for _, w in restored], ends)
    owner = np.searchsorted(begins, np.concatenate(places), side="right") - 1
    return owner, np.concatenate(hashes)


@dataclass
class ToxicityModel:
    letters: np.ndarray
    features: np.ndarray
    causes: np.ndarray
    background: float

    def score(self, texts: list[str | None], known: dict[str, list[bytes]]) -> np.ndarray:
        """Probability that each text is toxic: that the background or one of its words makes it so."""
        clean = np.full(len(texts), math.log1p(-self.background))
        if len(self.features):
            owner, found = text_features(texts, self.letters, known)
            near = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            hit = self.features[near] == found
            pairs = np.unique(np.stack([owner[hit], near[hit]]), axis=1)
            np.add.at(clean, pairs[0], np.log1p(-self.causes[pairs[1]]))
        return -np.expm1(clean)


def find_causes(doc: np.ndarray, feature: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """How likely each feature alone makes a text toxic, and the background that no feature explains.

    ``doc`` and ``feature`` pair texts with the features they hold. A toxic text
    needs one cause only, so expectation maximisation takes the blame off words
    that merely stand beside an insult, even where a text was copied many times.
    """
    size = int(feature.max(initial=-1)) + 1
    causes, background = np.full(size, 0.5), 0.05
    held = np.bincount(feature, weights=weight[doc], minlength=size) + CAUTION
    for _ in range(ROUNDS):
        clean = np.log1p(-background) + np.bincount(doc, weights=np.log1p(-causes[feature]), minlength=len(toxic))
        blame = toxic * weight / np.maximum(-np.expm1(clean), 1e-12)
        causes = np.minimum(causes * np.bincount(feature, weights=blame[doc], minlength=size) / held, 0.999)
        background = min(background * blame.sum() / (weight.sum() + CAUTION), 0.2)
    return causes, background


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learns letters from all of ``docs`` (doc_id, text) and words from at most ``per_class`` labelled texts of each class.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored).
    """
    letters = letter_model(docs)
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    some = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(per_class) for k in (0, 1)]
    sample = some[0].union(some[1]).withColumnRenamed("doc_id", "_id")
    texts = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).where("text is not null")  # 2 * per_class rows
    shared = docs.sparkSession.sparkContext.broadcast(letters)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[bytes]] = {}
        for frame in pieces(frames):
            owner, found = text_features(frame["text"].tolist(), shared.value, seen)
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(len(frame) + 1))
            held = [np.unique(found[order[a:b]]).view(np.int64) for a, b in zip(cuts, cuts[1:])]
            yield pd.DataFrame({"doc": frame["doc_id"], "toxic": frame["toxic"], "features": held})

    rows = texts.select(F.col("doc_id").cast("long"), "toxic", "text")
    rows = materialize(rows.mapInPandas(describe, "doc long, toxic int, features array<long>"), "toxicity")
    pairs = rows.select("doc", "toxic", F.explode("features").alias("feature"))
    counts = pairs.groupBy("feature").agg(F.sum("toxic").alias("toxic_n"), F.count("*").alias("n"))
    toxic_n, clean_n = (min(sizes.get(k, 0), per_class) for k in (1, 0))
    often = F.col("toxic_n") >= max(MIN_TEXTS, MIN_SHARE * toxic_n)
    telling = F.col("toxic_n") * (clean_n + 1) > 4 * (F.col("n") - F.col("toxic_n")) * (toxic_n + 1)
    chosen = counts.where(often & telling).orderBy(F.desc("toxic_n"), "feature").limit(FEATURES).select("feature")
    held = pairs.join(F.broadcast(chosen), "feature").select("doc", "feature").toPandas()  # of the sample only
    sampled = rows.select("doc", "toxic").distinct().toPandas().sort_values(["doc", "toxic"])
    features = np.unique(held["feature"].to_numpy(dtype=np.int64).view(np.uint64))
    toxic = sampled["toxic"].to_numpy(dtype=float)
    weight = np.where(toxic > 0, sizes.get(1, 0) / max(toxic_n, 1), sizes.get(0, 0) / max(clean_n, 1))
    causes, background = find_causes(
        np.searchsorted(sampled["doc"].to_numpy(dtype=np.int64), held["doc"].to_numpy(dtype=np.int64)),
        np.searchsorted(features, held["feature"].to_numpy(dtype=np.int64).view(np.uint64)),
        toxic,
        weight,
    )
    keep = causes > 0.01
    return ToxicityModel(letters, features[keep], causes[keep], background)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` (doc_id, text, and more) with score and predicted (1 from ``threshold`` up), from their texts alone.

    A null or empty text gets the background's score, and so does every text if no
    label is 1. Other columns stay; those two are replaced if there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs.select("doc_id", "text"), labels))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, list[bytes]] = {}
        for batch in batches:
            parts = [shared.value.score(p["text"].tolist(), known) for p in pieces(iter([batch.to_frame("text")]))]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    rows = packed(docs).withColumn("score", score("doc.text"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("score", "predicted")]
    return rows.select(*own, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
