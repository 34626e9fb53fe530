"""Cuts passages that an earlier document already holds.

Every run of ``n`` words is hashed, and of the documents that hold a run the
smallest keeps it. Runs are dealt to parts by a prefix of variable length, up to
the first word that is not frequent. Such a word occurs fewer times than a task can
hold runs, so no prefix outgrows one; a prefix of frequent words only is a whole
run, sent once per batch. In each part equal hashes are found by sorting. A longer
repeat is a chain of repeated runs, so no suffix tree is needed to find it.

Runs count as equal if they agree in 64 bits of their hash and in their part. The
number of parts grows with the text, so even among 10**13 runs less than one pair
is expected to agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.bitmaps import split_listed
from spendcast.llm.columns import packed, unpacked
from spendcast.llm.texthash import mix, pieces, text_words, windows, word_spans
from spendcast.session import materialize

#: Runs of words that one part is sized for.
PART_RUNS = 2_000_000
#: A word is frequent if it occurs more often than this, or twice as often at most.
FREQUENT = PART_RUNS // 8


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal values."""
    return np.flatnonzero(np.concatenate(([len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1])))


def frequent_words(docs: DataFrame, often: int = FREQUENT) -> tuple[int, np.ndarray]:
    """Number of words in all texts, and the hashes of those found ``often``: all that occur twice as often, none rarer.

    Each batch reports the words that have their part of ``often`` there. What it leaves out adds up to less than ``often``.
    """
    most = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2  # words in all texts

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            words = np.sort(text_words(frame["text"].tolist())[0])
            at = _runs(words)
            times = np.diff(np.append(at, len(words)))
            told = times >= often * len(words) / most
            yield pd.DataFrame({
                "word": np.append(words[at][told].view(np.int64), 0),
                "times": np.append(times[told], 0),
                "total": np.append(np.zeros(told.sum(), dtype=np.int64), len(words)),
            })

    counts = docs.select("text").where("text is not null").mapInPandas(count, "word long, times long, total long")
    sums = counts.groupBy("word").agg(F.sum("times").alias("times"), F.sum("total").alias("total"))
    found = sums.where((F.col("times") >= often) | (F.col("total") > 0)).toPandas()  # at most one word for each ``often`` words
    words = found["word"][found["times"] >= often].to_numpy(dtype=np.int64)
    return int(found["total"].sum()), np.sort(words.view(np.uint64))


def prefix_part(words: np.ndarray, at: np.ndarray, frequent: np.ndarray, n: int, parts: int) -> np.ndarray:
    """The part of each run: from its words up to the first that is not frequent, ``n`` at most."""
    common = np.isin(words, frequent)
    key, going = words[at].copy(), common[at]
    for k in range(1, n):
        on = np.flatnonzero(going)
        if not len(on):
            break
        key[on] = mix(key[on] * np.uint64(3) + words[at[on] + k])
        going[on] = common[at[on] + k]
    return (mix(key) % np.uint64(parts)).astype(np.int64)


def repeated_windows(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, windows): per document, packed hashes of its ``n``-word runs that a smaller doc_id holds too.

    Within a batch each distinct run is sent once, with its smallest document, so
    a passage that a third of all documents share reaches its part once per
    batch. What a part finds goes back in packs, one for each group of documents.
    """
    total, frequent = frequent_words(docs)
    parts = max(1, -(-total // PART_RUNS))

    def rows(part: np.ndarray, doc: np.ndarray, run: np.ndarray, settled: bool) -> pd.DataFrame:
        order = np.lexsort((doc, part))
        part, doc, run = part[order], doc[order], run[order]
        at = _runs(part)
        out = []
        for a, b in zip(at, np.append(at[1:], len(part))):
            first = _runs(doc[a:b])
            lengths = np.diff(np.append(first, b - a)).astype(np.int32)
            out.append((int(part[a]), settled, doc[a:b][first].tobytes(), lengths.tobytes(), run[a:b].tobytes()))
        return pd.DataFrame(out, columns=["part", "settled", "docs", "lengths", "runs"])

    def hashed_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            ids = frame["doc_id"].to_numpy(dtype=np.int64)
            words, bounds = text_words(frame["text"].tolist())
            run, owner, at = windows(words, bounds, n)
            order = np.lexsort((ids[owner], run))
            run, doc, at = run[order], ids[owner][order], at[order]
            first = _runs(run)
            smallest = np.repeat(doc[first], np.diff(np.append(first, len(run))))
            yield rows(prefix_part(words, at[first], frequent, n, parts), doc[first], run[first], False)
            later = np.flatnonzero(doc != smallest)
            later = later[_runs(run[later] ^ mix(doc[later].view(np.uint64)))] if len(later) else later
            yield rows(doc[later] % parts, doc[later], run[later], True)

    def repeated_runs(frame: pd.DataFrame) -> pd.DataFrame:
        settled = frame["settled"].to_numpy(dtype=bool)
        found_doc, found_run = [], []
        for done in (True, False):
            some = frame[settled == done]
            doc = np.repeat(
                np.frombuffer(b"".join(some["docs"]), dtype=np.int64),
                np.frombuffer(b"".join(some["lengths"]), dtype=np.int32),
            )
            run = np.frombuffer(b"".join(some["runs"]), dtype=np.uint64)
            if not done:
                order = np.lexsort((doc, run))
                doc, run = doc[order], run[order]
                first = _runs(run)
                repeats = doc != np.repeat(doc[first], np.diff(np.append(first, len(run))))
                doc, run = doc[repeats], run[repeats]
            found_doc.append(doc)
            found_run.append(run)
        doc, run = np.concatenate(found_doc), np.concatenate(found_run)
        return rows(doc % parts, doc, run, True)

    def gather(frame: pd.DataFrame) -> pd.DataFrame:
        doc = np.repeat(
            np.frombuffer(b"".join(frame["docs"]), dtype=np.int64), np.frombuffer(b"".join(frame["lengths"]), dtype=np.int32)
        )
        order = np.argsort(doc, kind="stable")
        doc, run = doc[order], np.frombuffer(b"".join(frame["runs"]), dtype=np.uint64)[order]
        at = _runs(doc)
        packs = [run[a:b].tobytes() for a, b in zip(at, np.append(at[1:], len(doc)))]
        return pd.DataFrame({"doc_id": doc[at], "windows": packs})

    sent = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    packs = "part long, settled boolean, docs binary, lengths binary, runs binary"
    found = sent.mapInPandas(hashed_runs, packs).groupBy("part").applyInPandas(repeated_runs, packs)
    return found.groupBy("part").applyInPandas(gather, "doc_id long, windows binary")


def cut_words(text: str, repeated: np.ndarray, n: int) -> tuple[str, int, int]:
    """``text`` without the words covered by a repeated run; its number of words; how many were cut.

    A cut word goes with the space after it; all other characters stay.
    """
    words, bounds = text_words([text])
    run, _, at = windows(words, bounds, n)
    hit = at[np.isin(run, repeated)]
    if not len(hit):
        return text, len(words), 0
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, hit, 1)
    np.add.at(steps, hit + n, -1)
    gone = np.cumsum(steps[:-1]) > 0
    raw = text.encode("utf-8", "surrogatepass")
    starts = np.append(word_spans(np.frombuffer(raw, dtype=np.uint8))[0], len(raw))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).view(np.int8)))
    keep, last = [], 0
    for a, b in zip(starts[edges[::2]], starts[edges[1::2]]):
        keep.append(raw[last:a])
        last = b
    return b"".join([*keep, raw[last:]]).decode("utf-8", "surrogatepass"), len(words), int(gone.sum())


def cut_repeated_passages(docs: DataFrame, n: int = 13) -> DataFrame:
    """``docs`` with every word cut that lies in a run of ``n`` words which a smaller doc_id holds too.

    Runs are judged on the given texts, not on what is left of them. Adds
    n_words and n_removed; other columns stay. A null text stays null, with no
    words; texts under ``n`` words stay whole. Rows without a doc_id are never
    cut. Copies of one row (same doc_id) are cut alike. An empty table gives
    an empty one.
    """
    found = materialize(repeated_windows(docs, n), "substring_dedup")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for text, runs in zip(texts, repeated):
            if runs is None:
                out.append((text, len((text or "").encode("utf-8", "surrogatepass").split()), 0))
            else:
                out.append(cut_words(text, np.frombuffer(runs, dtype=np.uint64), n))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    rows = packed(docs).withColumn("id", F.col("doc.doc_id").cast("long"))
    some, others = split_listed(rows, "id", found.select("doc_id"))  # texts without findings are not shuffled
    some = some.join(found, F.col("id") == F.col("doc_id"), "left").select("doc", "windows")
    rows = some.union(others.select("doc", F.lit(None).cast("binary"))).select("doc", cut("doc.text", "windows").alias("cut"))
    return unpacked(rows, docs.columns, {c: F.col("cut")[c] for c in ("text", "n_words", "n_removed")})
