"""Draws the documents that look most like a target collection.

A document's features are its runs of one to three words, hashed to buckets by
CRC-32. How much more frequent a bucket is in the target than in the corpus gives
the bucket's gain; a document's weight is the sum over its features. Adding noise
drawn from its id and taking the highest scores samples without replacement, in
proportion to the weights.

Hashing billions of features one by one would be slow. CRC-32 is linear, so the
code of "a b" follows from those of "a" and " b" by a table for the length of "b".
All tasks therefore get a head vocabulary: the codes of the frequent words, and the
buckets of all pairs of the most frequent ones. Other words are coded from their
bytes. Both ways give the same buckets, so the vocabulary changes no result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.texthash import pieces, slices, span_hashes
from spendcast.session import materialize

BUCKETS = 10_000
#: Words of the head vocabulary at most, and how many of them have a table of pairs.
HEAD_WORDS = 50_000
PAIRED_WORDS = 1_000
#: A batch reports a word if it makes up this share of its words.
HEAD_SHARE = 0.00005
#: Suffixes up to so many bytes have a table; codes after longer ones are computed byte by byte.
TABLE_BYTES = 40
BATCH_BYTES = 2 << 20

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _suffix_tables() -> np.ndarray:
    """tables[n, k, b]: what byte k of a code, if it is b, adds to the code after n more bytes."""
    step = np.array([zlib.crc32(b"\0", b ^ 0xFFFFFFFF) ^ zlib.crc32(b"\0", 0xFFFFFFFF) for b in range(256)], dtype=np.uint32)
    tables = np.zeros((TABLE_BYTES + 1, 4, 256), dtype=np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(TABLE_BYTES):
        tables[n + 1] = (tables[n] >> np.uint32(8)) ^ step[tables[n] & np.uint32(255)]
    return tables


_AFTER = _suffix_tables().ravel()


def joined_codes(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of each pair of strings joined, from their codes and the second one's length (TABLE_BYTES at most)."""
    out = second.copy()
    for k in range(4):
        out ^= _AFTER[length * 1024 + (256 * k + ((first >> np.uint32(8 * k)) & np.uint32(255)))]
    return out


@dataclass
class Words:
    """The words of some texts: hashes, byte bounds in ``data``, and the text each belongs to."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray


def find_words(texts: list[str | None]) -> Words:
    """Runs of ASCII letters and digits and of other characters, with A-Z lower-cased; a null text has none."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join(parts), dtype=np.uint8)]
    inside = np.concatenate(([False], _WORD_BYTE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), dtype=np.uint64)
    for at, end in slices(data):
        a, b = np.searchsorted(starts, (at, end))
        hashes[a:b] = span_hashes(data[at:end], starts[a:b] - at, ends[a:b] - at)
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])[:-1]
    return Words(data.tobytes(), hashes, starts, ends, np.searchsorted(begins, starts, "right") - 1)


@dataclass
class HeadVocabulary:
    """Codes of frequent words, most frequent first, and the buckets of pairs of the first PAIRED_WORDS."""

    words: list[bytes]
    buckets: int = BUCKETS
    keys: np.ndarray = field(init=False)
    rank: np.ndarray = field(init=False)
    codes: np.ndarray = field(init=False)
    pairs: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        hashes = find_words([b" ".join(self.words).decode("utf-8", "surrogatepass")]).hashes
        self.rank = np.argsort(hashes)
        self.keys = hashes[self.rank]
        self.codes = self._direct(self.words)
        top = self.codes[:PAIRED_WORDS]
        length = np.array([len(w) + 1 for w in self.words[:PAIRED_WORDS]], dtype=np.int64)
        pair = joined_codes(np.repeat(top[:, 0], len(top)), np.tile(top[:, 1], len(top)), np.tile(length, len(top)))
        self.pairs = (pair % np.uint32(self.buckets)).astype(np.uint16).reshape(len(top), len(top))

    @staticmethod
    def _direct(words: list[bytes]) -> np.ndarray:
        """CRC-32 of each word, and of a space and the word."""
        return np.array([(zlib.crc32(w), zlib.crc32(b" " + w)) for w in words], dtype=np.uint32).reshape(-1, 2)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's rank in the vocabulary (its size if not there) and its two codes."""
        rank = np.full(len(words.hashes), len(self.words), dtype=np.int64)
        codes = np.zeros((len(rank), 2), dtype=np.uint32)
        if len(self.keys):
            near = np.minimum(np.searchsorted(self.keys, words.hashes), len(self.keys) - 1)
            known = self.keys[near] == words.hashes
            rank[known] = self.rank[near[known]]
            codes[known] = self.codes[rank[known]]
        tail = np.flatnonzero(rank == len(self.words))
        _, first, same = np.unique(words.hashes[tail], return_index=True, return_inverse=True)
        spans = zip(words.starts[tail[first]].tolist(), words.ends[tail[first]].tolist())
        codes[tail] = self._direct([words.data[a:b] for a, b in spans])[same]
        return rank, codes


def feature_buckets(texts: list[str | None], head: HeadVocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of one to three words, the text it belongs to, and the number of words of each text."""
    words = find_words(texts)
    rank, codes = head.look_up(words)
    owner, size = words.owner, np.uint32(head.buckets)
    length = words.ends - words.starts + 1
    found, owners = [(codes[:, 0] % size).astype(np.uint16)], [owner]
    code = codes[:, 0]
    for n in (1, 2):  # runs of n + 1 words: code[i] belongs to the run of n words that starts at word i
        at = np.flatnonzero(owner[: len(owner) - n] == owner[n:]) if len(owner) > n else np.zeros(0, dtype=np.int64)
        last = at + n
        joined = joined_codes(code[at], codes[last, 1], np.minimum(length[last], TABLE_BYTES))
        for i in np.flatnonzero(length[last] > TABLE_BYTES):
            word = words.data[words.starts[last[i]] : words.ends[last[i]]]
            joined[i] = zlib.crc32(b" " + word, int(code[at[i]]))
        bucket = (joined % size).astype(np.uint16)
        if n == 1:
            often = np.flatnonzero((rank[at] < len(head.pairs)) & (rank[last] < len(head.pairs)))
            bucket[often] = head.pairs[rank[at[often]], rank[last[often]]]
        found.append(bucket)
        owners.append(owner[at])
        code = np.zeros(len(owner), dtype=np.uint32)
        code[at] = joined
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def frequent_words(docs: DataFrame, most: int = HEAD_WORDS) -> list[bytes]:
    """The most frequent words of all texts; each batch reports only those with a share of HEAD_SHARE."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, size=BATCH_BYTES):
            words = find_words(frame["text"].tolist())
            _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
            often = times >= max(2, HEAD_SHARE * len(words.hashes))
            spans = zip(words.starts[first[often]].tolist(), words.ends[first[often]].tolist())
            yield pd.DataFrame({"word": [words.data[a:b] for a, b in spans], "times": times[often]})

    counts = docs.select("text").where("text is not null").mapInPandas(count, "word binary, times long")
    sums = counts.where(F.octet_length("word") < TABLE_BYTES).groupBy("word").agg(F.sum("times").alias("times"))
    return [bytes(r["word"]) for r in sums.orderBy(F.desc("times"), "word").limit(most).collect()]


def bucket_totals(docs: DataFrame, head: HeadVocabulary) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(head)  # HEAD_WORDS at most

    size = head.buckets

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(size, dtype=np.int64)
        for frame in pieces(frames, size=BATCH_BYTES):
            totals += np.bincount(feature_buckets(frame["text"].tolist(), shared.value)[0], minlength=size)
        yield pd.DataFrame({"bucket": np.flatnonzero(totals), "n": totals[totals > 0]})

    counts = docs.select("text").where("text is not null").mapInPandas(count, "bucket int, n long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # a row per bucket
    totals = np.zeros(size, dtype=np.int64)
    totals[found["bucket"].to_numpy(dtype=np.int64)] = found["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target, with one added to each count."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()), int(target.sum())
    ratios = [(t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """A thousandfold draw from the Gumbel distribution, by the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even))).cast("long")


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``place``, from 1, in the given order over all rows.

    Ranges of rows are sorted by themselves; each then starts where those before it end.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    ordered = materialize(ordered, "importance")
    part = F.shiftright("_at", 33)
    sizes = ordered.groupBy(part.alias("part")).count().orderBy("part").collect()  # a row per range
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "_part long, _before long")
    placed = ordered.join(F.broadcast(starts), part == F.col("_part"))
    return placed.withColumn("place", F.col("_before") + F.col("_at") - F.shiftleft(part, 33) + 1).drop("_part", "_before", "_at")


def rank_by_likeness(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) per row of ``docs`` (doc_id, text).

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest score, ties going to the
    smaller doc_id. ``rank`` counts them from 1 and is null for all others.
    ``target`` has a text column. A null text has no features and weight 0. Rows
    without a doc_id are left out; repeated rows count each. Empty tables are
    allowed on both sides.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    head = HeadVocabulary(frequent_words(docs))
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    shared = docs.sparkSession.sparkContext.broadcast((head, gains))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, gain = shared.value
        for frame in pieces(frames, size=BATCH_BYTES):
            bucket, owner, words = feature_buckets(frame["text"].tolist(), vocabulary)
            weight = np.bincount(owner, weights=gain[bucket], minlength=len(frame)).astype(np.int64)  # whole below 2**53
            features = np.bincount(owner, minlength=len(frame))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": words, "n_features": features, "weight": weight})

    weighed = docs.mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
    enough = F.col("n_words") >= least_words
    placed = _ranked(scored, [F.when(enough, 0).otherwise(1), F.desc("score"), F.col("doc_id")])
    drawn = placed.where(enough).count() * percent // 100
    rank = F.when(enough & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` that ``rank_by_likeness`` draws, all columns as they are."""
    drawn = rank_by_likeness(docs, target, percent, least_words, seed).where("rank is not null")
    drawn = drawn.select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"] == drawn["_drawn"], "left_semi")
