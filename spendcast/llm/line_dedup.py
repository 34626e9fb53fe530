"""Drops lines that many documents repeat, such as menus and notices.

Most lines occur once, so only those that may be repeated are shuffled:

1. Each line's hash goes to a segment of two Bloom filters. The first holds the
   hashes seen once; a hash found there already goes into the second.
2. The second filter, small because few lines are repeated, is sent to all tasks.
   Lines that it holds are suspects; their digests are counted exactly.
3. Texts that lose lines meet their findings; all others stay where they are.

The filters only save work: a false suspect is counted and found to be rare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.bitmaps import bitmap_size, bitmap_table, split_listed
from spendcast.llm.columns import packed, unpacked
from spendcast.llm.texthash import mix, pieces, spaces, span_hashes
from spendcast.session import materialize

#: Bits of one segment of the filters, and the text it serves: at 40 characters a line, 16 bits for each at least.
SEGMENT_BITS = 1 << 24
SEGMENT_BYTES = 40 << 20
#: Most bits of the filter that all tasks get (128 MB).
MOST_BITS = 1 << 30
BATCH_BYTES = 2 << 20

_LOW = np.uint64(SEGMENT_BITS - 1)


@dataclass
class Lines:
    """The lines of some texts: bounds in ``data``, bounds of their keys, and each one's text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    key_starts: np.ndarray
    key_ends: np.ndarray
    key_chars: np.ndarray
    owner: np.ndarray

    def hashes(self, some: np.ndarray) -> np.ndarray:
        data = np.frombuffer(self.data, dtype=np.uint8)
        return span_hashes(data, self.key_starts[some], self.key_ends[some], lower=True)

    def digest(self, line: int) -> bytes:
        key = self.data[self.key_starts[line] : self.key_ends[line]].lower()  # bytes: A-Z only
        return hashlib.blake2b(key, digest_size=16).digest()


def split_lines(texts: list[str | None]) -> Lines:
    """Splits at line feeds; a key is the line without ASCII white space at its ends. A null text is one empty line."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = b"\n".join(parts)
    data = np.frombuffer(raw, dtype=np.uint8)
    feeds = np.flatnonzero(data == 10)
    starts, ends = np.append(0, feeds + 1), np.append(feeds, len(data))
    visible = np.append(np.flatnonzero(~spaces(data)), len(data))
    key_starts = np.minimum(visible[np.searchsorted(visible[:-1], starts)], ends)
    last = np.searchsorted(visible[:-1], ends) - 1
    key_ends = np.maximum(np.where(last >= 0, visible[last] + 1, 0), key_starts)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])[:-1]
    owner = np.searchsorted(begins, starts, "right") - 1
    return Lines(raw, starts, ends, key_starts, key_ends, chars[key_ends] - chars[key_starts], owner)


def _places(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segment of each hash and its two bits there."""
    return (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32), hashes & _LOW, mix(hashes) & _LOW


def _repeat_filter(docs: DataFrame, least_chars: int) -> tuple[np.ndarray, int]:
    """The Bloom filter of lines that several documents may hold, as packed bits, and the number of segments."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = 1 + size // SEGMENT_BYTES

    def sightings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames, size=BATCH_BYTES):
            lines = split_lines(frame["text"].tolist())
            some = np.flatnonzero(lines.key_chars >= least_chars)
            held = pd.DataFrame({"doc": frame["doc_id"].to_numpy()[lines.owner[some]], "hash": lines.hashes(some)})
            times = held.drop_duplicates().groupby("hash").size()
            hashes = times.index.to_numpy(dtype=np.uint64)
            segment = _places(hashes, segments)[0]
            out = []
            for often in (1, 2):  # a line of several documents is sent twice, however many there are
                hit = times.to_numpy() >= often
                order = np.argsort(segment[hit], kind="stable")
                there, at = np.unique(segment[hit][order], return_index=True)
                out += [(int(s), h.tobytes()) for s, h in zip(there, np.split(hashes[hit][order], at[1:]))]
            yield pd.DataFrame(out, columns=["segment", "hashes"])

    def seen_again(frame: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(SEGMENT_BITS, dtype=bool), np.zeros(SEGMENT_BITS, dtype=bool)
        for held in frame["hashes"]:
            _, first, second = _places(np.frombuffer(held, dtype=np.uint64), segments)
            again = once[first] & once[second]
            twice[first[again]] = twice[second[again]] = True
            once[first] = once[second] = True
        return pd.DataFrame({"at": np.flatnonzero(twice) + int(frame["segment"].iloc[0]) * SEGMENT_BITS})

    sent = docs.where("text is not null").mapInPandas(sightings, "segment long, hashes binary")
    places = materialize(sent.groupBy("segment").applyInPandas(seen_again, "at long"), "line_dedup")
    bits = bitmap_size(places.count(), MOST_BITS)
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in bitmap_table(places.select((F.col("at") % bits + 1).alias("at"))).toLocalIterator():  # MOST_BITS in all
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        found[(row["bucket"] - 1) * len(part) :][: len(part)] = part
    return found, segments


def repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """(doc_id, digests): per document, the lines to drop, because enough documents hold them and a larger doc_id does."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    repeats, segments = _repeat_filter(docs, least_chars)
    shared = docs.sparkSession.sparkContext.broadcast(repeats)  # MOST_BITS at most

    def suspects(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for frame in pieces(frames, size=BATCH_BYTES):
            lines = split_lines(frame["text"].tolist())
            some = np.flatnonzero(lines.key_chars >= least_chars)
            segment, *places = _places(lines.hashes(some), segments)
            hit = np.ones(len(some), dtype=bool)
            for place in places:
                at = (segment * np.uint64(SEGMENT_BITS) + place) % np.uint64(8 * len(bits))
                hit &= (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
            some = some[hit]
            ids = frame["doc_id"].to_numpy()[lines.owner[some]]
            yield pd.DataFrame({"doc_id": ids, "digest": [lines.digest(i) for i in some]}).drop_duplicates()

    held = materialize(docs.where("text is not null").mapInPandas(suspects, "doc_id long, digest binary"), "line_dedup")
    counts = held.groupBy("digest").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last"))
    common = materialize(counts.where(F.col("docs") >= least_docs).select("digest", "last"), "line_dedup")
    gone = held.join(common, "digest").where("doc_id < last")
    return gone.groupBy("doc_id").agg(F.collect_set("digest").alias("digests"))


def drop_lines(text: str, digests: set[bytes], least_chars: int) -> tuple[str, int, int]:
    """``text`` without the lines whose keys have these digests; its number of lines; how many were dropped."""
    lines = split_lines([text])
    stay = [n < least_chars or lines.digest(i) not in digests for i, n in enumerate(lines.key_chars)]
    kept = [lines.data[a:b] for a, b, stays in zip(lines.starts, lines.ends, stay) if stays]
    return b"\n".join(kept).decode("utf-8", "surrogatepass"), len(stay), len(stay) - len(kept)


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> DataFrame:
    """``docs`` without lines of ``least_chars`` characters or more that ``least_docs`` documents hold.

    The largest doc_id that holds such a line keeps it. Lines are compared
    without ASCII white space at their ends and with A-Z lower-cased. Adds n_lines
    (before dropping) and n_dropped; other columns stay. A null text stays null
    and counts as one empty line; a text that loses all its lines is empty. Rows
    without a doc_id stay whole and don't count; rows that share one are one
    document. An empty table gives an empty one.
    """
    found = materialize(repeated_lines(docs, least_chars, least_docs), "line_dedup")

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        out = [(None, 1, 0) if t is None else drop_lines(t, set(() if d is None else d), least_chars) for t, d in zip(texts, digests)]
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rows = packed(docs).withColumn("id", F.col("doc.doc_id").cast("long"))
    some, others = split_listed(rows, "id", found.select("doc_id"))
    some = some.join(found, F.col("id") == F.col("doc_id"), "left").select("doc", cut("doc.text", "digests").alias("cut"))
    feeds = F.coalesce(F.regexp_count("doc.text", F.lit("\n")), F.lit(0)) + 1
    whole = {"text": F.col("doc.text"), "n_lines": feeds.cast("long"), "n_dropped": F.lit(0).cast("long")}
    return unpacked(some, docs.columns, {c: F.col("cut")[c] for c in whole}).union(unpacked(others, docs.columns, whole))
