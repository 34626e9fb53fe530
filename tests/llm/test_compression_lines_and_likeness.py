"""Vector codes, repeated lines and importance draws against brute force on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.llm import importance, line_dedup, queries, vector_codes

SPACES = " \t\n\x0b\f\r"


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, benchmark and embeddings with nulls, ties, repeats and very long texts."""
    rng = random.Random(8)
    words = ["the", "Of", "straße", "漢字", "a1", "x" * 60, "quick", "Fox", "is", "and"]
    notice = "All rights of this page belong to the Garden Club É."  # made up, as are all lines here
    rows = []
    for i in range(40):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 5))]
        if i % 3 == 0:
            lines.insert(len(lines) // 2, f" \t{notice.upper() if i % 2 else notice}  ")
        if i % 4 == 0:
            lines += ["é" * 39 + "  ", "é" * 40, "é" * 40]
        if i in (3, 5, 9, 11):
            lines.append("only four documents hold this line, so that it stays")
        rows.append((i * 7 - 20, "\n".join(lines)))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, notice), (904, " ".join(rng.choice(words) for _ in range(30_000)))]
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    target = [("The quick fox is here.",), (None,), ("fox and fox, 漢字 straße",)]
    spark.createDataFrame(target, "text string").write.parquet(f"{root}/benchmark.parquet")
    draw = np.random.default_rng(3)
    vectors = [(i * 3 + 1, [float(np.float32(x)) for x in draw.normal(size=32)], i % 4 or None) for i in range(150)]
    vectors += [(i + 1000, vectors[i][1], 2) for i in range(5)]
    vectors += [(0, None, 1), (2, [float("nan")] * 32, 1), (5, [None] * 32, 1), (8, [float("inf")] + [0.0] * 31, None), (11, [0.0] * 32, 9)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return str(root), dict(rows), [t for t, in target], vectors


def test_repeated_lines_go_but_for_the_last_document(spark, folder):
    root, given, _, _ = folder
    holders: dict[str, set[int]] = {}
    key = lambda line: _lower(line.strip(SPACES))
    for i, text in given.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, text in given.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), _sha256("\n".join(kept)))
    found = queries.documents_without_repeated_lines(spark, root).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == want and len(found) == len(given)
    assert sum(w[1] for w in want.values()) > 20


def test_lines_of_copied_rows_and_clashing_columns(spark):
    line = "a line that is long enough to be compared with others"
    rows = [(1, line)] * 4 + [(2, line), (3, line), (4, line), (None, line), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("digests", "row", "at", "n_lines")})
    assert line_dedup.drop_repeated_lines(docs).where("n_dropped > 0").count() == 0  # four documents, however many rows
    found = line_dedup.drop_repeated_lines(docs, least_docs=4)
    assert found.columns == [*docs.columns, "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.n_lines, r.at) for r in found.where("text is not null").collect()) == sorted(
        [(0, line, 1, "own"), *[(1, "", 1, "own")] * 4, (2, "", 1, "own"), (3, "", 1, "own"), (4, line, 1, "own")]
    )
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(1)
    x, y = (rng.integers(-vector_codes.LARGEST, vector_codes.LARGEST, (20, 48), endpoint=True) for _ in range(2))
    x[0], y[0] = vector_codes.LARGEST, -vector_codes.LARGEST
    want = [[sum(int(a) * int(b) for a, b in zip(r, s)) for s in y] for r in x]
    assert vector_codes.exact_products(x, y).tolist() == want


def test_vector_codes(spark, folder):
    root, _, _, vectors = folder
    kept = sorted((i, [math.floor(256 * x) for x in v], k) for i, v, k in vectors if v and None not in v and all(map(math.isfinite, v)))
    cut = lambda v: [v[p * 2 : p * 2 + 2] for p in range(16)]
    books = [[cut(v)[p] for _, v, _ in kept[:64]] for p in range(16)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    assign = lambda v: [min((far(x, e), k) for k, e in enumerate(books[p])) for p, x in enumerate(cut(v))]
    for _ in range(2):
        codes = [[k for _, k in assign(v)] for _, v, _ in kept]
        for p in range(16):
            for k in range(64):
                own = [cut(v)[p] for (_, v, _), c in zip(kept, codes) if c[p] == k]
                if own:
                    codes_sum = [sum(x) for x in zip(*own)]
                    books[p][k] = [s // len(own) for s in codes_sum]
    digest = _sha256(",".join(str(x) for book in books for e in book for x in e))
    want, by_label = {}, {}
    for i, v, label in kept:
        found = assign(v)
        want[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label)
        by_label[label] = by_label.get(label, 0) + want[i][1]
    rows = queries.compressed_vectors(spark, root).collect()
    assert {r.vec_id: tuple(r)[1:] for r in rows} == {i: (c, e, by_label[k], digest) for i, (c, e, k) in want.items()}
    assert len(rows) == len(want)


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label string"
    none, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert vector_codes.with_label_errors(none).count() == 0 and books is None
    rows = [(3, [1.0] * 16, "a"), (3, [1.0] * 16, "a"), (4, [1e300] * 16, None), (5, [1.0], "b"), (None, [1.0] * 16, "c")]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(3, "00" * 16, 0), (3, "00" * 16, 0), (4, "01" * 16, 0)]
    assert books.entries.shape == (16, 2, 1)


def _features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("head_words,paired_words", [(50_000, 1000), (4, 2), (0, 0)])
def test_draws_like_the_target(spark, folder, monkeypatch, head_words, paired_words):
    root, given, target, _ = folder
    monkeypatch.setattr(importance.frequent_words, "__defaults__", (head_words,))
    monkeypatch.setattr(importance, "PAIRED_WORDS", paired_words)
    corpus, wanted = (np.bincount([b for t in texts for b in _features(t)[1]], minlength=10_000).tolist() for texts in (given.values(), target))
    all_corpus, all_wanted = sum(corpus), sum(wanted)
    gain = [math.floor(1000 * math.log((t + 1) * (all_corpus + 10_000) / ((s + 1) * (all_wanted + 10_000)))) for s, t in zip(corpus, wanted)]
    want = {}
    for i, text in given.items():
        words, buckets = _features(text)
        noise = math.floor(-1000 * math.log(-math.log((int(_sha256(f"42:{i}")[:8], 16) + 0.5) / 4294967296)))
        weight = sum(gain[b] for b in buckets)
        want[i] = [words, len(buckets), weight, weight + noise, None]
    order = sorted((-w[3], i) for i, w in want.items() if w[0] >= 20)
    for rank, (_, i) in enumerate(order[: 5 * len(order) // 100], 1):
        want[i][4] = rank
    found = queries.documents_like_the_benchmark(spark, root).collect()
    assert {r.doc_id: list(r)[1:] for r in found} == {i: w[1:] for i, w in want.items()} and len(found) == len(want)


def test_ties_are_ranked_by_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "_noise", lambda doc_id, seed: F.lit(0).cast("long"))
    docs = spark.createDataFrame([(i, "same words in all texts " * 5) for i in range(60, 0, -1)] + [(0, "short"), (None, "x")], "doc_id long, text string")
    target = docs.select("text").limit(0)
    drawn = importance.rank_by_likeness(docs, target, percent=50).where("rank is not null").collect()
    assert sorted((r["rank"], r.doc_id) for r in drawn) == [(i, i) for i in range(1, 31)]
    assert importance.draw_like(docs.withColumn("_drawn", F.lit(1)), target, percent=50).count() == 30
    assert importance.rank_by_likeness(docs.limit(0), target).count() == 0
