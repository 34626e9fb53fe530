"""The corpus queries column by column, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from spendcast.llm import chat, jaccard_join, mixing, packing, queries

SPACES = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with shared passages, notices, repeated lines and runs, nulls and empty texts."""
    rng = random.Random(12)
    words = [f"Wort{i}" for i in range(60)] + ["é", "$$", "a|b", "#", "x,y"]
    passage = " ".join(rng.choice(words) for _ in range(30))
    rows = []
    for i in range(60):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(0, 80)))
        if i % 3 == 0:
            text += f"\n\t{passage} \n" + rng.choice(["All rights RESERVED.", "CC-BY", "under the General  Public License, all"])
        if i % 5 == 0:
            text += "\nsame line\nsame line\n \n" + "again and again I say it " * 9
        rows.append((i, text, ("en", "de", None)[i % 3], ("web", "books")[i % 2]))
    rows += [(100, None, "en", "web"), (101, "", None, None), (102, " \n ", "en", "web"), (103, rows[7][1], "de", "web")]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    return root, {r[0]: r[1] or "" for r in rows}


def test_cut_documents(spark, folder):
    root, given = folder
    words = {i: WORD.findall(t) for i, t in given.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), _sha256(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert {r.doc_id: tuple(r)[1:] for r in queries.cut_documents(spark, root).collect()} == want
    assert sum(w[1] for w in want.values()) > 500


def test_quality_columns(spark, folder):
    root, given = folder
    rows = {r.doc_id: r for r in queries.quality_verdicts(spark, root).collect()}
    assert set(rows) == set(given)
    for i, text in given.items():
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(8)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        row = rows[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_licence_columns(spark, folder):
    root, given = folder
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = {r.doc_id: r for r in queries.licence_notices(spark, root).collect()}
    for i, text in given.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        places = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts, labels = [k for k, _ in places], ",".join(sorted({label for _, label in places}))
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == labels and set(labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_held_out_splits(spark, folder):
    root, given = folder
    rows = queries.document_languages(spark, root).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in given}
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {i for i, t in given.items() if not any(map(str.isalpha, t))}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_sequences_have_no_gaps(spark, folder):
    places: dict[int, list[tuple[int, int]]] = {}
    for r in queries.packed_documents(spark, folder[0]).collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 1024


def test_conversation_digests(spark):
    # Made-up turns; one conversation has no id.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "### a</turn>"), (1, 2, None, None), (1, 3, "assistant", "é\\"), (None, 0, "user", "lost")]
    found = {r.conv_id: r for r in queries.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for c, _, role, text in turns if c == 1)
    learned = "### a</turn>é\\"
    assert set(found) == {1}
    assert tuple(found[1])[1:5] == (4, _sha256(said), len(learned), _sha256(learned))
    written = chat.format_turns([(role or "", text or "") for c, _, role, text in turns if c == 1])[0]
    assert found[1].formatted_chars == len(written)


def test_callers_columns_are_kept(spark, folder):
    """Columns named like those the operators work with stay as they are."""
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").where("doc_id < 20")
    named = docs.withColumns({c: F.lit("own") for c in ("_tokens", "_draw", "_language", "_repeated", "_gone")})
    drawn = mixing.mix_sources(named, {"language": F.col("lang")}, {}, share=1.0)
    assert drawn.where("_tokens = 'own' and _draw = 'own' and _language = 'own'").count() == drawn.count() > 0
    kept = jaccard_join.keep_one_per_group(named)
    assert kept.columns == named.columns and kept.where("_repeated = 'own' and _gone = 'own'").count() == kept.count() > 0
    pieces = spark.createDataFrame([(1, 0, 5, "own"), (2, 0, 7, "own")], "doc_id long, piece int, length long, _length string")
    assert packing.pack_pieces(pieces).where("_length = 'own'").count() == 2
