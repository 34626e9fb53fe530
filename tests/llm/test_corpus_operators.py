"""The corpus operators against brute force on small texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.llm import chat, components, jaccard_join, language_id, licences, mixing, packing, quality
from spendcast.llm import substring_dedup, texthash, toxicity, vector_dedup

DOCS = "doc_id long, text string, lang string, source string"


def _prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, repeated rows, nulls, and texts that are empty, short or long."""
    shared = _prose(99, 30)
    rows = [(i, " ".join(_prose(i, 60) + (shared if i % 3 == 0 else []) + _prose(i + 500, 20)), "en", "web") for i in range(30)]
    rows += [(100 + i, rows[4][1], "de", None) for i in range(5)]
    near = rows[7][1].split()
    rows += [(200 + i, " ".join([*near[: i + 5], "changed", *near[i + 6 :]]), None, "web") for i in range(5)]
    rows += [(300, None, "en", "web"), (301, "", "en", "web"), (302, " \n\t", "fr", "web"), (303, "Two words", "fr", "x"), (304, "two WORDS", None, None)]
    rows += [(305, " ".join(_prose(7000, 5000)), "en", "web"), rows[3]]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def given(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_word_hashes_tell_words_apart():
    texts = ["Ab ab  ab\n", None, "", "é ab", "x" * (texthash.SLICE + 10) + " ab"]
    hashes, bounds = texthash.text_words(texts)
    assert np.diff(bounds).tolist() == [3, 0, 0, 2, 2]
    assert hashes[0] != hashes[1] == hashes[2] == hashes[4] == hashes[6]
    assert texthash.text_words(["AB"], lower=True)[0] == texthash.text_words(["ab"])[0]


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 70), (90, 80), (5, 5), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {70: 70, 80: 70, 90: 70}


def test_repeated_passages_are_cut(docs, given, none):
    n, first = 13, {}
    words = {i: t.split() for i, t in given.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][k : k + n]), i)
    rows = substring_dedup.cut_repeated_passages(docs, n).collect()
    assert len(rows) == docs.count()
    for row in rows:
        w = words[row.doc_id]
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < row.doc_id for j in range(k, k + n)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert (row.text or "").split() == [x for j, x in enumerate(w) if j not in gone]
    assert substring_dedup.cut_repeated_passages(none).count() == 0


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_groups(docs, given, none, n, percent):
    words = {i: t.lower().split() for i, t in given.items()}
    sets = {i: {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set()) for i, w in words.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = jaccard_join.similar_groups(docs, n, percent).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.similar_groups(none, n, percent).count() == 0


def test_packing_plan_fills_sequences():
    rng = random.Random(1)
    histogram = {s: rng.randint(0, 40) for s in range(1, 1025)}
    used: dict[int, list[tuple[int, int]]] = {}
    for size, first, end, sequence, offset in packing.plan_packing(histogram):
        for k in range(end - first):
            used.setdefault(sequence + k, []).append((offset, size))
    assert sum(len(v) for v in used.values()) == sum(histogram.values())
    for places in used.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= 1024
    least = math.ceil(sum(s * n for s, n in histogram.items()) / 1024)
    assert len(used) <= 1.02 * least


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_packed_pieces_hold_the_tokens(docs, given, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces: dict[int, dict[int, tuple]] = {}
    for r in packing.pack_documents(docs).collect():
        pieces.setdefault(r.doc_id, {})[r.piece] = (r.start, r.length, r.ids_crc32)
    for i, text in given.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        parts = [pieces[i][k] for k in sorted(pieces[i])]
        assert sum(p[1] for p in parts) == len(ids) and all(p[1] == 1024 for p in parts[1:])
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == c for s, n, c in parts)
    assert packing.pack_documents(none).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns full of the template's own control strings.
    texts = ["", "\\", "a</turn>\n", "####", "### x: y", "\\### Assistant: </turn> ok", "\\\\</turn>", "é"]
    turns = [(role, text) for text in texts for role in ("user", "assistant", "odd: ###role")]
    formatted, spans = chat.format_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == texts


def test_reply_paths_and_branches(spark):
    # Tree 1 branches at message 2; messages 1 and 2 of tree 2 answer each other.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 2, "user", "b", 0.2), (1, 4, 2, None, None, 0.9)]
    rows += [(2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0), (2, 3, 1, "user", "z", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    found = chat.format_reply_trees(messages).orderBy("branch").collect()
    assert [(r.tree, r.leaf, [t for _, t in chat.read_turns(r.formatted)]) for r in found] == [(1, 4, ["q", "a", ""]), (1, 3, ["q", "a", "b"])]
    assert chat.format_reply_trees(messages, branches=1).count() == 1
    assert chat.format_reply_trees(messages.limit(0)).count() == 0


def test_budgets_pass_to_siblings_first(spark):
    rows = [("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)]
    leaves = spark.createDataFrame(rows, "domain string, source string, capacity long")
    found = mixing.leaf_budgets(leaves, ["domain", "source"], {}, 400.0)
    assert {r.source: round(r.budget, 6) for r in found.collect()} == {"x": 10, "y": 190, "z": 200}
    short = mixing.leaf_budgets(leaves, ["domain", "source"], {"domain": {"a": 9.0}}, 1900.0)
    assert {r.source: round(r.budget, 6) for r in short.collect()} == {"x": 10, "y": 1000, "z": 890}


def test_mixture_keeps_its_budget(docs, none):
    levels = {"language": F.col("lang")}
    drawn = mixing.mix_sources(docs, levels, {}, share=1.5, max_epochs=3, seed=4)
    assert drawn.exceptAll(mixing.mix_sources(docs, levels, {}, share=1.5, max_epochs=3, seed=4)).count() == 0
    total = docs.agg(F.sum(mixing.estimated_tokens(F.col("text")))).first()[0]
    assert 0 < drawn.agg(F.sum("tokens")).first()[0] <= 1.5 * total
    assert drawn.agg(F.max("epoch")).first()[0] <= 2
    assert mixing.mix_sources(none, levels, {}).count() == 0


def test_licence_places(spark):
    text = "X. All rights reserved! CC BY-NC 4.0; cc, by. general public\nlicense all rights"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "by cc rights reserved")], "doc_id long, text string")
    found = {r.doc_id: r for r in licences.scan_licences(rows).collect()}
    one = found[1]
    assert (one.n_base, one.first_word, one.last_word, one.base_labels) == (4, 1, 11, "cc-by,gpl,reserved")
    assert "cc-by-nc" in one.labels.split(",")
    assert [(found[k].n_base, found[k].first_word, found[k].labels, found[k].score) for k in (2, 3)] == [(0, None, "", 0.0)] * 2
    assert licences.scan_licences(rows.limit(0)).count() == 0


def test_licence_texts_are_known_without_their_name(spark):
    grant = next(n.sentence for n in licences.LICENCE_TEXTS if n.label == "mit")
    edited = grant.replace("merge publish", "merge, PUBLISH").replace("without restriction", "without any restriction")
    key = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = [(0, "Copyright X.\n" + grant), (1, edited), (2, key + " was all that the page said."), (3, grant[100:])]
    rows += [(10 + k, f"a b {n.sentence} c") for k, n in enumerate(licences.LICENCE_TEXTS)]
    rows += [(4, "the software is furnished to persons who merge, publish or sublicense copies " * 50)]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].labels for k in range(5)] == ["mit", "mit", "", "", ""]
    assert found[0].score == 1.0 and found[0].n_base == 0 and found[1].score == 1.0
    for k, notice in enumerate(licences.LICENCE_TEXTS):
        assert notice.label in found[10 + k].labels.split(",")


def test_quality_rules(spark, none):
    good = [(i, " ".join(_prose(i, 80)).capitalize() + ".", "en", "web") for i in range(300)]
    bad = [(900, " ".join(w + "$$$" for w in _prose(1, 80)), "en", "web"), (901, "same words " * 40, "en", "web"), (902, None, None, None)]
    rows = quality.judge_quality(spark.createDataFrame(good + bad, DOCS)).collect()
    assert {r.doc_id for r in rows if not r.kept} == {900, 901, 902}
    assert {r.doc_id for r in rows if r.base_failed} == {901, 902}
    counts = quality.text_statistics(["a b\n\na b\n \na b", None])
    assert counts.iloc[0][quality.COUNTS[:5]].tolist() == [6, 6, 0, 2, 0] and not counts.iloc[1].any()
    assert quality.judge_quality(none).count() == 0


def test_small_sources_are_judged_by_their_language(spark):
    rows = [(i, " ".join(_prose(i, 80)).capitalize() + ".", "en", "web") for i in range(300)]
    rows += [(i, " ".join(_prose(i, 80)).capitalize() + ".", "en", "tiny") for i in (900,)]
    rows += [(901, " ".join(w + "$$$" for w in _prose(1, 80)), "en", "tiny")]
    rows += [(902, " ".join(w + "$$$" for w in _prose(2, 80)), "fr", "tiny")]  # the only text of its language
    found = quality.judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id for r in found if not r.kept} == {901, 902}


def test_repeated_rows_stay_once_and_rows_without_an_id_are_judged(spark):
    text = [" ".join(_prose(i, 80)).capitalize() + "." for i in range(6)]
    rows = [(i, text[i], "en", "web") for i in range(4)] + [(1, text[1], "en", "web")] * 3 + [(2, text[5], "en", "web")]
    rows += [(None, text[4], "en", "web"), (None, "same words " * 40, "en", "web"), (None, None, None, None)]
    good = quality.keep_good_texts(spark.createDataFrame(rows, DOCS))
    assert sorted(r.text for r in good.where("doc_id is null").collect()) == [text[4]]
    left = jaccard_join.keep_one_per_group(good).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in left) == sorted(
        [(-1, text[4]), (2, text[5]), *[(i, text[i]) for i in range(4)]]
    )


def test_near_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:10] + 0.05 * rng.standard_normal((10, 16)), base[:5]])
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, []), (105, [1.0])]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    schema = "vec_id long, embedding array<double>"
    found = {r.vec_id: r for r in vector_dedup.link_vectors(spark.createDataFrame(data + odd, schema)).collect()}
    assert [found[i].n_links for i in range(len(rows))] == near.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)
    assert found[40].component_id == 0 and not found[40].kept
    assert vector_dedup.link_vectors(spark.createDataFrame([], schema)).count() == 0


def test_languages_held_out(spark):
    words = {"en": "the and of to in that with for".split(), "de": "der und die von zu das mit für".split()}
    rng = random.Random(2)
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(30))
    known = spark.createDataFrame([(text(k), k) for k in words for _ in range(40)], "text string, lang string")
    asked = [(i, text(k), k) for i, k in enumerate(["en", "de"] * 10)] + [(90, None, "en"), (91, "12 !", "de")]
    found = language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string, score string"), known)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: "und" if i >= 90 else k for i, _, k in asked}


def test_languages_with_few_copied_texts_are_learned(spark):
    texts = [(f"{chr(97 + 3 * k) * 3}{chr(98 + 3 * k)} {i} {chr(99 + 3 * k) * 4}", f"l{k}") for k in range(8) for i in range(3)]
    known = spark.createDataFrame(texts * 700, "text string, lang string")
    assert set(language_id.learn_languages(known).languages) == {f"l{k}" for k in range(8)}


def test_a_frequent_word_splits_into_longer_prefixes(spark, monkeypatch):
    """Half of all words are the same one, yet no part gets much more than it is sized for."""
    monkeypatch.setattr(substring_dedup, "PART_RUNS", 800)
    monkeypatch.setattr(substring_dedup.frequent_words, "__defaults__", (100,))
    rng = random.Random(6)
    rows = [(i, " ".join(w for _ in range(40) for w in ("the", f"w{rng.randrange(3000)}"))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    total, frequent = substring_dedup.frequent_words(docs)
    assert total == 16_000 and frequent.tolist() == texthash.text_words(["the"])[0].tolist()
    words, bounds = texthash.text_words([t for _, t in rows])
    at = texthash.windows(words, bounds, 13)[2]
    parts = np.bincount(substring_dedup.prefix_part(words, at, frequent, 13, 20))
    assert parts.sum() == 200 * 68 and parts.max() < 1.5 * 800


def test_toxic_words_and_their_disguises(spark):
    # "grobnik" is a made-up insult.
    rows = [(i, " ".join(_prose(i, 30) + (["grobnik"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(200)]
    asked = [(1000, "you grobnik you"), (1001, "you gr0bn1k you"), (1002, "you g r o b n i k you"), (1003, "a kind word"), (1004, None)]
    known = spark.createDataFrame([r[:2] for r in rows] + asked, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(known, labels).collect()}
    assert [found[i] for i, _ in asked] == [1, 1, 1, 0, 0]
    assert toxicity.score_toxicity(known.limit(0), labels.limit(0)).count() == 0


@pytest.fixture(scope="module")
def toxic_words(spark):
    """Scores texts after learning made-up insults, each in a quarter of the toxic texts, beside plain words with articles."""
    insults = ["oridiot", "foolan", "ass", "stupor"]
    rows = [(i, "you are a " + " a ".join(_prose(i, 30)) + (f" {insults[i // 3 % 4]}" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), labels)
    return lambda texts: (model.score(texts, {}) >= 0.3).tolist()


def test_signs_side_by_side_and_at_the_end_are_read(toxic_words):
    # Made-up disguises of the made-up insults.
    disguised = ["orid10t", "f00lan", "a$$", "a$$!", "(a55)", "st" + "u" * 90 + "por", "you f00lan's", "\"5tup0r!!\""]
    assert toxic_words(disguised) == [True] * len(disguised)
    assert not any(toxic_words(["a$", "f00", "1055", "st" + "u" * 90, "$$$"]))


def test_spaced_words_are_told_apart(toxic_words):
    # Made-up disguises of the made-up insults.
    disguised = ["you are a f o o l a n", "s t u p o r f o o l a n", "you a r e a s t u p o r", "a f 0 0 l a n"]
    assert toxic_words(disguised) == [True] * len(disguised)
    assert not any(toxic_words(["you a r e a", "a b c d e", "1 2 3 a"]))


def test_operators_keep_other_columns(spark, docs):
    named = docs.withColumns({c: F.lit("own") for c in ("doc", "found", "at", "windows", "bucket")})
    assert substring_dedup.cut_repeated_passages(named).where("windows = 'own' and doc = 'own'").count() == docs.count()
    assert mixing.mix_sources(named, {"language": F.col("lang")}, {}).where("bucket = 'own'").count() > 0


def test_encoder_gives_the_tokenizers_ids_for_odd_texts():
    from tokenizers import Tokenizer

    from spendcast.llm.packing import default_tokenizer
    from spendcast.llm.tokens import Encoder

    with open(default_tokenizer(), encoding="utf-8") as file:
        model = file.read()
    plain = Tokenizer.from_str(model)
    texts = ["", " ", "\n", "a", "  b  ", "x\n\n y\t", "é  ü <|endoftext|> 漢字 z", "hello <|endoftext|> world", "<|endoftext|>", "a b c", None, "it's  1234 \r\n\r\n end ", " ".join(_prose(5, 3000))]
    encoder = Encoder(model)
    for _ in range(2):  # the second time all parts are known
        for text, ids in zip(texts, encoder.encode(texts)):
            assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids
