"""Finds licence notices and licence texts through an index of their rarest words.

Each notice has a key phrase that must stand in the text word for word. The
index holds, for every key phrase, its two words with the highest inverse
document frequency and their places in it. A text is looked up by these words
only; where both stand at the same distance as in the phrase, the whole phrase is
compared. Every place of a phrase is found, since it holds both words.

Licences are often copied without their name. Their texts are indexed by several
rare words each, any two of which, at the right distance, lead to the text's place.
It counts if its key phrase is there and most of its other words stand around it,
so that a few changed or added words do no harm. All of it is one expression per
text, so texts are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words once A-Z are lower-cased. (Java matches a negated class several times slower.)
WORD = "[0-9a-z\\x80-\\x{10FFFF}]+"


#: Rare words by which a licence text is looked up, and the share of its distinct words that must be there.
TEXT_ANCHORS = 6
TEXT_SHARE = 0.75


@dataclass(frozen=True)
class Notice:
    """A licence label, the phrase that must be there, and the usual sentence around it.

    With ``is_text``, the sentence is a passage of the licence itself: it is
    looked up by its own rare words, and most of it must be there.
    """

    label: str
    phrase: str
    sentence: str = ""
    base: bool = False
    is_text: bool = False


NOTICES = [
    Notice("cc-by", "cc by", base=True),
    Notice("gpl", "general public license", "licensed under the gnu general public license", base=True),
    Notice("reserved", "all rights reserved", base=True),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Notice("lgpl", "lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "affero general public license", "gnu affero general public license"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    Notice("creative-commons", "creative commons", "licensed under a creative commons"),
    Notice("public-domain", "public domain", "released into the public domain"),
]

#: Passages that only the named licence has, in its own words, without punctuation.
LICENCE_TEXTS = [
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
        is_text=True,
    ),
    Notice(
        "boost",
        "obtaining a copy of the software and accompanying documentation covered by this license",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
        "transmit the software and to prepare derivative works of the software",
        is_text=True,
    ),
    Notice(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        is_text=True,
    ),
    Notice(
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution",
        is_text=True,
    ),
    Notice(
        "apache",
        "unless required by applicable law or agreed to in writing",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on "
        "an as is basis without warranties or conditions of any kind either express or implied",
        is_text=True,
    ),
    Notice(
        "zlib",
        "in no event will the authors be held liable for any damages",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable "
        "for any damages arising from the use of this software",
        is_text=True,
    ),
    Notice(
        "unlicense",
        "free and unencumbered software",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
        "compile sell or distribute this software",
        is_text=True,
    ),
]


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased: runs of ASCII letters and digits and of other characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def word_rarity(docs: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency, over all texts, of each of ``words``."""
    held = F.array_intersect(words_of(F.col("text")), F.array(*[F.lit(w) for w in words]))
    counts = docs.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}  # a row per given word, and one for all texts
    return {w: math.log((1 + found.get("", 0)) / (1 + found.get(w, 0))) for w in words}


def _indexed_words(notice: Notice) -> list[str]:
    """The words by which a notice can be looked up: those of its key phrase, or of the whole licence text."""
    return (notice.sentence if notice.is_text else notice.phrase).split()


def _anchors(notice: Notice, rarity: dict[str, float]) -> list[tuple[int, str]]:
    """The rarest of the indexed words, rarest first, each with its place relative to the key phrase."""
    words = _indexed_words(notice)
    rarest = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))
    if not notice.is_text:
        return [(i, words[i]) for i in rarest[:2]]
    return [(i - _lead(notice), words[i]) for i in rarest if words.count(words[i]) == 1][:TEXT_ANCHORS]


def _index(notices: list[Notice], rarity: dict[str, float]) -> dict[str, list[tuple[int, int, str, int]]]:
    """Rare word: (notice, its place from the key phrase's start, another rare word, distance from the first to it)."""
    index: dict[str, list[tuple[int, int, str, int]]] = {}
    for k, notice in enumerate(notices):
        anchors = _anchors(notice, rarity)
        following = anchors[1:] + anchors[:1] if notice.is_text else anchors[1:]
        for (at, word), (other_at, other) in zip(anchors, following):
            index.setdefault(word, []).append((k, at, other, other_at - at))
    return index


def _text_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _places(words: Column, notices: list[Notice], index: dict[str, list[tuple[int, int, str, int]]]) -> Column:
    """All places of the notices in ``words``: array of (notice, start of the key phrase, score).

    A licence text can be listed once for each pair of rare words that leads to it.
    """
    anchors = [F.lit(w) for w in index]
    postings = F.create_map(*[
        x
        for word, entries in index.items()
        for x in (
            F.lit(word),
            F.array(*[
                F.struct(F.lit(k).alias("notice"), F.lit(at).alias("at"), F.lit(w).alias("word"), F.lit(d).alias("distance"))
                for k, at, w, d in entries
            ]),
        )
    ])
    phrases = F.array(*[_text_array(n.phrase.split()) for n in notices])
    sentences = F.array(*[_text_array((n.sentence or n.phrase).split()) for n in notices])
    leads = F.array(*[F.lit(_lead(n)) for n in notices])
    is_text = F.array(*[F.lit(n.is_text) for n in notices])

    def candidates(at: Column) -> Column:
        near = F.filter(postings[words[at]], lambda e: F.get(words, at + e["distance"]) == e["word"])
        return F.transform(near, lambda e: F.struct(e["notice"].alias("notice"), (at - e["at"]).alias("start")))

    def holds_phrase(place: Column) -> Column:
        phrase = phrases[place["notice"]]
        return (place["start"] >= 0) & (F.slice(words, F.greatest(place["start"], F.lit(0)) + 1, F.size(phrase)) == phrase)

    def scored(place: Column) -> Column:
        sentence, begin = sentences[place["notice"]], place["start"] - leads[place["notice"]]
        there = F.transform(sentence, lambda w, i: (F.get(words, begin + i) == w) & (begin + i >= 0))
        in_place = F.size(F.filter(there, lambda x: x)) / F.size(sentence)
        around = F.slice(words, F.greatest(begin, F.lit(0)) + 1, F.size(sentence) + F.floor(F.size(sentence) / 4).cast("int"))
        known = F.size(F.array_intersect(sentence, around)) / F.size(F.array_distinct(sentence))
        score = F.when(is_text[place["notice"]], known).otherwise(in_place)
        return F.struct(place["notice"].alias("notice"), place["start"].alias("start"), score.alias("score"))

    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*anchors), i)), lambda i: i.isNotNull())
    found = F.transform(F.filter(F.flatten(F.transform(hits, candidates)), holds_phrase), scored)
    return F.filter(found, lambda place: ~is_text[place["notice"]] | (place["score"] >= TEXT_SHARE))


def _lead(notice: Notice) -> int:
    """Words of the sentence before the key phrase."""
    words, phrase = (notice.sentence or notice.phrase).split(), notice.phrase.split()
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def scan_licences(docs: DataFrame, notices: list[Notice] = NOTICES + LICENCE_TEXTS) -> DataFrame:
    """Licence notices and licence texts per row of ``docs`` (doc_id, text).

    Returns doc_id, n_words; n_base, first_word and last_word (number of places
    of the base phrases, their smallest and largest start, words counted from 0;
    null without any); base_labels and labels (distinct, sorted, joined by
    commas); score, the largest share of a notice's usual sentence or text that
    stands around its phrase, 0 without a notice. A null text is empty. Repeated rows
    are scanned each; an empty table gives an empty one.
    """
    rarity = word_rarity(docs, sorted({w for n in notices for w in _indexed_words(n)}))
    index = _index(notices, rarity)
    # The words are bound to a lambda's variable, so that they are taken from the text once.
    found = F.transform(
        F.array(words_of(F.col("text"))),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), _places(words, notices, index).alias("places")),
    )
    rows = docs.select("doc_id", F.explode(found).alias("found"))
    names = _text_array([n.label for n in notices])
    is_base = F.array(*[F.lit(n.base) for n in notices])
    places = F.col("found.places")
    base = F.filter(places, lambda p: is_base[p["notice"]])

    def joined(some: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda p: names[p["notice"]]))), ",")

    return rows.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
