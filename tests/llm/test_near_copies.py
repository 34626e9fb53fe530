"""Many near copies of one text: right groups, and few pairs to compare."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spendcast.llm import jaccard_join, vector_dedup


def _copies(number: int, most_edits: int) -> list[tuple[int, str]]:
    """Copies of a made-up text, each with words of its own in up to so many places; some drop words too."""
    rng = random.Random(number)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(number):
        words = list(base)
        for k in range(rng.randint(0, most_edits)):
            words[rng.randrange(len(words))] = f"own{i}-{k}" if k % 3 else f"seen{rng.randrange(20)}"
        del words[: rng.choice((0, 0, 0, 3))]
        rows.append((i, " ".join(words)))
    return rows + [(number + i, " ".join(f"x{i}-{k}" for k in range(100)) + " " + " ".join(base[40:80])) for i in range(30)]


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_of_many_near_copies(spark, monkeypatch, n, percent):
    rows = _copies(500, 9)
    sizes: list[int] = []
    store = jaccard_join.materialize

    def counted(frame, job):
        stored = store(frame, job)
        if stored.columns == ["a", "b"]:
            sizes.append(stored.count())
        return stored

    monkeypatch.setattr(jaccard_join, "materialize", counted)
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()}

    sets = jaccard_join.shingle_sets([t for _, t in rows], n)
    tokens = np.unique(np.concatenate(sets))
    held = np.zeros((len(sets), len(tokens)), dtype=np.float32)
    for i, s in enumerate(sets):
        held[i, np.searchsorted(tokens, s)] = 1
    both = held @ held.T
    size = held.sum(axis=1)
    links = 100 * both >= percent * (size[:, None] + size - both)
    group = np.arange(len(sets))
    while True:
        least = np.where(links, group, len(group)).min(axis=1)
        if (least == group).all():
            break
        group = least
    assert found == dict(enumerate(group.tolist()))
    assert 100 < len(set(found.values())) < 530 and links.sum() > 10_000
    assert max(sizes) < 10_000  # not all pairs of copies, of which there are 125,000


def test_vector_links_send_no_table_to_the_driver(spark):
    rows = [(i, [1.0, i % 5 / 10, i % 7 / 10]) for i in range(60)]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
