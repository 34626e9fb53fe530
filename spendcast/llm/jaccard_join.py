"""Groups of documents whose word shingles overlap, found by prefix filters under several token orders.

If two sets have Jaccard similarity ``t`` or more, then under any common order
of the tokens their first ``size - ceil(t * size) + 1`` tokens share one. The
join takes candidates from such prefixes under one order, keeps those whose
prefixes under both orders share a token and leave enough room for the others,
and counts the overlap of the rest exactly. All orders put shingles that many documents hold last, which keeps
the lists of documents per token short.

Copies of one text that were each edited a little would still meet in every
list. So documents with equal sets count as one, and those that share most of
their minimum hashes form a cluster. Within it a document is its difference from
the cluster's centre, the shingles that most members hold. Two sets differ by
exactly as much as their differences do, and these are small and mostly unique,
so the prefixes of the differences rarely meet. The ordinary prefixes are only
compared between clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.bitmaps import listed
from spendcast.llm.columns import packed
from spendcast.llm.components import connected_components
from spendcast.llm.texthash import mix, pieces, text_words, windows
from spendcast.session import materialize

#: At most so many common shingles are ordered by their counts; the rest count as rare, which changes no result.
COMMON_SHINGLES = 200_000
#: Minimum hashes of each document. Two of them make a key; documents that share one and SHARED_HASHES are clustered.
HASHES = 16
SHARED_HASHES = 9
#: Members that settle a cluster's centre, about. Any centre gives the same groups; a typical one gives them sooner.
CENTRE_MEMBERS = 9

#: Two orders of the tokens for the prefixes, and factors that give the others for the minimum hashes.
_SEEDS = mix(np.arange(1, 3, dtype=np.uint64))
_FACTORS = mix(np.arange(3, HASHES + 3, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``n`` words, A-Z lower-cased.

    A shorter text has one shingle, all its words; one without words has none.
    """
    words, bounds = text_words(texts, lower=True)
    runs, owner, _ = windows(words, bounds, n)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for i in range(len(texts)):
        if cuts[i] < cuts[i + 1]:
            found = np.sort(runs[cuts[i] : cuts[i + 1]])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif bounds[i] < bounds[i + 1]:
            few = words[bounds[i] : bounds[i + 1]]
            found = windows(few, np.array([0, len(few)]), len(few))[0] + np.uint64(len(few))
        else:
            found = words[:0]
        out.append(found)
    return out


def _common_shingles(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, sorted, with the logarithm of their counts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            tokens = np.sort(np.concatenate(shingle_sets(frame["text"].tolist(), n)))
            at = np.flatnonzero(np.concatenate(([len(tokens) > 0], tokens[1:] != tokens[:-1])))
            times = np.diff(np.append(at, len(tokens)))
            yield pd.DataFrame({"token": tokens[at][times > 1].view(np.int64), "times": times[times > 1]})

    counts = docs.select("text").where("text is not null").mapInPandas(count, "token long, times long")
    sums = counts.groupBy("token").agg(F.sum("times").alias("times")).where("times > 10")
    top = sums.orderBy(F.desc("times"), "token").limit(COMMON_SHINGLES).toPandas().sort_values("token")
    tokens = top["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.log2(top["times"].to_numpy(dtype=float) + 1).astype(np.uint64)[order]


Common = tuple[np.ndarray, np.ndarray]


def _places(tokens: np.ndarray, hashed: np.ndarray, common: Common) -> np.ndarray:
    """Each token's place in the order that ``hashed`` gives: rare ones first. Places stand for the tokens."""
    shingles, heat = common
    level = np.zeros(len(tokens), dtype=np.uint64)
    if len(shingles) and len(tokens):
        near = np.minimum(np.searchsorted(shingles, tokens), len(shingles) - 1)
        level = np.where(shingles[near] == tokens, np.minimum(heat[near], np.uint64(31)), np.uint64(0))
    return (hashed >> np.uint64(6)) | (level << np.uint64(58))  # below 2**63, so signed numbers keep the order


def _signatures(docs: DataFrame, n: int, percent: int, common: Common) -> DataFrame:
    """Per document: set size, a fingerprint of the set, minimum hashes, and its prefixes under two orders."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            out = []
            for doc, tokens in zip(frame["doc_id"], shingle_sets(frame["text"].tolist(), n)):
                size = len(tokens)
                if not size:
                    out.append((doc, 0, None, [], [], []))
                    continue
                same = np.array([tokens.sum(dtype=np.uint64), mix(tokens).sum(dtype=np.uint64)]).tobytes()
                least = (tokens * _FACTORS[:, None]).min(axis=1).astype(np.uint32).view(np.int32)
                length = size - -(-percent * size // 100) + 1
                first, second = (
                    np.sort(np.partition(_places(tokens, mix(tokens ^ seed), common), length - 1)[:length]).view(np.int64)
                    for seed in _SEEDS
                )
                out.append((doc, size, same, least, first, second))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "same", "hashes", "first", "second"])

    schema = "doc_id long, n_shingles long, same binary, hashes array<int>, first array<long>, second array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInPandas(sign, schema)


def may_overlap(x_size: int, y_size: int, x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether sets of these sizes can be similar enough, given their sorted prefixes under one order.

    Up to the place where the shorter prefix ends both sets are known, and so is
    which tokens there one set has and the other lacks.
    """
    end = min(x[-1], y[-1])
    x, y = x[: np.searchsorted(x, end, "right")], y[: np.searchsorted(y, end, "right")]
    both = np.sort(np.concatenate((x, y)))
    shared = int((both[1:] == both[:-1]).sum())
    most = shared + min(x_size - len(x), y_size - len(y))
    return shared > 0 and 100 * most >= percent * (x_size + y_size - most)


def _sizes_allow(x: Column, y: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(x, y) * 100 >= F.greatest(x, y) * percent


def _linked(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: prefixes under both orders first, then the exact overlap."""
    pairs = materialize(pairs, "jaccard_join")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    side = listed(signatures.select("doc_id", "n_shingles", "first", "second"), "doc_id", ids).dropDuplicates(["doc_id"])
    left = side.select(F.col("doc_id").alias("a"), *[F.col(c).alias(f"a_{c}") for c in side.columns[1:]])
    right = side.select(F.col("doc_id").alias("b"), *[F.col(c).alias(f"b_{c}") for c in side.columns[1:]])

    def overlap_possible(x_sizes: pd.Series, y_sizes: pd.Series, x_prefixes: pd.Series, y_prefixes: pd.Series) -> pd.Series:
        return pd.Series([may_overlap(*pair, percent) for pair in zip(x_sizes, y_sizes, x_prefixes, y_prefixes)], dtype=bool)

    possible = F.pandas_udf(overlap_possible, "boolean")
    likely = materialize(
        pairs.join(left, "a")
        .join(right, "b")
        .where(possible("a_n_shingles", "b_n_shingles", "a_first", "b_first"))
        .where(possible("a_n_shingles", "b_n_shingles", "a_second", "b_second"))
        .select("a", "b")
        .distinct(),
        "jaccard_join",
    )

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            found = [s.tobytes() for s in shingle_sets(frame["text"].tolist(), n)]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "shingles": found})

    ids = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = listed(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", ids)
    held = materialize(texts.mapInPandas(sets, "doc_id long, shingles binary"), "jaccard_join")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            both = np.sort(np.concatenate((np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64))))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    return (
        likely.join(held.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(held.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(similar("x", "y"))
        .select("a", "b")
    )


def _clusters(signed: DataFrame) -> DataFrame:
    """(doc_id, cluster) for documents that share most minimum hashes with the smallest doc_id of one of their keys."""
    pairs = [F.xxhash64(F.col("hashes")[i], F.col("hashes")[i + 1]) for i in range(0, HASHES, 2)]
    keys = signed.select("doc_id", "hashes", F.posexplode(F.array(*pairs)).alias("k", "key"))
    leaders = keys.groupBy("k", "key").agg(F.min(F.struct("doc_id", "hashes")).alias("lead"), F.count("*").alias("held"))
    met = keys.join(leaders.where("held > 1"), ["k", "key"]).where("doc_id <> lead.doc_id")
    shared = sum((F.col("hashes")[i] == F.col("lead.hashes")[i]).cast("int") for i in range(HASHES))
    links = met.where(shared >= SHARED_HASHES).groupBy("doc_id").agg(F.min("lead.doc_id").alias("lead"))
    return connected_components(links.select(F.col("lead").alias("a"), F.col("doc_id").alias("b"))).select(
        F.col("id").alias("doc_id"), F.col("component").alias("cluster")
    )


def _differences(docs: DataFrame, clusters: DataFrame, n: int, common: Common) -> DataFrame:
    """(cluster, doc_id, size, apart): each member's set as its difference from the cluster's centre.

    ``apart`` starts with what the member has and the centre lacks, since few others have that too.
    """

    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in pieces(frames):
            found = shingle_sets(frame["text"].tolist(), n)
            places = [np.sort(_places(s, mix(s ^ _SEEDS[0]), common)).view(np.int64) for s in found]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "tokens": places})

    texts = listed(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", clusters.select("doc_id"))
    held = texts.mapInPandas(sets, "doc_id long, tokens array<long>").join(clusters, "doc_id").dropDuplicates(["doc_id"])
    held = materialize(held, "jaccard_join")
    sizes = held.groupBy("cluster").agg(F.count("*").alias("members"))
    chosen = F.when(F.col("members") < 5, F.col("doc_id") == F.col("cluster")).otherwise(
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / CENTRE_MEMBERS)) == 0
    )
    some = materialize(held.join(sizes, "cluster").where(chosen).select("cluster", "tokens"), "jaccard_join")
    asked = some.groupBy("cluster").agg(F.count("*").alias("asked"))
    votes = some.select("cluster", F.explode("tokens").alias("token")).groupBy("cluster", "token").agg(F.count("*").alias("votes"))
    centres = votes.join(asked, "cluster").where("2 * votes > asked").groupBy("cluster").agg(F.array_sort(F.collect_list("token")).alias("centre"))
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    apart = F.concat(F.array_except("tokens", centre), F.array_except(centre, "tokens"))
    met = held.join(materialize(centres, "jaccard_join"), "cluster", "left")
    return met.select("cluster", "doc_id", F.size("tokens").cast("long").alias("size"), apart.alias("apart"))


def _similar_by_difference(x: str, y: str, percent: int) -> Column:
    """Whether the sets behind two differences from one centre are similar enough (columns size and apart of x and y)."""
    sizes = F.col(f"{x}.size") + F.col(f"{y}.size")
    both = F.size(F.array_intersect(f"{x}.apart", f"{y}.apart"))
    unlike = F.size(f"{x}.apart") + F.size(f"{y}.apart") - 2 * both
    return (100 - percent) * sizes >= (100 + percent) * unlike


def _within_clusters(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all members of a cluster which are similar, directly or through others.

    Let the best member be the one closest to the centre for its size. Two members so
    close to it that their differences need not overlap are both similar to the best
    one. All other similar pairs share a token of their differences' prefixes.
    """
    members = materialize(members, "jaccard_join")
    rank = (100 + percent) * F.size("apart") - (100 - percent) * F.col("size")
    best = members.groupBy("cluster").agg(F.min(F.struct(rank.alias("rank"), "doc_id", "size", "apart")).alias("best"))
    marked = members.select("cluster", F.struct("doc_id", "size", "apart").alias("own")).join(materialize(best, "jaccard_join"), "cluster")
    marked = marked.select("cluster", "own", F.col("best.doc_id").alias("best"), _similar_by_difference("own", "best", percent).alias("near"))
    marked = materialize(marked, "jaccard_join")
    stars = marked.where("near and own.doc_id <> best").select(F.col("best").alias("a"), F.col("own.doc_id").alias("b"))

    # Among the near ones all is settled, so one of each pair is not near, and its difference has ``least`` tokens or more.
    rest = marked.where("not near").groupBy("cluster").agg(F.min(F.size("own.apart")).alias("least"))
    rows = marked.join(materialize(rest, "jaccard_join"), "cluster").select("cluster", "near", "least", "own.*", F.size("own.apart").alias("n"))
    # Similar sets differ by ``most`` tokens at most, whatever the other one's size.
    rows = rows.withColumn("most", F.floor(F.col("size") * (100 - percent) / percent))
    other = {"small": F.greatest("n", F.when(F.col("near"), F.col("least")).otherwise(F.col("n"))), "large": F.col("n") - F.col("most")}
    sides = []
    for side, partner in other.items():  # the partner's difference is no smaller, or no larger, than the document's
        shared = F.greatest(F.lit(1), F.ceil((F.col("n") + partner - F.col("most")) / 2))
        prefix = F.slice("apart", 1, F.greatest(F.lit(0), F.col("n") - shared + 1).cast("int"))
        part = rows.select("cluster", F.struct("doc_id", "size", "n", "near").alias(side), F.posexplode(prefix).alias(f"{side}_at", "token"))
        sides.append(part)
    small, large = F.col("small"), F.col("large")
    room = F.least(small["n"] - F.col("small_at"), large["n"] - F.col("large_at"))
    needed = (100 + percent) * (small["n"] + large["n"]) - (100 - percent) * (small["size"] + large["size"])
    pairs = sides[0].join(sides[1], ["cluster", "token"]).where(
        (F.struct(small["n"], small["doc_id"]) < F.struct(large["n"], large["doc_id"]))
        & ~(small["near"] & large["near"])
        & (2 * (100 + percent) * room >= needed)
    )
    pairs = materialize(pairs.select(F.col("small.doc_id").alias("a"), F.col("large.doc_id").alias("b")).distinct(), "jaccard_join")
    sets = members.select("doc_id", F.struct("size", "apart").alias("set"))
    met = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("x")), "a")
    met = met.join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("y")), "b")
    return stars.union(met.where(_similar_by_difference("x", "y", percent)).select("a", "b"))


def _between_groups(signatures: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that share a prefix token under the first order.

    In each token's list the members of one group, the largest there, are not
    compared with each other, so a token that a large group of near copies
    shares costs its other documents times the list.
    """
    rows = signatures.select("doc_id", "n_shingles", "first").dropDuplicates(["doc_id"]).join(groups, "doc_id")
    rows = materialize(rows, "jaccard_join").select("doc_id", "n_shingles", "group", F.explode("first").alias("token"))
    several = rows.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    several = materialize(several.select("token"), "jaccard_join")
    rows = materialize(listed(rows, "token", several).join(several, "token"), "jaccard_join")
    sizes = rows.groupBy("token", "group").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("token").agg(F.max_by("group", F.struct("members", "group")).alias("largest"))
    minor = rows.join(largest, "token").where("group <> largest")
    minor = minor.select("token", "largest", *[F.col(c).alias(f"m_{c}") for c in ("doc_id", "n_shingles", "group")])
    pairs = (
        minor.join(rows, "token")
        .where("m_group <> group and (group = largest or m_doc_id < doc_id)")
        .where(_sizes_allow(F.col("m_n_shingles"), F.col("n_shingles"), percent))
        .groupBy(F.least("m_doc_id", "doc_id").alias("a"), F.greatest("m_doc_id", "doc_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.sum(F.col("n_shingles") + F.col("m_n_shingles")).alias("sizes"), F.max(F.greatest("m_n_shingles", "n_shingles")).alias("larger"))
    )
    # One of the two prefixes is known whole, so besides the tokens shared there the sets can share
    # only what follows it: for the larger set, ceil(percent / 100 * size) - 1 tokens.
    most = F.col("shared") + F.floor((F.col("larger") * percent + 99) / 100) - 1
    both = F.col("sizes") / F.col("shared")
    return pairs.where(100 * most >= percent * (both - most)).select("a", "b")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text).

    Two documents link when ``100 * intersection >= percent * union`` of their
    sets of ``n``-word shingles; component_id is the smallest doc_id reachable
    by links, itself included. A null or blank text has no shingles and links
    with nothing; a text under ``n`` words is one shingle. Rows without a
    doc_id are left out; repeated rows are all returned, in the same group. An
    empty table gives an empty one.
    """
    common = _common_shingles(docs, n)
    signatures = materialize(_signatures(docs, n, percent, common), "jaccard_join")
    classes = materialize(
        signatures.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id")), "jaccard_join"
    )
    firsts = classes.select(F.col("same").alias("_same"), "first_id")
    signed = signatures.select("doc_id", "same", "hashes").join(
        firsts, (F.col("doc_id") == F.col("first_id")) & (F.col("same") == F.col("_same")), "left_semi"
    )
    signed = materialize(signed.drop("same").dropDuplicates(["doc_id"]), "jaccard_join")

    clusters = materialize(_clusters(signed), "jaccard_join")
    near = materialize(_within_clusters(_differences(docs, clusters, n, common), percent), "jaccard_join")
    groups = signed.select("doc_id").join(clusters, "doc_id", "left")
    groups = materialize(groups.select("doc_id", F.coalesce("cluster", "doc_id").alias("group")), "jaccard_join")
    apart = _between_groups(signatures, groups, percent)
    links = near.union(_linked(apart, signatures, docs, n, percent))

    final = connected_components(links).select(F.col("id").alias("first_id"), "component")
    return (
        signatures.join(classes, "same", "left")
        .join(final, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller doc_id, directly or through others.

    Of rows with the same doc_id and text one stays. Rows without a doc_id all stay.
    """
    groups = similar_groups(docs.select("doc_id", "text"), n, percent)
    gone = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    own_id = F.col("doc.doc_id")
    left = packed(docs).join(gone, own_id == F.col("_gone"), "left_anti")
    ids = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = materialize(ids.select(F.col("doc_id").alias("_repeated")), "jaccard_join")
    same = own_id == F.col("_repeated")
    once = left.join(repeated, same, "left_semi").select("doc", own_id.alias("id"), "doc.text").dropDuplicates(["id", "text"])
    return left.join(repeated, same, "left_anti").union(once.select("doc")).select("doc.*")
