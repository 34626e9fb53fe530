"""Mixes sources to target weights, within a token budget.

Documents form a tree, for example domain, language, source. The budget flows
down it by the weights of the children. A child that has too few tokens, all
allowed repetitions included, passes what it lacks to its siblings; only what
all of them together cannot take goes to their parent's siblings. Each leaf then
takes whole epochs of its documents and a prefix of one more, in an order drawn
from the seed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcast.session import materialize

#: Documents of a leaf that one task puts in order.
ORDERED_TOGETHER = 20_000


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text by its size: one for every four bytes, and one that ends it."""
    return (F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4) + 1).cast("long")


def _share_out(nodes: DataFrame, parents: list[str], level: str, weights: dict[str, float]) -> DataFrame:
    """Splits each parent's ``budget`` among its children: by weight, but no more than a child can take.

    The full children are those with the least capacity for their weight, so
    with children in that order the common rate is the largest of the rates
    that follow if only those before a child are full.
    """
    weight = reduce(lambda other, w: F.when(F.col(level) == w[0], F.lit(float(w[1]))).otherwise(other), weights.items(), F.lit(1.0))
    nodes = nodes.withColumn("weight", weight)
    family = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    ordered = family.orderBy(F.col("capacity") / F.col("weight"), F.col(level))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    later = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    nodes = nodes.withColumn("rate", rate).withColumn("rate", F.max("rate").over(family))
    return nodes.withColumn("budget", F.least(F.col("capacity").cast("double"), F.col("rate") * F.col("weight")))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """Adds ``budget`` to a table with one row per leaf and its ``capacity`` in tokens.

    Missing weights count as 1; a weight must be above 0.
    """
    if any(w <= 0 for by_name in weights.values() for w in by_name.values()):
        raise ValueError("weights must be above 0")
    above = None
    for k, level in enumerate(levels):
        nodes = leaves.groupBy(*levels[: k + 1]).agg(F.sum("capacity").alias("capacity"))
        if above is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(above, levels[:k])
        above = _share_out(nodes, levels[:k], level, weights.get(level, {})).select(*levels[: k + 1], "budget")
    return leaves.join(above, levels)


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    share: float = 0.5,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Documents drawn so that their tokens follow the weights of the tree ``levels``.

    ``levels`` names the tree's levels from the top and gives each one's value
    for a document; a null value counts as the text "unknown". The budget is
    ``share`` of all tokens. A document is returned once for every epoch that
    takes it (``epoch``, from 0), with its ``tokens``; other columns stay. A leaf
    never exceeds its budget, and stays below it by less than one document. A
    null text has one token, the end mark. An empty table gives an empty one.
    """
    named = {name: F.coalesce(value.cast("string"), F.lit("unknown")) for name, value in levels.items()}
    keys = [f"_{name}" for name in levels]
    work = {f"_{name}": value for name, value in named.items()} | {
        "_tokens": estimated_tokens(F.col("text")), "_draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }
    rows = docs.select(F.struct("*").alias("doc"), *[value.alias(name) for name, value in work.items()])

    light = rows.select(*keys, "_tokens", "_draw")
    total = light.agg(F.count("*").alias("n"), F.sum("_tokens").alias("tokens")).first()
    buckets = 1 + total.n // ORDERED_TOGETHER
    bucket = F.pmod(F.col("_draw"), F.lit(buckets))
    held = light.groupBy(*keys, bucket.alias("_bucket")).agg(F.sum("_tokens").alias("held"))
    held = materialize(held, "mixing")

    leaves = held.groupBy(*keys).agg(F.sum("held").alias("leaf_tokens"))
    leaves = leaves.withColumn("capacity", F.col("leaf_tokens") * max_epochs)
    budgets = leaf_budgets(leaves, keys, {f"_{k}": v for k, v in weights.items()}, share * (total.tokens or 0))
    epochs = F.floor(F.col("budget") / F.col("leaf_tokens") + 1e-9)
    budgets = budgets.withColumn("_epochs", epochs).withColumn("_rest", F.col("budget") - epochs * F.col("leaf_tokens"))
    before = F.sum("held").over(Window.partitionBy(*keys).orderBy("_bucket")) - F.col("held")
    plan = held.withColumn("_before", before).join(budgets.select(*keys, "_epochs", "_rest"), keys)
    plan = materialize(plan, "mixing")

    # Whole buckets are in or out; only the one where the budget ends is put in order.
    rows = rows.withColumn("_bucket", bucket).join(plan, [*keys, "_bucket"])
    edge = (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("held") > F.col("_rest"))
    order = Window.partitionBy(*keys, "_bucket").orderBy("_draw")
    inside = rows.where(edge).withColumn("_upto", F.col("_before") + F.sum("_tokens").over(order))
    inside = inside.withColumn("_more", (F.col("_upto") <= F.col("_rest")).cast("int"))
    outside = rows.where(~edge).withColumn("_more", (F.col("_before") + F.col("held") <= F.col("_rest")).cast("int"))
    taken = inside.drop("_upto").unionByName(outside)
    taken = taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_epochs").cast("int") + F.col("_more"))))
    taken = taken.where(F.col("epoch") < F.col("_epochs") + F.col("_more"))
    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("tokens", "epoch")]
    return taken.select(*own, F.col("_tokens").alias("tokens"), F.col("epoch").cast("int").alias("epoch"))
