"""Sample a corpus to target mixture weights using only DataFrame operations.

Documents are grouped into the leaves of a hierarchy, such as domain, language and source. A token budget is allocated
top-down: each node splits it among its children by weight, and any excess over a child's capacity is redistributed to
its siblings. Budget moves to other branches only when all siblings are at capacity. Each leaf then fills its budget
from consecutive epochs, where each epoch is a separate seeded permutation of all the leaf's documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.frames import as_text, materialize, materialize_lookup


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a grouping ``key`` and the relative ``weights`` of its values.

    Each unlisted value, including null, forms its own branch with weight ``other``. A zero weight excludes a branch.
    """

    key: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.other)
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, name: Column) -> Column:
        weights = F.map_from_arrays(
            F.lit(list(self.weights)).cast("array<string>"),
            F.lit(list(self.weights.values())).cast("array<double>"),
        )
        return F.nvl(F.try_element_at(weights, name), F.lit(float(self.other)))


def mix(
    docs: DataFrame,
    levels: Sequence[Level],
    *,
    total_tokens: int | None = None,
    share_of_corpus: float = 1.0,
    max_epochs: float = 1.0,
    tokens: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with the document's ``n_tokens``.

    The budget is ``total_tokens`` if given, otherwise ``share_of_corpus`` of all tokens. Each leaf is capped at
    ``max_epochs`` times its own token count. ``tokens`` defaults to the whitespace-delimited word count. A document is
    included in full if it starts within its leaf's budget, so a leaf overshoots by less than one document. The sample
    is independent of partitioning.

    Documents with no tokens, such as null or empty ones, are never sampled. Rows with the same id and text all count
    toward the budget and are sampled together; a null id is treated like any other id. Empty input yields empty output.
    All columns are preserved, except that ``epoch`` and ``n_tokens`` are overwritten.
    """
    if not levels or max_epochs <= 0 or share_of_corpus < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mix needs at least one level, a positive number of epochs and a budget of 0 or more"
        )
    if tokens is None:
        tokens = F.regexp_count(as_text(text_column), F.lit(r"\S+"))
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.array(*(as_text(level.key) for level in levels)).alias("path"),
        F.xxhash64(id_column, text_column).alias("identity"),
        tokens.cast("long").alias("tokens"),
    ).withColumn("leaf", _leaf_id())

    doc_sizes = materialize(keyed_docs.drop("document")).where("tokens > 0")
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("n_docs")
        )
    )
    if total_tokens is None:
        total_tokens = int(
            share_of_corpus * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    leaf_plans = materialize_lookup(
        allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs)
        .withColumn("leaf", _leaf_id())
        .selectExpr(
            "leaf",
            "n_docs",
            "int(budget div supply) AS full_epochs",
            "budget % supply AS rest",
        )
    )

    sample_key = F.xxhash64(F.lit(seed), "full_epochs", "identity")
    cutoffs = _find_sampling_cutoffs(
        doc_sizes.join(leaf_plans.where("rest > 0"), "leaf").withColumn(
            "draw", sample_key
        )
    )
    sampling_rules = materialize_lookup(
        leaf_plans.select("leaf", "full_epochs").join(cutoffs, "leaf", "left")
    )
    n_epochs = F.col("full_epochs") + F.when(
        sample_key <= F.col("last_draw"), 1
    ).otherwise(0)
    epochs = F.when(
        (F.col("tokens") > 0) & (n_epochs > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    doc_columns = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "n_tokens")
    ]
    return keyed_docs.join(sampling_rules, "leaf").select(
        *doc_columns,
        F.explode(epochs).alias("epoch"),
        F.col("tokens").alias("n_tokens"),
    )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], total_tokens: int, max_epochs: float
) -> DataFrame:
    """Allocate a token ``budget`` to each leaf, given its ``path`` of keys and its token count (``supply``).

    Budgets are integers that sum to ``total_tokens``, or to the leaves' total capacity if that is smaller.
    """
    weights = [
        level.weight_of(F.col("path")[depth]) for depth, level in enumerate(levels)
    ]
    eligible_leaves = leaves.where(F.array_min(F.array(*weights)) > 0)
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum(F.floor(F.col("supply") * float(max_epochs))).alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                nodes.withColumn("available", F.lit(total_tokens).cast("long"))
            )
        else:
            budgets = _allocate_sibling_budgets(
                nodes.join(budgets.toDF("parent", "available"), "parent")
            )
    return leaves.join(budgets, "path", "left").fillna(0, ["budget"])


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: each node gets its weight times a common rate, capped at its capacity."""
    sibling_window = Window.partitionBy("parent")
    saturation_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    cumulative_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )

    # Each candidate rate assumes that only the preceding nodes are at capacity. The actual rate is their maximum.
    remaining_budget = (
        F.col("available")
        - F.sum("capacity").over(cumulative_window)
        + F.col("capacity")
    )
    with_rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(reverse_window)
    )
    with_shares = with_rates.withColumn(
        "share",
        F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window)),
    )
    # Round the running total rather than each share to preserve the sum.
    rounded = with_shares.withColumn(
        "reached", F.round(F.sum("share").over(cumulative_window)).cast("long")
    )
    return rounded.select(
        "path",
        (F.col("reached") - F.lag("reached", 1, 0).over(saturation_window)).alias(
            "budget"
        ),
    )


def _find_sampling_cutoffs(docs: DataFrame) -> DataFrame:
    """Find the sample key (``draw``) of the last document starting within the first ``rest`` tokens of each ``leaf``.

    To avoid sorting a whole leaf, its keys are range-partitioned into about ``sqrt(n_docs)`` buckets (``band``). The
    bucket totals identify which bucket contains the cutoff, and only that bucket's documents are sorted.
    """
    bucketed = docs.withColumn(
        "band", F.expr("shiftright(draw, 63 - int(log2(n_docs) / 2))")
    )
    cutoff_buckets = materialize_lookup(_find_prefix_cutoff(bucketed, "band"))
    cutoff_candidates = bucketed.drop("rest").join(cutoff_buckets, ["leaf", "band"])
    return _find_prefix_cutoff(cutoff_candidates, "draw").selectExpr(
        "leaf", "draw AS last_draw"
    )


def _find_prefix_cutoff(docs: DataFrame, order_column: str) -> DataFrame:
    """Find the ``order_column`` value where each leaf's cumulative token count reaches ``rest``.

    In the result, ``rest`` is the budget remaining at the start of that value.
    """
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - F.col("tokens")
    totals = docs.groupBy("leaf", "rest", order_column).agg(
        F.sum("tokens").alias("tokens")
    )
    return (
        totals.withColumn("rest", F.col("rest") - preceding_tokens)
        .where("rest BETWEEN 1 AND tokens")
        .drop("tokens")
    )


def _leaf_id() -> Column:
    return F.xxhash64(F.to_json("path"))
