"""Sample a training mixture with target token proportions per domain, language and source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfsift.llm.corpus import map_texts, deduplicate_by_id
from shelfsift.llm.tokenizing import encoder_for, broadcast_vocabulary
from shelfsift.operators.skew import lookup_join
from shelfsift.workspace import materialize, stage

LEAF_COLUMNS = ["domain", "lang", "source"]
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and limits for a training mixture.

    Weights are relative to a node's siblings, and unlisted names default to ``other_weight``. ``domains`` maps
    sources to their domains. ``total_tokens`` defaults to the corpus size, and no document is sampled more than
    ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            self.other_weight,
            *(weight for level in self._weights.values() for weight in level.values()),
        ]
        if min(weights) < 0 or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "weights and total_tokens must not be negative, and max_epochs must be at least 1"
            )

    @property
    def _weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(
                LEAF_COLUMNS,
                (self.domain_weights, self.language_weights, self.source_weights),
                strict=True,
            )
        )

    def weight(self, level: str) -> Column:
        """Return a row's weight at the given level of the domain-language-source hierarchy."""
        return _lookup_or_default(
            self._weights[level], col(level), self.other_weight
        ).cast("double")

    def leaf(self) -> list[Column]:
        """Return the domain, language and source columns. A null language or source becomes an empty string."""
        lang, source = (
            coalesce(col(name).cast("string"), lit("")) for name in ("lang", "source")
        )
        domain = _lookup_or_default(self.domains, source, OTHER_DOMAIN)
        return [domain.alias("domain"), lang.alias("lang"), source.alias("source")]

    def shuffle_key(self, epoch: str) -> Column:
        """Return the seeded hash that orders documents within an epoch."""
        return xxhash64(
            lit(self.seed), col(epoch).cast("long"), col("doc_id").cast("long")
        )


def _lookup_or_default(mapping: Mapping, key: Column, default: object) -> Column:
    if not mapping:
        return lit(default)
    return coalesce(
        create_map(*(lit(part) for entry in mapping.items() for part in entry))[key],
        lit(default),
    )


@dataclass(frozen=True)
class Mixture:
    """A sampled training mixture.

    ``budgets`` holds each leaf's ``documents``, ``tokens`` and ``budget``. ``draws`` has one row per sampled document
    and ``epoch``, with its leaf, ``n_tokens`` and ``shuffle_key``. ``documents`` holds the input row for each draw.
    """

    budgets: DataFrame
    draws: DataFrame
    documents: DataFrame


def mix(
    docs: DataFrame,
    recipe: MixtureConfig,
    tokens: Column | None = None,
    tokenizer_path: str | None = None,
) -> Mixture:
    """Allocate a token budget to each domain-language-source leaf and sample documents until it is met.

    Each node splits its budget among its children by weight. Budget that a child cannot fill is redistributed to its
    siblings first, and only then to the parent's siblings. A leaf samples full epochs, followed by the shortest
    prefix of the next epoch's seeded order that meets its budget. Ties are broken by ``doc_id``.

    Token counts match a token store built with the same tokenizer: the untruncated text plus the end token. Null text
    is treated as empty. Pass ``tokens`` to use precomputed counts instead; null or negative counts are treated as 0.
    Leaves with no tokens or zero weight are not sampled. Rows with a null ``doc_id`` are dropped, and the rest are
    deduplicated by ``doc_id``, keeping the text that sorts last. Other columns pass through to ``documents``
    regardless of their names. Empty input produces an empty mixture.
    """
    docs = deduplicate_by_id(docs)
    token_counts = stage(_compute_token_counts(docs, recipe, tokens, tokenizer_path))
    leaves = materialize(
        token_counts.groupBy(LEAF_COLUMNS).agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    budgets = materialize(
        leaves.join(_compute_leaf_budgets(leaves, recipe), LEAF_COLUMNS, "left").fillna(
            0, "budget"
        )
    )
    epochs = budgets.filter(col("budget") > 0).withColumns(
        {
            "whole_epochs": expr("budget div tokens"),
            "remainder": col("budget") % col("tokens"),
        }
    )
    plan = materialize(
        epochs.join(
            _find_partial_epoch_cutoffs(token_counts, epochs, recipe),
            LEAF_COLUMNS,
            "left",
        )
    )
    draws = _repeat_by_epoch(token_counts, plan, recipe).withColumn(
        "shuffle_key", recipe.shuffle_key("epoch")
    )
    sampled_docs = _repeat_by_epoch(
        docs.select("doc_id", *recipe.leaf(), struct("*").alias("row")), plan, recipe
    )
    return Mixture(budgets, draws, sampled_docs.select("row.*"))


def _compute_token_counts(
    docs: DataFrame,
    recipe: MixtureConfig,
    tokens: Column | None,
    tokenizer_path: str | None,
) -> DataFrame:
    """Return each document's leaf columns and ``n_tokens``."""
    key_columns = [col("doc_id").cast("long"), *recipe.leaf()]
    if tokens is not None:
        return docs.select(
            *key_columns, greatest(tokens.cast("long"), lit(0)).alias("n_tokens")
        )
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def count_tokens(batch: pa.RecordBatch) -> dict:
        _, offsets = encoder_for(vocabulary.value).encode(batch["text"])
        return {
            **{name: batch[name] for name in ("doc_id", *LEAF_COLUMNS)},
            "n_tokens": np.diff(offsets) + 1,
        }

    schema = "doc_id long, domain string, lang string, source string, n_tokens long"
    return map_texts(
        docs.select(*key_columns, col("text").cast("string")), count_tokens, schema
    )


def _compute_leaf_budgets(leaves: DataFrame, recipe: MixtureConfig) -> DataFrame:
    """Allocate the total token budget top-down, capping each node at the combined capacity of its leaves."""
    has_positive_weight = least(*map(recipe.weight, LEAF_COLUMNS)) > 0
    total = (
        recipe.total_tokens
        if recipe.total_tokens is not None
        else leaves.agg(F.sum("tokens")).first()[0] or 0
    )
    budgets = None
    for depth, level in enumerate(LEAF_COLUMNS):
        parent_keys = LEAF_COLUMNS[:depth]
        capacities = (
            leaves.filter(has_positive_weight)
            .groupBy(*parent_keys, level)
            .agg((F.sum("tokens") * recipe.max_epochs).alias("capacity"))
        )
        children = (
            capacities.join(budgets, parent_keys)
            if parent_keys
            else capacities.withColumn("budget", lit(total))
        )
        budgets = _allocate_budget(
            children.withColumn("weight", recipe.weight(level)), parent_keys, level
        )
    return budgets


def _allocate_budget(
    children: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Split each parent's budget in proportion to its children's weights, capped at their capacities (water-filling).

    Rounding cumulative sums instead of individual shares ensures that the integer budgets add up to the parent's.
    """
    sibling_window = Window.partitionBy(*parent_keys).orderBy(
        col("capacity") / col("weight"), level
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(running_window) + col("capacity")
    )
    remaining_weight = greatest(
        F.sum("weight").over(full_window) - F.sum("weight").over(running_window), lit(0)
    ) + col("weight")
    allocations = (
        children.withColumn("rate", remaining_budget / remaining_weight)
        .withColumn(
            "share", least("capacity", F.max("rate").over(full_window) * col("weight"))
        )
        .withColumn("given", F.round(F.sum("share").over(running_window)).cast("long"))
    )
    budget = least(
        "capacity", col("given") - lag("given", default=0).over(sibling_window)
    )
    return allocations.select(*parent_keys, level, budget.alias("budget"))


def _draw_sort_key(recipe: MixtureConfig) -> Column:
    return struct(recipe.shuffle_key("whole_epochs").alias("key"), "doc_id")


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, epochs: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """Return the sort key of the last document sampled in each leaf's partial epoch.

    To avoid sorting a whole leaf, its key range is split into about sqrt(n) bins, and only the bin that exhausts the
    budget is sorted.
    """
    binned_docs = (
        lookup_join(token_counts, epochs.filter(col("remainder") > 0), LEAF_COLUMNS)
        .withColumn("place", _draw_sort_key(recipe))
        .withColumn("bin", floor(col("place.key") / 2.0**64 * ceil(sqrt("documents"))))
    )
    bin_totals = binned_docs.groupBy(*LEAF_COLUMNS, "remainder", "bin").agg(
        F.sum("n_tokens").alias("n_tokens")
    )

    def sum_preceding_tokens(order_by: str) -> Column:
        return F.sum("n_tokens").over(
            Window.partitionBy(LEAF_COLUMNS).orderBy(order_by)
        ) - col("n_tokens")

    cutoff_bins = bin_totals.withColumn(
        "missing", col("remainder") - sum_preceding_tokens("bin")
    ).filter(col("missing").between(1, col("n_tokens")))
    candidates = lookup_join(
        binned_docs,
        cutoff_bins.select(*LEAF_COLUMNS, "bin", "missing"),
        [*LEAF_COLUMNS, "bin"],
    )
    sampled = candidates.withColumn("earlier", sum_preceding_tokens("place")).filter(
        col("earlier") < col("missing")
    )
    return sampled.groupBy(LEAF_COLUMNS).agg(F.max("place").alias("last_draw"))


def _repeat_by_epoch(
    df: DataFrame, plan: DataFrame, recipe: MixtureConfig
) -> DataFrame:
    """Emit each row once per epoch in which it is sampled."""
    joined = lookup_join(
        df,
        plan.select(*LEAF_COLUMNS, "budget", "whole_epochs", "last_draw"),
        LEAF_COLUMNS,
    )
    n_draws = col("whole_epochs") + when(
        _draw_sort_key(recipe) <= col("last_draw"), 1
    ).otherwise(0)
    return joined.filter(n_draws > 0).select(
        *df.columns,
        explode(sequence(lit(0), n_draws - 1)).alias("epoch"),
        col("budget").alias("leaf_budget")
    )
