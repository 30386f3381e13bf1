"""Tests for data mixing: budgets against hand-computed values, and sampling against a full sort of each leaf."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import explode, lit, regexp_count

from shelfsift.llm.mixing import LEAF_COLUMNS, MixtureConfig, mix
from shelfsift.llm.queries import mixture_draws
from tests.llm import brute_force

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def words():
    return regexp_count("text", lit(r"\S+"))


def test_unfilled_budget_is_reallocated_to_siblings_first(table):
    leaves = [
        ("en", "small", 10),
        ("en", "large", 900),
        ("de", "large", 40),
        ("en", "books", 900),
        ("en", "spam", 900),
    ]
    docs = table(
        DOCUMENTS_SCHEMA,
        [
            (n, "w " * size, lang, source)
            for n, (lang, source, size) in enumerate(leaves)
        ],
    )
    domains = {"small": "web", "large": "web", "spam": "web", "books": "print"}
    config = MixtureConfig(
        domains, {"web": 3, "print": 1}, source_weights={"spam": 0}, total_tokens=400
    )
    budgets = {
        (row.lang, row.source): row.budget
        for row in mix(docs, config, words()).budgets.collect()
    }
    assert [budgets[leaf[:2]] for leaf in leaves] == [10, 250, 40, 100, 0]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_each_leaf_samples_shortest_shuffled_prefix_that_meets_budget(
    request, table, odd_texts, session
):
    rng = random.Random(3)
    texts = (
        {doc_id: "w " * rng.choice([0, 5, 5, 40]) for doc_id in range(10, 600)}
        | odd_texts
        | {3: "w " * 900}
    )
    rows = [
        (doc_id, text, rng.choice(["en", "de", None]), rng.choice([*"aaaabc", None]))
        for doc_id, text in texts.items()
    ]
    docs = table(
        DOCUMENTS_SCHEMA,
        [*rows, rows[0], (None, "w", "en", "a")],
        request.getfixturevalue(session),
    )
    config = MixtureConfig(
        {"a": "web", "b": "web"},
        {"web": 1, "other": 2},
        {"en": 3},
        max_epochs=3,
        seed=7,
    )
    mixture = mix(docs, config, words())

    token_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text in texts.items()
    }
    epochs_df = table("doc_id long", [(doc_id,) for doc_id in texts]).withColumn(
        "epoch", explode(lit([0, 1, 2]))
    )
    sampling_order = sorted(
        epochs_df.select("epoch", config.shuffle_key("epoch"), "doc_id").collect()
    )
    leaf_by_id = {
        doc_id: (lang or "", source or "") for doc_id, _, lang, source in rows
    }
    budgets = mixture.budgets.collect()
    expected = set()
    for leaf in budgets:
        sampled_tokens = 0
        for epoch, _, doc_id in (
            entry
            for entry in sampling_order
            if leaf_by_id[entry[2]] == (leaf.lang, leaf.source)
        ):
            if sampled_tokens < leaf.budget or epoch < leaf.budget // leaf.tokens:
                expected.add((doc_id, epoch))
                sampled_tokens += token_counts[doc_id]
    assert sum(leaf.budget for leaf in budgets) == sum(token_counts.values())
    assert sorted(mixture.draws.select("doc_id", "epoch").collect()) == sorted(expected)
    assert mixture.documents.columns == docs.columns
    assert Counter(row.doc_id for row in mixture.documents.collect()) == Counter(
        doc_id for doc_id, _ in expected
    )


def test_documents_are_sampled_at_most_max_epochs_times(table):
    docs = table(
        DOCUMENTS_SCHEMA, [(1, "w " * 200_000, "en", "a"), (2, None, "en", "empty")]
    )
    draws = mix(docs, MixtureConfig(total_tokens=10**12, max_epochs=2), words()).draws
    assert sorted(draws.select("doc_id", "epoch", "n_tokens").collect()) == [
        (1, 0, 200_000),
        (1, 1, 200_000),
    ]


def compute_expected_budgets(budget, capacities, weights, path=()):
    """Return each leaf's exact budget, capping children that cannot fill their share and reallocating the remainder."""
    if len(path) == len(LEAF_COLUMNS):
        return {path: budget}
    child_capacities, allocations = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[len(path)]] += capacity
    while child_capacities:
        shares = {
            child: Fraction(budget)
            * weights[child]
            / sum(map(weights.get, child_capacities))
            for child in child_capacities
        }
        for child in [
            child
            for child in child_capacities
            if child_capacities[child] <= shares[child]
        ] or list(child_capacities):
            allocations[child] = min(child_capacities.pop(child), shares[child])
            budget -= allocations[child]
    subtrees = (
        compute_expected_budgets(child_budget, capacities, weights, (*path, child))
        for child, child_budget in allocations.items()
    )
    return {
        leaf: leaf_budget
        for subtree in subtrees
        for leaf, leaf_budget in subtree.items()
    }


def test_budgets_match_reference_on_random_tree(table):
    rng = random.Random(8)
    domains = {f"s{n}": f"d{rng.randrange(4)}" for n in range(12)}
    sizes = {
        (domains[source], f"l{rng.randrange(5)}", source): 4 ** rng.randrange(7)
        for source in list(domains) * 4
    }
    weights = {name: rng.randrange(1, 9) for leaf in sizes for name in leaf}
    docs = table(
        DOCUMENTS_SCHEMA,
        [(n, "w " * size, *leaf[1:]) for n, (leaf, size) in enumerate(sizes.items())],
    )
    actual = mix(
        docs, MixtureConfig(domains, weights, weights, weights, max_epochs=2), words()
    ).budgets.collect()
    expected = compute_expected_budgets(
        sum(sizes.values()), {leaf: 2 * size for leaf, size in sizes.items()}, weights
    )
    assert len(actual) == len(expected)
    assert all(
        abs(row.budget - expected[row.domain, row.lang, row.source])
        <= len(LEAF_COLUMNS)
        for row in actual
    )


def test_mixture_proportions_use_token_store_counts(spark, sample_dir, sample_rows):
    index = brute_force.build_token_index(
        (row["doc_id"], row["text"]) for row in sample_rows("documents")
    )
    token_counts = {doc_id: size for doc_id, _, size, _ in index}
    draws = mixture_draws(spark, sample_dir).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in draws)
    english_share = sum(row.n_tokens for row in draws if row.lang == "en") / sum(
        row.n_tokens for row in draws
    )
    assert english_share == pytest.approx(0.5, abs=0.025)


def test_handles_empty_table(table):
    assert mix(table(DOCUMENTS_SCHEMA, []), MixtureConfig()).documents.isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(language_weights={"en": -1})
