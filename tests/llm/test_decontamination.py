"""Tests for decontamination against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import udf, xxhash64

from shelfsift.llm.decontamination import drop_contaminated, find_contamination
from shelfsift.llm.hash_filter import HashFilter
from tests.llm import brute_force

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "one two three four five six seven eight nine ten"

BROADCAST = {}
JOINED = {"broadcast_bytes": 0}
UNFILTERED = {"broadcast_bytes": 0, "filter_bytes": 8}


def collect_results(df):
    def expand_bounds(bounds):
        return [
            pos
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
            for pos in range(start, stop)
        ]

    rows = df.collect()
    assert all(
        row.n_hit == len(expand_bounds(row.hit_bounds))
        and row.contaminated == bool(row.n_hit)
        for row in rows
    )
    return {
        row.doc_id: (row.n_words, expand_bounds(row.hit_bounds), row.item_ids)
        for row in rows
    }


@pytest.mark.parametrize(
    ("width", "sizes"), [(10, UNFILTERED), (10, BROADCAST), (2, BROADCAST), (2, JOINED)]
)
def test_matches_brute_force_with_broadcast_or_joined_benchmark(
    spark, splitting_spark, corpus, table, odd_texts, width, sizes
):
    rng = random.Random(2)
    session = splitting_spark if sizes is UNFILTERED else spark

    def generate_text(length):
        words = rng.choices(["a", "B", "c7", "é", "É"], k=length)
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [(n, generate_text(rng.choice([2, 4, 9, 10, 11, 25]))) for n in range(30)]
    items += [
        (100, items[3][1]),
        (5, generate_text(12)),
        items[6],
        (None, "w77"),
        (31, None),
        (32, "?!"),
        (33, "a " * 30),
    ]
    texts = {
        n: generate_text(n % 7)
        + rng.choice(items[:30])[1][n % 11 :]
        + generate_text(n % 5)
        for n in range(10, 150)
    }
    texts |= odd_texts | {5: "a " * 2000}
    result_df = find_contamination(
        corpus(texts.items(), session),
        table(ITEMS_SCHEMA, items, session),
        width,
        **sizes,
    )
    assert collect_results(result_df) == brute_force.contamination(texts, items, width)


def test_windows_do_not_cross_document_boundaries(corpus, table):
    docs = corpus(
        [
            (1, QUESTION[:23]),
            (2, QUESTION[23:]),
            (3, QUESTION),
            (3, QUESTION),
            (None, "own"),
        ]
    ).coalesce(1)
    clean_df = drop_contaminated(docs, table(ITEMS_SCHEMA, [(1, QUESTION)]))
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2]


@pytest.mark.parametrize("sizes", [BROADCAST, JOINED])
def test_lower_containment_threshold_matches_any_single_word_substitution(
    corpus, table, sizes
):
    edited_texts = [QUESTION.replace(word, "x") for word in QUESTION.split()]
    docs = corpus(
        enumerate([QUESTION.replace("three", "x").replace("eight", "x"), *edited_texts])
    )
    result_df = find_contamination(
        docs, table(ITEMS_SCHEMA, [(1, QUESTION)]), containment=0.6, **sizes
    )
    assert [row.doc_id for row in result_df.collect() if not row.contaminated] == [0]


def test_benchmark_join_reads_each_document_twice(spark, sample_dir, sample_rows):
    read_count = spark.sparkContext.accumulator(0)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    instrumented_df = docs.withColumn(
        "text", udf(lambda text: read_count.add(1) or text)("text")
    )
    benchmark = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    assert collect_results(
        find_contamination(instrumented_df, benchmark, **JOINED)
    ) == collect_results(find_contamination(docs, benchmark))
    assert read_count.value == 2 * len(sample_rows("documents"))


def test_hash_filter_has_no_false_negatives_at_any_size_and_few_false_positives_when_large(
    spark,
):
    hashes = spark.range(40_000).select("id", xxhash64("id").alias("hash"))
    members, non_members = np.split(
        hashes.toArrow()["hash"].to_numpy().view(np.uint64), 2
    )
    large_filter, small_filter = (
        HashFilter.of(hashes.filter("id < 20000").select("hash"), size)
        for size in (1 << 20, 800)
    )
    assert large_filter.admits(members).all() and small_filter.admits(members).all()
    assert (
        large_filter.admits(non_members).mean() < 0.003
        and small_filter.slots.nbytes == 800
    )


def test_handles_empty_tables(corpus, table):
    assert collect_results(
        find_contamination(
            corpus([(1, QUESTION)]), table(ITEMS_SCHEMA, [(1, "?")]), **JOINED
        )
    ) == {1: (10, [], [])}
    assert find_contamination(
        corpus([]), table(ITEMS_SCHEMA, [(1, QUESTION)]), **JOINED
    ).isEmpty()
    assert collect_results(
        find_contamination(corpus([(1, QUESTION)]), table(ITEMS_SCHEMA, []))
    ) == {1: (10, [], [])}
    assert find_contamination(
        corpus([]), table(ITEMS_SCHEMA, [(1, QUESTION)])
    ).isEmpty()
