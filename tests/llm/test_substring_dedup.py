"""Tests for substring deduplication against a brute-force reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfsift.llm import substring_dedup
from shelfsift.llm.corpus import ddl_to_arrow_schema, read_corpus_table
from shelfsift.llm.substring_dedup import (
    dedup_substrings,
    remove_spans,
    find_repeated_spans,
)
from tests.llm import brute_force


def collect_results(df):
    results = {}
    for row in df.collect():
        removed = [position for span in row.spans for position in range(*span)]
        assert len(removed) == row.n_removed
        assert all(
            left.stop < right.start for left, right in zip(row.spans, row.spans[1:])
        )
        results[row.doc_id] = (row.n_words, removed, brute_force.words(row.text))
    return results


def generate_overlapping_texts(width, seed):
    """Generate texts that mix random words, shared fragments around the window width, and varied whitespace."""
    rng = random.Random(seed)
    passages = [[f"p{rng.randrange(40)}" for _ in range(4 * width)] for _ in range(4)]
    passages += [
        ["la"] * 4 * width,
        ["Tick", "tock"] * 2 * width,
        ["tick", "tock"] * 2 * width,
    ]

    def generate_fragment():
        start = rng.randrange(width)
        length = rng.choice([width - 1, width, width + 1, 3 * width])
        filler_words = [
            f"w{rng.randrange(10**6)}" for _ in range(rng.choice([0, 1, 5]))
        ]
        return rng.choice(passages)[start : start + length] + filler_words

    def generate_text():
        words = [word for _ in range(rng.randrange(4)) for word in generate_fragment()]
        return "".join(
            rng.choice([" ", " ", "\n", "\t ", "\v\f\r"]) + word for word in words
        )

    texts = {doc_id: generate_text() for doc_id in rng.sample(range(10, 10**10), 120)}
    return texts | {doc_id + 1: text for doc_id, text in list(texts.items())[:20]}


def test_matches_reference_on_random_and_edge_case_texts(corpus, odd_texts):
    texts = (
        generate_overlapping_texts(50, seed=13) | odd_texts | {9: odd_texts[3][1000:]}
    )
    assert collect_results(
        dedup_substrings(corpus(texts.items()))
    ) == brute_force.deduplicate_substrings(texts)


@pytest.mark.parametrize(
    ("width", "minimiser_width", "max_bucket_strings"),
    [(50, 10, 3), (6, 1, 10_000), (1, 4, 0)],
)
def test_skewed_minimisers_and_small_batches_match_reference(
    spark, corpus, width, minimiser_width, max_bucket_strings
):
    session = spark.newSession()
    session.conf.set("spark.shelfsift.maxGroupRows", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    texts = generate_overlapping_texts(width, seed=width)
    deduped_df = dedup_substrings(
        corpus(texts.items(), session), width, minimiser_width, max_bucket_strings
    )
    assert collect_results(deduped_df) == brute_force.deduplicate_substrings(
        texts, width
    )


def test_matches_windows_against_original_text_and_preserves_line_breaks(corpus):
    docs_df = corpus(
        [(1, "a b c a b c"), (2, " x\na b  c\nd e\n"), (3, "c d e\nA b c"), (4, "a b")]
    )
    spans_df = find_repeated_spans(docs_df, width=3)
    assert dict(spans_df.collect()) == {2: [(1, 4)], 3: [(0, 3)]}
    deduped_df = remove_spans(docs_df, spans_df).select("doc_id", "text")
    assert dict(deduped_df.collect()) == {
        1: "a b c a b c",
        2: " x\nd e\n",
        3: "A b c",
        4: "a b",
    }


def test_deduplicates_rows_by_doc_id_and_drops_null_ids(corpus):
    docs_df = corpus(
        [(1, "a b"), (1, "a b"), (2, "c d"), (2, None), (3, "c d"), (None, "c d")]
    )
    assert sorted(dedup_substrings(docs_df, 2).select("doc_id", "text").collect()) == [
        (1, "a b"),
        (2, "c d"),
        (3, ""),
    ]


def test_super_k_mers_group_many_windows_capped_at_window_width():
    texts = [" ".join(f"w{n}" for n in range(20_049)), "la " * 1049]
    runs = substring_dedup._find_minimiser_runs(
        pa.record_batch({"doc_id": [0, 1], "text": texts}), 50, 10
    )
    varied_counts, repeated_counts = (
        runs["windows"][runs["doc_id"].to_numpy() == doc_id] for doc_id in (0, 1)
    )
    assert varied_counts.sum() == 20_000 and varied_counts.mean() > 18
    assert np.array_equal(repeated_counts, [50] * 20)


def test_task_emits_hot_string_payload_only_once(spark):
    duplicates = ((7, doc_id, 0, 1, False, b"a b") for doc_id in range(100_000))
    emitted = pa.Table.from_batches(
        substring_dedup._batch_and_mark_repeats(
            duplicates, ddl_to_arrow_schema(substring_dedup._STRING_SCHEMA)
        )
    )
    assert (len(emitted), emitted["packed"].null_count) == (100_000, 99_999)
    assert len(emitted["bucket"].unique()) > 99_000


def test_text_column_is_shuffled_once(spark, sample_dir, capsys):
    deduped_df = dedup_substrings(read_corpus_table(spark, sample_dir, "documents"))
    deduped_df.collect()
    deduped_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert plan.count("text:string") == 1
    assert "ReusedExchange [doc_id" in plan


def test_handles_empty_table_and_texts_shorter_than_window(corpus):
    assert collect_results(dedup_substrings(corpus([(1, None), (2, "a b")]))) == {
        1: (0, [], []),
        2: (2, [], ["a", "b"]),
    }
    assert dedup_substrings(corpus([])).isEmpty()
