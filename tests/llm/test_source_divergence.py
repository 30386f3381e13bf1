"""Tests for the source divergence audit against a brute-force reference."""

import random

import pyarrow as pa
import pytest

from shelfsift.llm import source_divergence
from shelfsift.llm.corpus import ddl_to_arrow_schema
from shelfsift.llm.source_divergence import source_divergences, build_term_stripes
from tests.llm import brute_force

LABELLED_TEXT_SCHEMA = "lang string, source string, text string"


def collect_results(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rows(odd_texts):
    rng = random.Random(11)
    terms = ["The", "the", "É", "é", "z", "￿", "📚", "a1b", "x_y", "no break"]
    terms += ["".join(rng.choices("abc", k=4)) for _ in range(60)]

    def generate_row():
        source = rng.choices(["big", "b", "c", "Ü", "", None], [6, 2, 2, 1, 1, 1])[0]
        boosted_terms = random.Random(source).sample(terms, 25)
        return (
            rng.choice(["en", "en", "de", "", None]),
            source,
            " ".join(rng.choices(boosted_terms + terms, k=30)),
        )

    rows = [generate_row() for _ in range(300)]
    edge_case_rows = [("en", "odd", text) for text in odd_texts.values()]
    return [
        *rows,
        *rows[:20],
        *edge_case_rows,
        ("en", "mute", "1 2 3"),
        ("xx", "a", "rare"),
        ("xx", "b", None),
        ("yy", "a", "a"),
    ]


def test_matches_brute_force_on_random_and_edge_case_rows(table, rows):
    assert collect_results(
        source_divergences(table(LABELLED_TEXT_SCHEMA, rows), 8, 5, 12)
    ) == brute_force.compute_divergences(rows, 8, 5, 12)


def test_matches_brute_force_with_spills_small_blocks_and_shuffled_totals(
    splitting_spark, table, rows, monkeypatch
):
    session = splitting_spark.newSession()
    session.conf.set("spark.shelfsift.maxGroupRows", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(source_divergence, "_BLOCK_CELLS", 40)
    result_df = source_divergences(
        table(LABELLED_TEXT_SCHEMA, rows, session),
        min_docs=3,
        smoothing=0,
        top_terms=5,
        capacity=300,
    )
    assert collect_results(result_df) == brute_force.compute_divergences(rows, 3, 0, 5)


@pytest.mark.parametrize("smoothing", [0, 5])
def test_handles_many_sources_with_sparse_term_counts(table, smoothing):
    rng = random.Random(smoothing)
    terms = ["".join(rng.choices("abcdefgh", k=3)) for _ in range(400)]
    lengths = [rng.choice([0, 1, 5, 40, 900]) for _ in range(120)]
    rows = [
        ("en", f"host{host_id}", " ".join(rng.choices(terms, k=size)))
        for host_id, size in enumerate(lengths)
    ]
    result_df = source_divergences(table(LABELLED_TEXT_SCHEMA, rows), 2, smoothing, 3)
    assert collect_results(result_df) == brute_force.compute_divergences(
        rows, 2, smoothing, 3
    )


def test_counts_document_frequency_and_breaks_ties_by_byte_order(table):
    rows = [
        ("en", "a", "é z often often often"),
        ("en", "a", "É é Z"),
        ("en", "b", "q q"),
        ("en", "c", "q q"),
    ]
    docs = table(LABELLED_TEXT_SCHEMA, rows)
    assert {
        row.term: row.documents
        for row in build_term_stripes(docs, min_docs=2).collect()
    } == {"é": 2, "z": 2, "q": 2}
    ranked = (
        source_divergences(docs, min_docs=2)
        .filter("source = 'a'")
        .orderBy("part", "rank")
        .collect()
    )
    assert [row.item for row in ranked] == ["b", "c", "z", "é"]
    assert ranked[0].value == ranked[1].value and ranked[2].value == ranked[3].value


def test_trillion_scale_counts_do_not_lose_precision(spark):
    def make_counts(*counts):
        return [
            {"source": source, "count": count}
            for source, count in zip("ab", counts, strict=True)
        ]

    large_count = 7 * 10**12 + 1
    block = [
        {
            "lang": "en",
            "term": "x",
            "counts": make_counts(large_count, 1),
            "terms": None,
        },
        {
            "lang": "en",
            "term": "y",
            "counts": make_counts(2 * large_count, 2),
            "terms": None,
        },
        {
            "lang": "en",
            "term": None,
            "counts": make_counts(3 * large_count, 3),
            "terms": 2,
        },
    ]
    schema = ddl_to_arrow_schema(source_divergence._DIVERGENCES_SCHEMA)
    first_batch = next(
        source_divergence._compare_block(
            iter([pa.RecordBatch.from_pylist(block)]), 5, 50, schema
        )
    )
    differences = (
        10**9 * (n * large_count + 5) // (3 * large_count + 10) - 10**9 * (n + 5) // 13
        for n in (1, 2)
    )
    assert first_batch["value"][0].as_py() == sum(map(abs, differences))


def test_term_stripes_require_one_shuffle(table, capsys):
    build_term_stripes(table(LABELLED_TEXT_SCHEMA, [("en", "a", "b")])).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_handles_empty_table_and_documents_without_terms(table):
    rows = [(None, "a", None), ("", "b", "1")]
    assert collect_results(
        source_divergences(table(LABELLED_TEXT_SCHEMA, rows))
    ) == brute_force.compute_divergences(rows)
    assert source_divergences(table(LABELLED_TEXT_SCHEMA, [])).isEmpty()
