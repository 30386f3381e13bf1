"""Tests for the queries against their SQL equivalents, where available, and for each pipeline stage."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from shelfsift.llm import queries
from shelfsift.llm.corpus import MAX_BROADCAST_IDS_KEY, deduplicate_by_id
from shelfsift.settings import MAX_GROUP_ROWS
from shelfsift.workspace import stage
from tests.llm import brute_force

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup_report, queries.KEPT_LINES_SQL),
        (queries.contamination_report, queries.BENCHMARK_HITS_SQL),
        (queries.source_divergence_report, queries.SOURCE_DIVERGENCES_SQL),
        (queries.substring_dedup_report, queries.KEPT_WORDS_SQL),
    ],
    ids=["kept lines", "benchmark hits", "source divergences", "kept words"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    actual = query(spark, sample_dir)
    assert actual.columns == expected.columns
    assert sorted(actual.collect()) == sorted(expected.fetchall())


def test_sample_components_and_quality_metrics_match_brute_force(
    spark, sample_dir, sample_rows
):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    components = queries.near_duplicate_components(spark, sample_dir).collect()
    assert sorted(components) == sorted(
        (doc_id, *component[:2])
        for doc_id, component in brute_force.find_connected_components(
            texts, 4, 0.85
        ).items()
    )
    quality_rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row[0]: row[1:6] for row in quality_rows} == {
        doc_id: brute_force.compute_base_metrics(text) for doc_id, text in texts.items()
    }


def test_deduplicates_by_id_above_broadcast_limit(spark, corpus):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_IDS_KEY, "0")
    session.conf.set(MAX_GROUP_ROWS, "2")
    docs = corpus([(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")], session)
    deduped_df = deduplicate_by_id(docs.selectExpr("*", "map(1, text) AS notes"))
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, table, sample_dir, sample_rows
):
    edge_case_rows = [
        (-1, None, "en", "src0", 0),
        (-2, "1 2 3", None, None, None),
        (None, "the", "en", "src0", 3),
    ]
    rows = [tuple(row.values()) for row in sample_rows("documents")]
    rows.append(
        (
            10**6,
            " ".join(reversed(" ".join(row[1] for row in rows[:200]).split())),
            "en",
            "src0",
            None,
        )
    )
    docs = table(DOCUMENTS_SCHEMA, [*rows, rows[0], *edge_case_rows]).selectExpr(
        "*", "map(1, doc_id) AS notes"
    )
    stage_outputs = []
    columns = docs.columns
    for _, apply in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply(spark, docs, sample_dir))
        assert docs.columns == columns
        stage_outputs.append(sorted(docs.select("doc_id", "text").collect()))
    filtered, deduped, decontaminated = map(dict, stage_outputs[:3])

    assert min(filtered) >= 0
    assert len(stage_outputs[0]) == len(filtered) >= 0.995 * len(rows)
    assert deduped.keys() == {
        component[1]
        for component in brute_force.find_connected_components(
            filtered, 5, 0.8
        ).values()
    }
    hits = brute_force.contamination(
        deduped, [tuple(item.values()) for item in sample_rows("benchmark")]
    )
    assert (
        decontaminated.keys()
        == {doc_id for doc_id in deduped if not hits[doc_id][1]}
        < deduped.keys()
    )
    draw_counts = Counter(row.doc_id for row in stage_outputs[3])
    assert draw_counts.keys() < decontaminated.keys()
    assert set(draw_counts.values()) == {1, 2}
    assert sorted(
        corpus_pipeline.store_tokens(spark, docs, sample_dir).collect()
    ) == brute_force.build_token_index(stage_outputs[3])


def test_pipeline_handles_empty_tables(spark, table, tmp_path):
    table(DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table("item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
