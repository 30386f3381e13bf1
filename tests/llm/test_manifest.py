"""Tests for the Merkle manifest: agreement with a brute-force reference, and change detection."""

import random
import re
from collections import Counter

import pytest

from shelfsift.llm.manifest import (
    MerkleLayout,
    find_changed_documents,
    find_missing_documents,
    read_manifest,
    verify_documents,
    write_manifest,
)
from shelfsift.llm.queries import verification_report
from tests.llm import brute_force

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def to_multiset(rows):
    return Counter((*row[:4], tuple(map(tuple, row[4]))) for row in rows)


@pytest.fixture(scope="module")
def rows(odd_texts):
    """Return rows for single-leaf trees and trees near the block size, with null, duplicate and non-contiguous IDs."""
    lang_counts = {
        None: 1,
        "": 2,
        "de": 3,
        "en": 65,
        "fr": 16,
        "Z": 17,
        "é": 9,
        "￿": 4,
        "📚": 5,
    }
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = random.Random(12).sample(range(-50, 10**12), len(langs))
    rows = [
        (n, f"src{n % 3}" if n % 4 else None, lang, n % 5 or None, f"text {n}")
        for n, lang in zip(ids, langs)
    ]
    edge_case_rows = [(n, "", "odd", 0, text) for n, text in odd_texts.items()]
    return [
        *rows,
        *edge_case_rows,
        edge_case_rows[0],
        (-4, "-", "odd", 0, "1:a"),
        (None, None, "odd", None, None),
    ]


@pytest.mark.parametrize(
    ("arity", "block_levels", "session"), [(2, 6, ""), (2, 2, "splitting_"), (3, 1, "")]
)
def test_proofs_are_independent_of_block_size_and_partitioning(
    request, table, rows, arity, block_levels, session
):
    docs = table(DOCUMENTS_SCHEMA, rows, request.getfixturevalue(f"{session}spark"))
    manifest = write_manifest(
        docs, layout=MerkleLayout(arity=arity, block_levels=block_levels)
    )
    expected = brute_force.build_merkle_proofs(rows, arity)
    assert manifest.root == expected[0][3]
    assert to_multiset(manifest.proofs().collect()) == to_multiset(expected)
    assert [row.verified for row in verify_documents(docs, manifest).collect()] == [
        True
    ] * len(rows)


def test_saved_manifest_detects_altered_added_and_missing_documents(
    spark, table, tmp_path, capsys
):
    rows = [(n, "a", "en", 1, "x") for n in range(7)]
    write_manifest(table(DOCUMENTS_SCHEMA, rows), f"{tmp_path}/manifest")
    manifest = read_manifest(spark, f"{tmp_path}/manifest")
    altered_rows = [
        (1, "a", "en", 2, "x"),
        (2, "a", "de", 1, "x"),
        (3, "a", "en", 1, None),
        (4, "", "aen", 1, "x"),
    ]
    altered_df = table(
        DOCUMENTS_SCHEMA, [rows[0], *altered_rows, (9, "a", "en", 1, "x")]
    )
    verification_df = verify_documents(altered_df, manifest)
    results_by_id = {row.doc_id: row for row in verification_df.collect()}
    assert [doc_id for doc_id, row in results_by_id.items() if row.verified] == [0]
    assert results_by_id[1].leaf == brute_force.leaf(rows[1])
    assert (
        results_by_id[1].folded_root
        == brute_force.build_merkle_proofs([rows[0], altered_rows[0], *rows[2:]])[0][3]
    )
    assert results_by_id[9].leaf is results_by_id[9].folded_root is None
    assert sorted(
        row.doc_id for row in find_missing_documents(altered_df, manifest).collect()
    ) == [5, 6]
    verification_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", capsys.readouterr().out
    )


def test_manifest_diff_reports_changes_between_releases(table):
    rows = [(n, "a", "de" if n % 3 else None, 1, "x") for n in range(60)] + [
        (None, None, None, None, None)
    ] * 2
    edits = [
        (4, "a", "de", 1, ""),
        (50, "a", "fr", 1, "x"),
        (70, "a", "de", 1, None),
        rows[9],
    ]
    edited_rows = [row for row in rows[:-1] if row[0] not in (4, 41, 50)] + edits
    before, after = (
        write_manifest(
            table(DOCUMENTS_SCHEMA, release_rows), layout=MerkleLayout(block_levels=3)
        )
        for release_rows in (rows, edited_rows)
    )
    assert {
        row[0]: row[1:] for row in find_changed_documents(before, after).collect()
    } == {
        **dict.fromkeys([4, 50], ("altered", 1, 1)),
        **dict.fromkeys([9, 70], ("added", 0, 1)),
        **dict.fromkeys([41, None], ("removed", 1, 0)),
    }
    assert find_changed_documents(after, after).isEmpty()
    assert (
        find_changed_documents(
            write_manifest(table(DOCUMENTS_SCHEMA, [])), before
        ).count()
        == 61
    )


def test_report_includes_digest_of_each_proof(table, sample_rows):
    rows = [
        tuple(row[name] for name in MerkleLayout.fields)
        for row in sample_rows("documents")
    ]
    docs = table(DOCUMENTS_SCHEMA, rows)
    expected = [
        (*row[:4], brute_force.sha256("".join(map("".join, row[4]))), row[3], True)
        for row in brute_force.build_merkle_proofs(rows)
    ]
    assert sorted(verification_report(docs, docs).collect()) == sorted(expected)


def test_single_leaf_is_root_and_empty_table_has_no_root(table):
    row = (1, "a", "en", 1, "x")
    single_row_df = table(DOCUMENTS_SCHEMA, [row])
    empty_df = table(DOCUMENTS_SCHEMA, [])
    assert write_manifest(single_row_df).proofs().collect() == [
        (1, *[brute_force.leaf(row)] * 3, [])
    ]
    manifest = write_manifest(empty_df)
    assert manifest.root is None
    assert verify_documents(empty_df, manifest).isEmpty()
    assert verify_documents(single_row_df, manifest).first().verified is False
