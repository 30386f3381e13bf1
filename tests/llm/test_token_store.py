"""Exact round-trip tests for tokenisation, grammar compression and the token store."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfsift.llm.queries import stored_tokens
from shelfsift.llm.re_pair import Grammar
from shelfsift.llm.token_store import read_token_store, write_token_store
from shelfsift.llm.tokenizing import Encoder
from tests.llm import brute_force

PIECES = [
    *"  \n\n.,;!?'<\t\r\x1c\x85\xa0 　×é²Σ中📚7",
    "the",
    "'s",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(PIECES)).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encoders():
    return {
        name: Encoder(brute_force.tokenizer(name).to_str())
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    }


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_encoder_ids_match_reference_tokenizer(encoders, texts):
    for name, encoder in encoders.items():
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            brute_force.tokenizer(name).encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 50_256]), min_size=1),
    st.integers(1, 40),
    st.sampled_from([0, 70_000]),
)
def test_grammar_expands_ranges_to_original_ids(pattern, repeats, id_offset):
    ids = np.array(pattern * repeats, np.uint32) + id_offset
    grammar = Grammar.of(ids)
    for start, stop in (
        (0, len(ids)),
        (len(ids) // 3, len(ids) // 2 + 1),
        (len(ids) - 1, len(ids)),
    ):
        assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_repeats_are_compressed_by_nested_rules():
    grammar = Grammar.of(
        np.concatenate((np.tile(np.arange(300), 100), np.zeros(30_000, int)))
    )
    assert len(grammar.symbols) < 600
    assert grammar.rule_lengths.max() > 100


def test_edge_case_and_duplicate_rows_are_stored_in_order(corpus, odd_texts):
    rows = [
        (None, "first"),
        *odd_texts.items(),
        (8, "a"),
        (8, "b b"),
        (8, "b b"),
        (2**62, "last"),
    ]
    actual = stored_tokens(corpus(rows[::-1])).orderBy("start").collect()
    assert actual == brute_force.build_token_index(rows)


def test_skewed_doc_id_is_split_across_tasks_preserving_order(
    spark, splitting_spark, corpus, tmp_path
):
    rows = (
        [(7, "the same opening " * 5 + str(n % 90)) for n in range(180)]
        + [(7, "a copy")] * 400
        + [(9, "last")]
    )
    rows.sort(key=lambda row: (row[0], row[1][:64], sha256(row[1].encode()).digest()))
    index = brute_force.build_token_index(rows)
    for name, session in (("plain", spark), ("split", splitting_spark)):
        write_token_store(corpus(rows, session).repartition(16), f"{tmp_path}/{name}")
        actual_df = read_token_store(session, f"{tmp_path}/{name}").selectExpr(
            "doc_id", "start", "n_tokens", "crc32(ids)"
        )
        assert sorted(actual_df.collect()) == index
    shards_df = spark.read.parquet(f"{tmp_path}/split/shards").selectExpr(
        "part", "size(doc_ids) AS documents"
    )
    assert (
        max(
            doc_count
            for _, doc_count in shards_df.groupBy("part").sum("documents").collect()
        )
        < len(rows) / 2
    )


def test_reads_documents_by_id_across_shards(
    splitting_spark, sample_dir, sample_rows, tmp_path
):
    docs_df = splitting_spark.read.parquet(f"{sample_dir}/documents.parquet")
    path = f"{tmp_path}/store"
    write_token_store(docs_df, path, shard_bytes=200_000)
    index = brute_force.build_token_index(
        sorted((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    )
    for expected in (index, index[::97], []):
        actual_df = read_token_store(
            splitting_spark,
            path,
            None if expected is index else [entry[0] for entry in expected],
        )
        assert (
            sorted(
                actual_df.selectExpr(
                    "doc_id", "start", "n_tokens", "crc32(ids)"
                ).collect()
            )
            == expected
        )
    stored_bytes_df = splitting_spark.read.parquet(f"{path}/shards").selectExpr(
        "sum(length(symbols || rules || rule_lengths))"
    )
    assert stored_bytes_df.first()[0] < 0.8 * 2 * sum(entry[2] for entry in index)


def test_handles_empty_table(corpus):
    assert stored_tokens(corpus([])).isEmpty()
