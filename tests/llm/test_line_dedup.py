"""Tests for line deduplication against a brute-force reference."""

import random
import re

from shelfsift.llm.line_dedup import apply_bitmaps, dedup_lines, compute_keep_bitmaps
from tests.llm import brute_force

NOTICE = "Subscribe to our Newsletter"


def collect_results(df):
    return {row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in df.collect()}


def test_matches_brute_force_on_random_and_edge_case_texts(corpus, odd_texts):
    rng = random.Random(1)
    lines = [
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        f"{NOTICE} ",
        "É" * 20,
        "é" * 20,
        "É" * 19,
        "short",
        "",
    ]
    lines += [f"line number {n} of the corpus" for n in range(150)]
    texts = {
        n: "\n".join(rng.choices(lines, [20] * 8 + [1] * 150, k=n % 9))
        for n in range(10, 200)
    } | odd_texts
    assert collect_results(
        dedup_lines(corpus(texts.items()))
    ) == brute_force.deduplicate_lines(texts)


def test_bitmaps_are_encoded_as_runs_and_can_be_applied_separately(corpus):
    docs = corpus(
        [
            (1, f"{NOTICE}\n{NOTICE}\nown\n{NOTICE}"),
            (2, NOTICE),
            (3, f"{NOTICE}\n{NOTICE}"),
            (4, "own"),
        ]
    )
    bitmaps = compute_keep_bitmaps(docs)
    assert dict(bitmaps.collect()) == {1: [0, 2, 3, 4], 2: [0, 1]}
    expected = {
        1: (4, 3, "own"),
        2: (1, 1, ""),
        3: (2, 0, f"{NOTICE}\n{NOTICE}"),
        4: (1, 0, "own"),
    }
    assert collect_results(apply_bitmaps(docs, bitmaps)) == expected


def test_deduplicates_rows_by_id_and_drops_null_ids(corpus):
    deduped_df = dedup_lines(
        corpus([(1, NOTICE), (1, NOTICE), (2, NOTICE), (2, None), (None, NOTICE)])
    )
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (1, NOTICE),
        (2, NOTICE),
    ]


def test_handles_empty_table(corpus):
    assert dedup_lines(corpus([])).isEmpty()


def test_plan_range_partitions_by_hash_without_python_udfs(corpus, capsys):
    compute_keep_bitmaps(corpus([(1, NOTICE), (2, NOTICE)])).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(hash_high" in plan
    assert not re.search("Python|Arrow|Pandas", plan)
