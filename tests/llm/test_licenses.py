"""Tests for license scanning, using synthetic notices worded differently from the training sentences."""

import math
import re

import pytest
from pyspark.sql.functions import xxhash64

from shelfsift.llm.licenses import LicenseModel, scan_licenses, train_license_model
from shelfsift.llm.queries import license_report

NOTICES = {
    "Our library comes with an MIT licence, so enjoy.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "Photo by A. Person, CC BY-SA 3.0, via a wiki": "CC-BY-SA-3.0",
    "Shared as Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": "CC-BY-NC-ND-4.0",
    "Figure 2 (CC BY 4.0)": "CC-BY-4.0",
    "You should have received the GNU Lesser General Public License version 2.1 along with it.": "LGPL-2.1",
    "We ship the server under the GNU Affero General Public License v3 only.": "AGPL-3.0",
    "The kernel is covered by the GNU General Public License, version 2.": "GPL-2.0",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "All-Rights-Reserved",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that": "BSD",
    "Licensed under the Example Corporation Shared Source License.": None,
    "Er kam mit dem Zug und blieb mit uns.": None,
    "The Apache people kept their rights to the land.": None,
    "His license was taken away in general.": None,
}

# The licenses each text declares, excluding those it only mentions.
LICENSE_DECLARATIONS = {
    "This project is not licensed under the MIT License.": set(),
    "The fonts aren't available under CC BY 4.0 or the Apache License 2.0.": set(),
    "We upgraded the web server to Apache 2.0 last night.": set(),
    "Our shop runs under Apache 2.0 on BSD.": set(),
    "The GNU General Public License is longer than the MIT License.": set(),
    "Is this code released under the GPL v3?": set(),
    "If it were published under the Mozilla Public License 2.0, we could link it.": set(),
    "Well-known ones include the ISC License, MIT License, and GPLv2.": set(),
    "Licensed under the Apache License, Version 2.0 or the MIT License, at your option.": {
        "Apache-2.0",
        "MIT",
    },
    "Parts are licensed under MIT, CC BY-NC 4.0 and AGPL v3.": {
        "MIT",
        "CC-BY-NC-4.0",
        "AGPL-3.0",
    },
    "Our code is under the MIT License, our maps under CC BY-NC 4.0, and our server under AGPL v3.": {
        "MIT",
        "CC-BY-NC-4.0",
        "AGPL-3.0",
    },
    "It is no longer under the GPL v2 but under the BSD 3-Clause license.": {
        "BSD-3-Clause"
    },
    "// SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
    "A small MIT-licensed parser.": {"MIT"},
    "Creative Commons Attribution-\nNonCommercial 4.0": {"CC-BY-NC-4.0"},
}

# File headers whose identifying phrases wrap across lines.
WRAPPED_NOTICES = {
    " * This Source Code Form is subject to the terms of the Mozilla Public\n"
    " * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
    " * file, you can obtain one from the authors.": {"MPL-2.0"},
    "# Copyright 2031 A. Person. Permission is hereby granted, free\r\n"
    "# of charge, to any person obtaining a copy of this software and\r\n"
    "# associated documentation files.": {"MIT"},
    "// You can redistribute it and/or modify it under the terms of the GNU Lesser\n"
    "// General Public License as published by the Free Software Foundation; either\n"
    "// version 2.1 of the License, or (at your option) any later version.": {
        "LGPL-2.1"
    },
    "Unless noted otherwise, these pictures are shared as Creative Commons\n"
    "Attribution-ShareAlike 4.0 International.": {"CC-BY-SA-4.0"},
    "This program and the accompanying materials are made available under the Eclipse\n"
    "Public License 2.0, which accompanies this distribution.": {"EPL-2.0"},
    "parser: MIT License\nserver: Apache License 2.0\nfonts: CC BY 4.0": {
        "MIT",
        "Apache-2.0",
        "CC-BY-4.0",
    },
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_license_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def test_identifies_unseen_notices_without_false_positives(corpus, model):
    license_ids = dict(
        scan_licenses(corpus(enumerate(NOTICES)), model)
        .select("doc_id", "license_id")
        .collect()
    )
    assert {text: license_ids[doc_id] for doc_id, text in enumerate(NOTICES)} == NOTICES


@pytest.mark.parametrize(
    "texts",
    [WRAPPED_NOTICES, LICENSE_DECLARATIONS],
    ids=["wrapped lines", "denials, mentions and lists"],
)
def test_confirms_exactly_the_declared_licenses(corpus, model, texts):
    rows = scan_licenses(corpus(enumerate(texts)), model).orderBy("doc_id").collect()
    confirmed = [
        {finding.license_id for finding in row.findings if finding.confirmed}
        for row in rows
    ]
    assert dict(zip(texts, confirmed, strict=True)) == texts


def test_saved_model_matches_linear_scoring_and_breaks_ties_by_first_paragraph(
    spark, corpus, model, tmp_path
):
    model.save(f"{tmp_path}/model")
    texts = [*LICENSE_DECLARATIONS, "\n".join(["Released under GPL v2 or GPL v3."] * 2)]
    rows = scan_licenses(
        corpus(enumerate(texts)), LicenseModel.load(spark, f"{tmp_path}/model"), 0.0
    ).collect()
    doc_words = [
        re.split("[^a-z0-9]+", text.lower().split(".\n")[-1]) for text in texts
    ]
    bigrams = [
        (doc_id, *pair)
        for doc_id, words in enumerate(doc_words)
        for pair in zip(words, [*words[1:], None], strict=True)
    ]
    hash_cols = xxhash64("word"), xxhash64("word", "following")
    ngram_rows = (
        spark.createDataFrame(bigrams, "n int, word string, following string")
        .select("n", *hash_cols)
        .collect()
    )
    weights = dict(model.weights.collect())
    for row in rows:
        features = {
            ngram
            for doc_id, *ngrams in ngram_rows
            if doc_id == row.doc_id
            for ngram in ngrams
        } & weights.keys()
        logits = [
            intercept + sum(weights[ngram][i] for ngram in features) / 1e6
            for i, intercept in enumerate(model.intercepts)
        ]
        assert row.findings
        for finding in row.findings:
            margin = (
                logits[model.families.index(finding.family)] - logits[0]
            ) / model.temperature
            assert finding.probability == pytest.approx(
                1 / (1 + math.exp(model.unknown_shift - margin))
            )
        rank_keys = [
            (finding.probability, -finding.paragraph, finding.license_id)
            for finding in row.findings
            if finding.confirmed
        ]
        assert row.license_id == max(rank_keys, default=[None])[-1]


def test_report_flags_exactly_the_sample_documents_that_mention_a_license(
    spark, sample_dir, sample_rows, capsys
):
    report_df = license_report(spark, sample_dir)
    mention_pattern = re.compile("(?i)license|rights reserved")
    expected_ids = {
        row["doc_id"]
        for row in sample_rows("documents")
        if mention_pattern.search(row["text"])
    }
    assert {
        row.doc_id for row in report_df.collect() if row.license_family != "unknown"
    } == expected_ids
    report_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_edge_case_rows_and_notices_at_end_of_long_texts(
    corpus, model, odd_texts
):
    long_text = (
        "word " * 100_000 + "Released under the MIT License.\n\nAll rights reserved."
    )
    docs = corpus(
        [*odd_texts.items(), (9, long_text), (9, long_text), (None, long_text)]
    )
    rows = scan_licenses(docs, model).orderBy("doc_id").collect()
    assert [row[1:] for row in rows[:-1]] == [("unknown", None, None, None, [])] * len(
        odd_texts
    )
    confirmed = [
        (finding.paragraph, finding.family)
        for finding in rows[-1].findings
        if finding.confirmed
    ]
    assert confirmed == [(0, "mit"), (2, "proprietary")]


def test_handles_empty_table(corpus):
    assert scan_licenses(corpus([]), train_license_model(corpus([]))).isEmpty()
