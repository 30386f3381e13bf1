"""Fixtures for small test corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from shelfsift.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "line position key lane words word row count rank n_tokens epoch domain budget place bin digest label size score "
    "gram paragraph host paths segment conversation n_words kept start part term counts block tree leaf proof bucket "
    "spans shared"
).split()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from the given rows and adds all ``CONFLICTING_COLUMNS``."""

    def build_df(schema, rows, session=spark):
        return create_local_df(session, schema, list(rows)).selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
        )

    return build_df


@pytest.fixture(scope="session")
def corpus(table, spark):
    return lambda rows, session=spark: table("doc_id long, text string", rows, session)


@pytest.fixture(scope="session")
def odd_texts():
    """Return edge-case texts by document ID: null, empty, whitespace-only, special characters and very long."""
    rng = random.Random(0)
    long_text = " ".join(
        f"w{rng.randrange(50_000)}" + rng.choice(["", "", "", ".\n"])
        for _ in range(150_000)
    )
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "\n\n",
        "a",
        "Ünï CODE   ΟΔΟΣ İ 📚\x00\x1f",
        "x" * 200_000,
        long_text,
    ]
    return dict(enumerate(texts, -4))


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
