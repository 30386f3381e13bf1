"""Tests that the per-record optimizations in scheduled runs take effect without changing results."""

import re

from pyspark.sql.functions import array, col

from shelfsift.functions.numbers import (
    parse_first_amount,
    parse_price,
    round_binary,
    round_to_cents,
)
from shelfsift.functions.text import pack_fingerprint, unpack_fingerprint
from shelfsift.plans.harvest import ingest_deliveries
from shelfsift.schemas import CANONICAL_TYPES, to_ddl
from shelfsift.settings import MAX_GROUP_ROWS
from shelfsift.sources.partner import partner_source
from shelfsift.sources.record_store import RecordStore
from shelfsift.sources.tables import create_local_df, read_table
from shelfsift.workspace import stage
from tests.awkward import START


def test_source_cleaning_codegen_stays_below_jit_method_size_limit(
    awkward, monkeypatch, capsys
):
    session = awkward.spark.newSession()
    cleaned_dfs = []
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(
        "shelfsift.plans.inputs.stage", lambda df, **_: cleaned_dfs.append(df) or df
    )
    runs_df = read_table(session, awkward.input_dir, "crawl_runs")
    ingest_deliveries(
        session, awkward.input_dir, runs_df, extra_sources=[partner_source()]
    )
    for df in cleaned_dfs:
        df.explain("codegen")
    assert len(cleaned_dfs) == 3
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_staged_table_preserves_schema_and_reads_without_rebuilding_arrays(
    spark, capsys
):
    df = spark.range(2).select(col("id").alias("run_id"), array("id").alias("reasons"))
    for staged_df in (stage(df), stage(df, "run_id")):
        assert staged_df.schema == df.schema.toNullable()
        assert sorted(staged_df.collect()) == df.collect()
        staged_df.explain()
        assert "lambda" not in capsys.readouterr().out


def test_new_record_store_needs_no_rebucketing_on_initial_load(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "1")
    rows = [(1, str(key), "books", *[None] * 11) for key in range(100)]
    final_df = create_local_df(
        session, f"run_id bigint, fingerprint string, {to_ddl(CANONICAL_TYPES)}", rows
    )
    store = RecordStore(session, str(tmp_path))
    store.load(
        final_df,
        create_local_df(session, "run_id bigint, started_at timestamp", [(1, START)]),
    )
    assert sorted(path.name for path in tmp_path.glob("v*")) == [
        "v000001-initial",
        "v000002-run-1",
    ]
    assert store.read().count() == 100


def test_whole_cent_fast_path_matches_full_rounding(spark):
    price_strings = [
        "£51.77",
        "£2.675",
        "1,051.77",
        "2 for 3.50",
        "0.1",
        ".25",
        "007.10",
        "9" * 17 + ".99",
        "free",
        "",
        None,
    ]
    text_col = col("text")
    text_df = create_local_df(
        spark, "text string", [(value,) for value in price_strings]
    )
    assert text_df.filter(
        ~parse_price(text_col).eqNullSafe(round_binary(parse_first_amount(text_col), 2))
    ).isEmpty()
    prices = [
        51.77,
        2.675,
        0.125,
        0.1 + 0.2,
        -3.1,
        1e-9,
        2.0**46 + 1 / 64,
        1.7e308,
        float("inf"),
    ]
    rounded_df = create_local_df(
        spark, "price double", [(price,) for price in prices]
    ).select(round_to_cents(col("price")))
    assert [price for (price,) in rounded_df.collect()] == [
        round(price, 2) for price in prices
    ]


def test_packing_round_trips_non_hex_keys_of_digest_length(spark):
    keys = ["g" * 64, "é" * 32, "a" * 63 + " ", "-" + "1" * 63]
    packed_df = create_local_df(
        spark, "key string", [(key,) for key in keys]
    ).withColumn("key", pack_fingerprint("key"))
    assert [
        key for (key,) in packed_df.select(unpack_fingerprint("key")).collect()
    ] == keys
