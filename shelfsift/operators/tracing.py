"""Record-level reconciliation of a dataset's actual outputs against its expected outputs.

Row counts cannot detect an altered record, or a lost record offset by another written twice. Instead, each record is
keyed by a content hash and counted as +1 where expected and -1 where found. Any nonzero sum is a discrepancy. Only
hashes and positions are shuffled, and identical records are pre-aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from shelfsift.functions.text import fingerprint, pack_fingerprint, unpack_fingerprint
from shelfsift.operators.duplicates import DEDUP_KEY, keep_first
from shelfsift.operators.kinds import union_all
from shelfsift.operators.skew import make_lookup_joiner
from shelfsift.operators.validation import is_valid
from shelfsift.schemas import CANONICAL_COLUMNS, CRAWL_ORDER
from shelfsift.workspace import ZSTD_WRITE_OPTIONS, stage

DATASET = "dataset"
DUPLICATES = "duplicates"
REJECTED = "rejected"
DISCREPANCY_TYPES = ("lost", "altered", "surplus")

_RECONCILIATION_KEY = ["run_id", "output", "source", "fingerprint"]
_POSITION_COLUMNS = CRAWL_ORDER[1:]


def _content_hash() -> Column:
    """Hash the canonical columns as they appear in CSV, where null and the empty string are equivalent."""
    string_columns = (
        coalesce(col(name).cast("string"), lit("")) for name in CANONICAL_COLUMNS
    )
    return unhex(sha2(to_json(array(*string_columns)), 256))


def _to_reconciliation_entries(
    records: DataFrame, output: str | Column, amount: int
) -> DataFrame:
    """Build entries from records with a crawl position. The position is compared in every output but the dataset."""
    position = struct(*_POSITION_COLUMNS)
    entry_columns = {"output": lit(output), "place": position, "amount": lit(amount)}
    entries = records.withColumns(entry_columns).withColumn(
        "written_place", when(col("output") != DATASET, position)
    )
    return entries.select(
        *_RECONCILIATION_KEY, "content", "written_place", "place", "amount"
    )


def _split_duplicate_candidates(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged records into those whose fingerprint is known to be unique in their run and duplicate candidates.

    Only a hash of the key is shuffled. Hash collisions add false candidates, but each of them survives deduplication.
    """
    keyed = valid.withColumn("_key", xxhash64(*DEDUP_KEY))
    join_shared_keys = make_lookup_joiner(
        stage(keyed.groupBy("_key").count().filter(col("count") > 1).select("_key")),
        ["_key"],
    )
    return join_shared_keys(keyed, "left_anti").drop("_key"), join_shared_keys(
        keyed, "left_semi"
    ).drop("_key")


def count_output_discrepancies(
    validated: DataFrame, dataset: DataFrame, duplicates: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count discrepancies between ``validated`` rows and the outputs, per run, ``output``, source and fingerprint.

    Only keys with discrepancies are returned. A missing record paired with an unexpected record of the same
    fingerprint is ``altered``. Other missing records are ``lost``, and other unexpected records and extra copies are
    ``surplus``. The reported position is that of the first missing record, if any.
    """
    hash_columns = {
        "fingerprint": pack_fingerprint("fingerprint"),
        "content": _content_hash(),
    }
    columns = ["run_id", *hash_columns, *CRAWL_ORDER, is_valid().alias("is_valid")]
    expected = stage(
        validated.withColumns(hash_columns).select(columns), **ZSTD_WRITE_OPTIONS
    )
    unique, candidates = _split_duplicate_candidates(expected.filter("is_valid"))
    deduplicated = stage(keep_first(candidates), **ZSTD_WRITE_OPTIONS)
    dataset_rows = dataset.withColumns(
        {"output": lit(DATASET), "fingerprint": fingerprint(), "amount": lit(-1)}
    )
    entries = [
        _to_reconciliation_entries(expected.filter(~col("is_valid")), REJECTED, 1),
        _to_reconciliation_entries(unique, DATASET, 1),
        _to_reconciliation_entries(candidates, DUPLICATES, 1),
        _to_reconciliation_entries(deduplicated, DUPLICATES, -1),
        _to_reconciliation_entries(deduplicated, DATASET, 1),
        _to_reconciliation_entries(
            duplicates.withColumns(hash_columns), DUPLICATES, -1
        ),
        _to_reconciliation_entries(rejected.withColumns(hash_columns), REJECTED, -1),
        dataset_rows.withColumns(hash_columns).select(
            *_RECONCILIATION_KEY, "content", "amount"
        ),
    ]
    balances = (
        union_all(entries)
        .groupBy(*_RECONCILIATION_KEY, "content", "written_place")
        .agg(F.sum("amount").alias("balance"), F.min("place").alias("place"))
    )
    balance = col("balance")
    mismatches = (
        balances.filter(balance != 0)
        .groupBy(_RECONCILIATION_KEY)
        .agg(
            F.sum(greatest(balance, lit(0))).alias("missing"),
            F.sum(greatest(-balance, lit(0))).alias("strangers"),
            F.min(when(balance > 0, col("place"))).alias("place"),
        )
    )
    altered = least("missing", "strangers")
    counts = col("missing") - altered, altered, col("strangers") - altered
    unpacked = mismatches.withColumn("fingerprint", unpack_fingerprint("fingerprint"))
    return unpacked.withColumns(
        dict(zip(DISCREPANCY_TYPES, counts, strict=True))
    ).select(*_RECONCILIATION_KEY, *DISCREPANCY_TYPES, "place.*")
