"""Store a corpus as a single token id stream in grammar-compressed shards, with random access by document.

``shards/`` is a Parquet table with one row per shard, holding its document ids and lengths, plus its Re-Pair rules,
rule expansion lengths and symbols as little-endian integers. ``parts/`` is written last and records the stream
offset at which each partition's shards begin.
"""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    lit,
    sha2,
    spark_partition_id,
    substring,
)

from shelfsift.llm.arrays import as_binary, sizes_to_offsets, split_batches
from shelfsift.llm.corpus import (
    ddl_to_arrow_schema,
    select_id_and_text,
    prepare_workers,
)
from shelfsift.llm.re_pair import Grammar
from shelfsift.llm.tokenizing import encoder_for, broadcast_vocabulary
from shelfsift.operators.skew import find_hot_keys

SHARD_TEXT_BYTES = 2 << 20

# Range partitioning samples keys to the driver, so sort on a text prefix of this length plus the text's digest.
_SORT_PREFIX_CHARS = 64

_SHARDS_SCHEMA = """part int, start_in_part long, n_tokens long, first_doc long, last_doc long,
             doc_ids array<long>, doc_lengths array<long>,
             symbol_bytes int, first_rule long, rules binary, rule_lengths binary, symbols binary"""
_PARTS_SCHEMA = "part int, part_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are large, so row groups are kept small and their size is checked after every row.
_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenise each row, append ``end_id``, and write the ids to a new directory ``path`` in ``doc_id`` order.

    Each shard holds whole documents totalling about ``shard_bytes`` of text. Null or empty text produces only
    ``end_id``. Rows are not deduplicated, so documents upsampled by a data mixture keep every copy. Ties on ``doc_id``
    are broken by the text's first 64 characters and then its SHA-256, and null ids sort first. Other columns are
    ignored; an empty input produces an empty store.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sorted_docs = _sort_in_stream_order(select_id_and_text(docs))
    compress = partial(
        _compress_shards,
        broadcast_vocabulary(spark, tokenizer_path),
        end_id,
        shard_bytes,
        ddl_to_arrow_schema(_SHARDS_SCHEMA),
    )
    sorted_docs.mapInArrow(compress, _SHARDS_SCHEMA).write.options(
        **_FILE_OPTIONS
    ).parquet(f"{path}/shards")

    part_sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and little-endian uint32 ``ids``.

    If ``doc_ids`` is given, read only the shards that may contain them and decompress only those documents.
    """
    prepare_workers(spark)
    shards = _read_shards(spark, path)
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        in_range = (col("last_doc") >= min(requested_ids, default=0)) & (
            col("first_doc") <= max(requested_ids, default=0)
        )
        shards = shards.filter(
            in_range & arrays_overlap("doc_ids", lit(requested_ids).cast("array<long>"))
        )
    # The parts table has one row per write task, so it is small enough to broadcast.
    with_offsets = shards.join(
        broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")), "part"
    )
    return with_offsets.mapInArrow(
        partial(
            _decompress_shards, requested_ids, ddl_to_arrow_schema(_DOCUMENTS_SCHEMA)
        ),
        _DOCUMENTS_SCHEMA,
    )


def _sort_in_stream_order(texts: DataFrame) -> DataFrame:
    """Sort globally. Rows sharing an id are split across partitions only if some id, including null, is a hot key."""
    sort_keys = [
        col("doc_id"),
        substring("text", 1, _SORT_PREFIX_CHARS),
        sha2("text", 256),
    ]
    if find_hot_keys(texts, ["doc_id"]) is None:
        return texts.repartitionByRange("doc_id").sortWithinPartitions(sort_keys)
    # Break ties between identical rows by input partition id, which is stable across task retries.
    partitioned = texts.withColumn("task", spark_partition_id()).repartitionByRange(
        *sort_keys, "task"
    )
    return partitioned.sortWithinPartitions(sort_keys).select(texts.columns)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _compress_shards(
    vocabulary: Broadcast,
    end_id: int,
    shard_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in split_batches(batches, "text", shard_bytes):
        token_ids, offsets = encoder_for(vocabulary.value).encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        grammar = Grammar.of(token_ids)
        doc_range = pc.min_max(batch["doc_id"]).as_py()
        shard = {
            "part": TaskContext.get().partitionId(),
            "start_in_part": tokens_written,
            "n_tokens": len(token_ids),
            "first_doc": doc_range["min"],
            "last_doc": doc_range["max"],
            "doc_ids": batch["doc_id"].to_pylist(),
            "doc_lengths": np.diff(offsets) + 1,
            "symbol_bytes": grammar.symbols.itemsize,
            "first_rule": grammar.first_rule,
            "rules": grammar.rules.tobytes(),
            "rule_lengths": grammar.rule_lengths.tobytes(),
            "symbols": grammar.symbols.tobytes(),
        }
        tokens_written += len(token_ids)
        yield pa.RecordBatch.from_pylist([shard], schema)


def _decompress_shards(
    wanted: list[int] | None, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row_idx, 1).to_pylist()[0]
        for batch in batches
        for row_idx in range(len(batch))
    ):
        dtype = f"<u{shard['symbol_bytes']}"
        grammar = Grammar(
            shard["first_rule"],
            np.frombuffer(shard["rules"], dtype).reshape(-1, 2),
            np.frombuffer(shard["rule_lengths"], "<u4"),
            np.frombuffer(shard["symbols"], dtype),
        )
        doc_ids, lengths = pa.array(shard["doc_ids"], pa.int64()), np.array(
            shard["doc_lengths"]
        )
        starts = sizes_to_offsets(lengths)[:-1]
        if wanted is None:
            token_ids = grammar.expand(0, shard["n_tokens"])
        else:
            doc_idx = np.flatnonzero(pc.is_in(doc_ids, pa.array(wanted, pa.int64())))
            doc_ids, starts, lengths = (
                doc_ids.take(doc_idx),
                starts[doc_idx],
                lengths[doc_idx],
            )
            token_ids = np.concatenate(
                [
                    grammar.expand(*span)
                    for span in zip(starts, starts + lengths, strict=True)
                ]
            )
        columns = [
            doc_ids,
            shard["part_start"] + shard["start_in_part"] + starts,
            lengths,
        ]
        yield pa.record_batch(
            [*columns, as_binary(token_ids, 4 * sizes_to_offsets(lengths))],
            schema=schema,
        )
