"""Compare each source's term distribution with its language's overall distribution and with every other source.

Counting uses the stripes pattern with in-mapper combining (Lin and Dyer, 2010). A *stripe* holds the document
frequency and per-source counts of one term in one language. A merged stripe contains the term's full contribution
to every divergence, so terms never need a self-join or a join with the list of sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfsift.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    runs,
    split_batches,
    segment_sums,
    value_counts,
)
from shelfsift.llm.corpus import ddl_to_arrow_schema, prepare_workers
from shelfsift.llm.words import Splitter
from shelfsift.operators.ordering import top_per_group
from shelfsift.operators.skew import make_lookup_joiner
from shelfsift.settings import get_shuffle_partitions
from shelfsift.workspace import stage

# Probabilities are fixed-point integers with this scale, so sums are exact regardless of aggregation order.
SCALE = 1_000_000_000

_TERM_SPLITTER = Splitter(
    bytes(byte for byte in range(128) if not chr(byte).isalpha()), lower_ascii=True
)

_SPILL_SCHEMA = "term binary, lang string, documents long, sources array<string>, counts array<long>"
_DIVERGENCES_SCHEMA = "lang string, source string, part string, item string, value long"

_SLICE_BYTES = 4 << 20

# Approximate limit on (term, source) counts per block. Counts are sparse, so zeros are not stored.
_BLOCK_CELLS = 1 << 19
_MIN_TERMS_PER_TASK = 256


def _select_labelled_texts(docs: DataFrame) -> DataFrame:
    names = ("lang", "source", "text")
    return docs.select(
        *(coalesce(col(name).cast("string"), lit("")).alias(name) for name in names)
    )


def _count_terms(piece: pa.RecordBatch) -> pa.Table:
    """Compute document and term frequencies per term, language and source for a batch of complete documents."""
    piece = piece.sort_by([("lang", "ascending"), ("source", "ascending")])
    lang_ids, source_ids = (
        piece[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in ("lang", "source")
    )
    group_ids = parent_indices(runs(lang_ids * len(piece) + source_ids))
    words = _TERM_SPLITTER.split(piece["text"])
    term_doc_keys, counts = value_counts(
        words.codes * len(piece) + parent_indices(words.bounds)
    )
    term_ids, doc_indices = np.divmod(term_doc_keys, len(piece))
    offsets = runs(term_ids * len(piece) + group_ids[doc_indices])
    return pa.table(
        {
            "term": words.vocabulary.cast(pa.binary()).take(term_ids[offsets[:-1]]),
            **{
                name: piece[name].take(doc_indices[offsets[:-1]])
                for name in ("lang", "source")
            },
            "documents": np.diff(offsets),
            "count": segment_sums(counts, offsets),
        }
    )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(tables).group_by(
        ["term", "lang", "source"], use_threads=False
    )
    return grouped.aggregate([("documents", "sum"), ("count", "sum")]).rename_columns(
        tables[0].column_names
    )


def _aggregate_partition(
    batches: Iterator[pa.RecordBatch], capacity: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition into stripes, flushing to the shuffle when merging frees too little buffer space."""

    def build_stripe_batches(counts: pa.Table) -> list[pa.RecordBatch]:
        grouped = counts.group_by(["term", "lang"], use_threads=False)
        stripes = grouped.aggregate(
            [("documents", "sum"), ("source", "list"), ("count", "list")]
        )
        return stripes.rename_columns(schema.names).cast(schema).to_batches(50_000)

    buffer = []
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        buffer.append(_count_terms(batch))
        if sum(map(len, buffer)) > capacity:
            buffer = [_merge_counts(buffer)]
            if 2 * len(buffer[0]) > capacity:
                yield from build_stripe_batches(buffer.pop())
    if buffer:
        yield from build_stripe_batches(_merge_counts(buffer))


def build_term_stripes(
    docs: DataFrame, min_docs: int = 30, capacity: int = 1_000_000
) -> DataFrame:
    """Return per-source ``counts`` for each ``lang`` and ``term`` that occurs in at least ``min_docs`` ``documents``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Each task buffers about
    ``capacity`` counts; this limit does not affect the result. Each flush emits one row per term and language,
    regardless of the term's frequency.
    """
    prepare_workers(docs.sparkSession)
    pre_aggregate = partial(
        _aggregate_partition,
        capacity=capacity,
        schema=ddl_to_arrow_schema(_SPILL_SCHEMA),
    )
    partial_stripes = (
        _select_labelled_texts(docs)
        .mapInArrow(pre_aggregate, _SPILL_SCHEMA)
        .repartition("term", "lang")
    )
    cells = (
        partial_stripes.select("*", posexplode("sources").alias("place", "source"))
        .groupBy("term", "lang", "source")
        .agg(
            F.sum(when(col("place") == 0, col("documents"))).alias("documents"),
            F.sum(get("counts", "place")).alias("count"),
        )
    )
    stripes = cells.groupBy("term", "lang").agg(
        F.sum("documents").alias("documents"),
        collect_list(struct("source", "count")).alias("counts"),
    )
    return stripes.filter(col("documents") >= min_docs).withColumn(
        "term", col("term").cast("string")
    )


def _totals(stripes: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each language's number of ``terms`` and nonzero ``cells``, and per-source ``counts`` in stripe format."""
    cells = stripes.select("lang", posexplode("counts").alias("place", "cell"))
    counts = cells.select(
        "lang", "cell.*", (col("place") == 0).cast("long").alias("terms")
    )
    source_totals = (
        counts.union(groups.select("*", lit(0), lit(0)))
        .groupBy("lang", "source")
        .agg(
            count_if(col("count") > 0).alias("cells"),
            *(F.sum(name).alias(name) for name in ("count", "terms")),
        )
    )
    size_aggs = (F.sum(name).alias(name) for name in ("terms", "cells"))
    return source_totals.groupBy("lang").agg(
        *size_aggs, collect_list(struct("source", "count")).alias("counts")
    )


@dataclass(frozen=True)
class _TermProbabilities:
    """A sparse source-by-term probability matrix in CSR layout, with ``terms`` columns.

    For each ``i`` in ``bounds[s]:bounds[s + 1]``, source ``s`` assigns probability ``share[i]`` to ``term[i]``.
    All other terms have probability ``unseen[s]``.
    """

    terms: int
    unseen: np.ndarray
    bounds: np.ndarray
    term: np.ndarray
    share: np.ndarray

    def distances(self) -> Iterator[np.ndarray]:
        """Yield each source's L1 distances to all sources.

        Distances are first computed as if the other source had no terms, using prefix sums of the sorted
        probabilities, and then corrected for the terms it does have. The cost per source scales with the number of
        stored entries rather than with terms times sources.
        """
        unseen_per_cell = np.repeat(self.unseen, np.diff(self.bounds))
        for unseen_prob, (start, stop) in zip(
            self.unseen, pairwise(self.bounds), strict=True
        ):
            sorted_probs = np.sort(self.share[start:stop])
            n_below = np.searchsorted(sorted_probs, self.unseen)
            prefix_sums = sizes_to_offsets(sorted_probs)
            seen_distances = (
                (2 * n_below - len(sorted_probs)) * self.unseen
                + prefix_sums[-1]
                - 2 * prefix_sums[n_below]
            )
            unseen_distances = (self.terms - len(sorted_probs)) * np.abs(
                unseen_prob - self.unseen
            )
            dense_probs = np.full(self.terms, unseen_prob)
            dense_probs[self.term[start:stop]] = self.share[start:stop]
            aligned_probs = dense_probs[self.term]
            corrections = np.abs(aligned_probs - self.share) - np.abs(
                aligned_probs - unseen_per_cell
            )
            yield seen_distances + unseen_distances + segment_sums(
                corrections, self.bounds
            )


def _compare_block(
    batches: Iterator[pa.RecordBatch], smoothing: int, top_terms: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute partial distances and each source's top terms from a block of stripes and its language's totals."""
    block = pa.Table.from_batches(list(batches)).sort_by("term").combine_chunks()
    stripes, (lang_totals,) = block[:-1], block[-1:].to_pylist()
    sources = pa.array([cell["source"] for cell in lang_totals["counts"]])
    source_totals = np.array([cell["count"] for cell in lang_totals["counts"]], object)

    def compute_probs(term_counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
        # Use Python integers because the product overflows int64 at around ten billion occurrences.
        denominator = np.maximum(total + smoothing * lang_totals["terms"], 1)
        return (
            1 + SCALE * (term_counts.astype(object) + smoothing) // denominator
        ).astype(np.int64)

    count_lists = stripes["counts"].combine_chunks()
    cells = count_lists.flatten()
    term_ids = pc.list_parent_indices(count_lists).to_numpy()
    source_ids = pc.index_in(cells.field("source"), sources).to_numpy()
    counts = cells.field("count").to_numpy()
    lang_probs = compute_probs(
        segment_sums(counts, runs(term_ids)), source_totals.sum()
    )
    source_order = np.argsort(source_ids, kind="stable")
    term_ids = term_ids[source_order]
    probs = compute_probs(counts, source_totals[source_ids])[source_order]
    offsets = sizes_to_offsets(np.bincount(source_ids, minlength=len(sources)))
    unseen_probs = compute_probs(np.zeros(len(sources), np.int64), source_totals)
    for source_id, distances in enumerate(
        _TermProbabilities(
            len(stripes), unseen_probs, offsets, term_ids, probs
        ).distances()
    ):
        other_ids = np.flatnonzero(np.arange(len(sources)) != source_id)
        source_slice = slice(offsets[source_id], offsets[source_id + 1])
        excess = probs[source_slice] - lang_probs[term_ids[source_slice]]
        top_indices = np.argsort(-excess, kind="stable")[
            : min(top_terms, np.count_nonzero(excess > 0))
        ]
        n_rows = len(other_ids) + len(top_indices)
        columns = {
            "lang": pa.repeat(lang_totals["lang"], n_rows),
            "source": pa.repeat(sources[source_id], n_rows),
            "part": ["pair"] * len(other_ids) + ["term"] * len(top_indices),
            "item": pa.concat_arrays(
                [
                    sources.take(other_ids),
                    stripes["term"]
                    .take(term_ids[source_slice][top_indices])
                    .combine_chunks(),
                ]
            ),
            "value": np.concatenate([distances[other_ids], excess[top_indices]]),
        }
        yield pa.record_batch(columns, schema=schema)


def source_divergences(
    docs: DataFrame,
    min_docs: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    capacity: int = 1_000_000,
) -> DataFrame:
    """Rank source distances and overrepresented terms for each ``lang`` and ``source``.

    A language's vocabulary is the V terms returned by ``build_term_stripes``. For each source, and for the language
    as a whole, a term's probability is ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``, where N is
    the total count for that source or language. ``part`` distinguishes two rankings of ``item`` by ``value``:

    - 'pair': every other source in the language, with the L1 distance between the two distributions.
    - 'term': the source's ``top_terms`` terms whose probability most exceeds the language's, with the difference.

    ``rank`` starts at 1, and ties are broken by the item's UTF-8 bytes. A null text, language or source is treated as
    an empty string. Each row counts as a document, including duplicates, and other columns are ignored. A source with
    no terms still gets 'pair' rows, which are all 0 if the language's vocabulary is empty. Texts are never truncated.
    Empty input produces no rows.
    """
    if smoothing < 0 or top_terms < 0:
        raise ValueError("smoothing and top_terms must not be negative")
    stripes = stage(build_term_stripes(docs, min_docs, capacity).drop("documents"))
    parallelism = least(
        floor(col("terms") / _MIN_TERMS_PER_TASK) + 1,
        lit(get_shuffle_partitions(docs.sparkSession)),
    )
    n_blocks = greatest(ceil(col("cells") / _BLOCK_CELLS), parallelism)
    totals = stage(
        _totals(stripes, _select_labelled_texts(docs).drop("text")).withColumn(
            "blocks", n_blocks
        )
    )
    joined = make_lookup_joiner(totals.select("lang", "blocks"), ["lang"])(
        stripes, "inner"
    )
    block_rows = joined.withColumn(
        "block", pmod(xxhash64("term"), "blocks")
    ).unionByName(
        totals.withColumn("block", explode(sequence(lit(0), col("blocks") - 1))),
        allowMissingColumns=True,
    )
    output_schema = ddl_to_arrow_schema(_DIVERGENCES_SCHEMA)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare_block(batches, smoothing, top_terms, output_schema)

    block_results = stage(
        block_rows.groupBy("lang", "block").applyInArrow(compare, _DIVERGENCES_SCHEMA)
    )
    group_keys = ["lang", "source", "part"]
    order_by = [desc("value"), "item"]
    pairs = (
        block_results.filter(col("part") == "pair")
        .groupBy(*group_keys, "item")
        .agg(F.sum("value").alias("value"))
    )
    ranked_pairs = pairs.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    )
    return ranked_pairs.union(
        top_per_group(
            block_results.filter(col("part") == "term"), group_keys, order_by, top_terms
        )
    )
