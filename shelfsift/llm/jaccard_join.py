"""An exact self-join of documents by the Jaccard similarity of their word shingles, using T-occurrence search.

Documents with identical shingle sets are deduplicated into one *record*. Records that share too few shingles
with the rest of the corpus to reach the threshold are pruned. The others are sorted into shards of bounded size
so that similar records are colocated. Each record is routed as a query to the shards that may contain a match,
which are searched with DivideSkip. A link (matching pair) is always found by querying with the smaller record.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfsift.llm.arrays import sizes_to_offsets
from shelfsift.llm.corpus import select_id_and_text, deduplicate_by_id, exclude_ids
from shelfsift.llm.divide_skip import InvertedIndex
from shelfsift.llm.shingle_lists import ShingleLists
from shelfsift.operators.components import connected_components
from shelfsift.operators.ordering import number_rows
from shelfsift.operators.skew import salted_join
from shelfsift.workspace import materialize, stage

# Maximum records per shard. Records that appear in many posting lists get smaller shards.
SHARD_RECORDS = 512
_ENTRIES_PER_RECORD = 2048
_RECORDS_PER_DIRECTORY_PAGE = 1 << 17

_EDGE_COLUMNS = ("node", "neighbor", "links")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    shard_records: int = SHARD_RECORDS,
) -> DataFrame:
    """Group similar documents into connected components. Returns ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of distinct
    shingles of ``width`` words, or a single shingle of all its words if it has fewer. Two documents are linked if
    their Jaccard similarity is at least ``threshold``, computed in exact arithmetic. ``component_id`` is the
    smallest id in the connected component.

    ``count_links`` adds ``n_links``, the number of documents each one is linked to. This requires a blockwise
    comparison of all pairs of near duplicates. Without it, records that are already connected are not compared.

    Text that is null or has no words yields an empty set and no links. Rows with a null ``doc_id`` are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored; empty input returns no rows.
    Text is never truncated before shingling.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    shingle_lists = ShingleLists.of(deduplicate_by_id(select_id_and_text(docs)), width)
    distinct_sets = stage(
        shingle_lists.documents.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("record"),
            F.max("n_shingles").alias("size"),
            count("*").alias("copies"),
        )
    )
    records = _find_candidate_records(distinct_sets, shingle_lists.entries, similarity)
    label_records = (
        _label_components_and_count_links if count_links else _label_components
    )
    labeled_sets = distinct_sets.join(
        label_records(records, similarity, shard_records), "record", "left"
    )
    result = salted_join(shingle_lists.documents, labeled_sets, ["digest"], "left")
    columns = [
        "doc_id",
        "n_shingles",
        coalesce("label", "record", "doc_id").alias("component_id"),
    ]
    if count_links:
        columns.append(
            (coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
                "n_links"
            )
        )
    return result.select(*columns)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        jaccard_join(docs, width, threshold).filter(
            col("doc_id") != col("component_id")
        ),
    )


def _meets_overlap_threshold(
    overlap: Column, size: Column, min_ratio: Fraction
) -> Column:
    return overlap * min_ratio.denominator >= size * min_ratio.numerator


def _min_overlap_ratio(similarity: Fraction) -> Fraction:
    """Return the ratio r such that two sets match if and only if their overlap is at least r * (|A| + |B|)."""
    return similarity / (1 + similarity)


def _find_candidate_records(
    distinct_sets: DataFrame, postings: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the records that share enough shingles with other records, along with their posting ``lists``.

    A posting list's ``rest`` is its weight plus that of all longer lists. It is an upper bound on the overlap with
    any record absent from the shorter lists. Similar records tend to share ``home``, the highest-weight list.
    """
    record_columns = ["record", "size", "copies"]
    record_window = Window.partitionBy("record")
    cumulative_window = record_window.orderBy(
        desc("length"), desc("list_id")
    ).rowsBetween(Window.unboundedPreceding, 0)
    candidate_postings = (
        postings.withColumnRenamed("doc_id", "record")
        .repartition("record")
        .join(distinct_sets.select(*record_columns), "record")
        .filter(col("length") > col("copies"))
        .withColumn("shared", F.sum("weight").over(record_window))
        .filter(_meets_overlap_threshold(col("shared"), col("size"), similarity))
    )
    return materialize(
        candidate_postings.groupBy(*record_columns, "list_id", "length")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("rest", F.sum("weight").over(cumulative_window))
        .groupBy(*record_columns)
        .agg(
            collect_list(struct("list_id", "weight", "rest")).alias("lists"),
            F.max(struct("weight", "list_id"))["list_id"].alias("home"),
        )
        .withColumn("label", col("record"))
    )


def _label_components(
    records: DataFrame, similarity: Fraction, shard_records: int
) -> DataFrame:
    """Label each record with its connected component, in two passes.

    The first pass searches only neighboring shards, which connects a cluster of near duplicates at a cost linear
    in its size. The second searches every shard that may contain a match outside the query's component.
    """
    for route in (_route_to_neighbor_shards, _route_to_candidate_shards):
        shards = _assign_shards(records, shard_records)
        edges = _search_shards(
            shards, route(shards, similarity), similarity, count_links=False
        )
        records = _merge_labels(shards, edges)
    return records.select("record", "label")


def _label_components_and_count_links(
    records: DataFrame, similarity: Fraction, shard_records: int
) -> DataFrame:
    shards = _assign_shards(records, shard_records)
    edges = materialize(
        _search_shards(
            shards,
            _route_to_candidate_shards(shards, similarity),
            similarity,
            count_links=True,
        )
    )
    link_counts = edges.groupBy(col("node").alias("record")).agg(
        F.sum("links").alias("links")
    )
    return _merge_labels(shards.select("record", "label"), edges).join(
        link_counts, "record", "left"
    )


def _merge_labels(records: DataFrame, edges: DataFrame) -> DataFrame:
    label_mapping = connected_components(edges).toDF("label", "merged")
    joined = salted_join(records, label_mapping, ["label"], "left")
    return materialize(
        joined.withColumn("label", coalesce("merged", "label")).drop("merged")
    )


def _assign_shards(records: DataFrame, shard_records: int) -> DataFrame:
    """Sort the records and split them into full shards, regardless of how they are partitioned."""
    size_factor = F.pow(2, ceil(log2(ceil(F.size("lists") / _ENTRIES_PER_RECORD))))
    row_index = col("ordinal") - 1
    shard_capacity = ceil(shard_records / size_factor)
    return (
        number_rows(records, ["home", "label", "record"])
        .withColumn("shard", row_index - row_index % shard_capacity)
        .drop("ordinal")
    )


def _prefixes(shards: DataFrame, min_ratio: Fraction) -> DataFrame:
    """Return each record's prefix: its shortest posting lists, one of which any overlap of ``min_ratio`` must include."""
    prefix = F.filter(
        "lists",
        lambda entry: _meets_overlap_threshold(entry["rest"], col("size"), min_ratio),
    )
    return shards.select(
        "record",
        "label",
        "size",
        "shard",
        F.size("lists").alias("load"),
        inline(prefix),
    )


def _route_to_neighbor_shards(shards: DataFrame, similarity: Fraction) -> DataFrame:
    """Route each record to its own shard and to the next shard that shares one of its prefix lists."""
    prefixes = _prefixes(shards, similarity)
    next_shard = lead("shard").over(Window.partitionBy("list_id").orderBy("shard"))
    directory = (
        prefixes.select("list_id", "shard")
        .distinct()
        .withColumn("following", next_shard)
    )
    by_record = prefixes.join(directory, ["list_id", "shard"]).groupBy(
        "record", "load", "shard"
    )
    targets = by_record.agg(
        array_compact(array("shard", F.min("following"))).alias("targets")
    )
    return targets.select("record", "load", explode("targets").alias("target"))


def _route_to_candidate_shards(shards: DataFrame, similarity: Fraction) -> DataFrame:
    """Route each record to every shard that may contain a match of equal or greater size with a different label.

    Posting lists are globally ordered, so the shortest list shared by two matching records is in both prefixes.
    """
    min_ratio = _min_overlap_ratio(similarity)
    max_match_size = floor(
        col("rest") * min_ratio.denominator / min_ratio.numerator
    ) - col("size")
    directory = (
        _prefixes(shards, similarity)
        .groupBy("list_id", col("shard").alias("target"))
        .agg(
            F.min("size").alias("smallest"),
            F.max(least("size", max_match_size)).alias("largest_query"),
            when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
        )
    )

    def is_candidate_shard(entry: Column) -> Column:
        passes_size_filter = (col("size") <= entry["largest_query"]) & (
            entry["smallest"] <= max_match_size
        )
        return passes_size_filter & ~entry["only_label"].eqNullSafe(col("label"))

    # A record's prefix lists mostly point to the same shards, so deduplicate the targets before exploding them.
    page = floor(col("target") / _RECORDS_PER_DIRECTORY_PAGE).alias("page")
    entries = collect_list(
        struct("target", "smallest", "largest_query", "only_label")
    ).alias("entries")
    joined = salted_join(
        _prefixes(shards, 2 * min_ratio),
        directory.groupBy("list_id", page).agg(entries),
        ["list_id"],
    )
    targets = array_distinct(
        flatten(collect_set(F.filter("entries", is_candidate_shard)["target"]))
    )
    record_targets = joined.groupBy("record", "load", "page").agg(
        targets.alias("targets")
    )
    return record_targets.select("record", "load", explode("targets").alias("target"))


def _search_shards(
    shards: DataFrame, routes: DataFrame, similarity: Fraction, count_links: bool
) -> DataFrame:
    """Run the routed queries. Hot shards are replicated, and their queries are split across the replicas."""
    routes = materialize(routes)
    relative_load = F.sum(col("load") + SHARD_RECORDS) / (
        SHARD_RECORDS * _ENTRIES_PER_RECORD
    )
    replica_counts = routes.groupBy("target").agg(ceil(relative_load).alias("replicas"))
    payload_columns = [
        "record",
        "label",
        "size",
        "copies",
        "lists.list_id",
        "lists.weight",
    ]
    queries = (
        salted_join(routes, replica_counts, ["target"])
        .join(shards, "record")
        .select(
            "target",
            pmod(xxhash64("record"), "replicas").alias("replica"),
            *payload_columns,
        )
    )
    indexed = (
        shards.withColumnRenamed("shard", "target")
        .join(replica_counts, "target")
        .select(
            "target",
            explode(sequence(lit(0), col("replicas") - 1)).alias("replica"),
            *payload_columns,
        )
    )
    combined = indexed.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    schema = ", ".join(f"{name} long" for name in _EDGE_COLUMNS)
    return combined.groupBy("target", "replica").applyInArrow(
        lambda table: _probe_shard(table, similarity, count_links), schema
    )


def _probe_shard(table: pa.Table, similarity: Fraction, count_links: bool) -> pa.Table:
    """Return the edges of a spanning forest over the linked labels, plus link counts as self-loops if requested."""
    table = table.sort_by(
        [("is_query", "ascending"), ("size", "ascending"), ("record", "ascending")]
    )
    record_ids, labels, sizes, copies = (
        table[name].to_numpy() for name in ("record", "label", "size", "copies")
    )
    list_ids, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("list_id", "weight")
    )
    offsets = sizes_to_offsets(pc.list_value_length(table["list_id"]).to_numpy())
    n_indexed = len(table) - pc.sum(table["is_query"]).as_py()
    index = InvertedIndex(list_ids[: offsets[n_indexed]], offsets[: n_indexed + 1])
    min_ratio = _min_overlap_ratio(similarity)

    components = labels[:n_indexed].copy()
    row_by_label = {label: row for row, label in enumerate(labels[:n_indexed].tolist())}
    link_counts = np.zeros(len(table), np.int64)
    edges = []
    for query in range(n_indexed, len(table)):
        query_component = (
            components[row_by_label[labels[query]]]
            if labels[query] in row_by_label
            else labels[query]
        )
        candidate_mask = (sizes[:n_indexed] > sizes[query]) | (
            sizes[:n_indexed] == sizes[query]
        ) & (record_ids[:n_indexed] > record_ids[query])
        if not count_links:
            candidate_mask &= components != query_component
        min_overlaps = -(
            -(sizes[:n_indexed] + sizes[query])
            * min_ratio.numerator
            // min_ratio.denominator
        )
        query_slice = slice(offsets[query], offsets[query + 1])
        matches = index.search(
            list_ids[query_slice], weights[query_slice], min_overlaps, candidate_mask
        )
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        for other_component in set(components[matches].tolist()) - {query_component}:
            edges.append((query_component, other_component, 0))
            components[components == other_component] = query_component
            row_by_label[labels[query]] = matches[0]
    if count_links:
        edges += [
            (record_ids[row], record_ids[row], link_counts[row])
            for row in np.flatnonzero(link_counts)
        ]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T),
        names=_EDGE_COLUMNS,
    )
