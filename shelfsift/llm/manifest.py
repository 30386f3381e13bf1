"""Merkle manifests: a single root digest for a corpus, with a compact inclusion proof for each document.

Each language has a tree over its documents in id order, and a top-level tree combines their roots (the subroots).
Trees are stored in aligned *blocks* of a few levels. A block stores each level as one string of hex digests, so a
parent is the hash of a fixed-width substring, and a node's siblings are the substrings on either side of it. Block
roots are the input nodes of the next tier of blocks. Everything runs as Spark expressions, and no text is shuffled.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    greatest,
    lit,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from shelfsift.functions.binding import let, with_computed_columns
from shelfsift.operators.ordering import OrderedGroups, first_per_group
from shelfsift.operators.skew import (
    find_hot_keys,
    filter_by_keys,
    salted_join,
    salted_join_with_hot_keys,
)
from shelfsift.workspace import (
    create_file,
    get_job_folder,
    read_file,
    stage,
    write_table,
)

_DIGEST_CHARS = 64

# Written last so that a partially written manifest cannot be opened.
_HEADER_FILE = "manifest.json"

_BLOCK_KEY = ["tree", "block"]
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the ``fields`` hashed into a leaf, the column that partitions rows into trees, and the arity.

    A block covers ``arity ** block_levels`` nodes. Digests and proofs do not depend on ``block_levels``.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    tree_by: str = "lang"
    arity: int = 2
    block_levels: int = 6

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError("arity must be at least 2, and block_levels at least 1")

    @property
    def block_nodes(self) -> int:
        """The number of nodes on a full block's lowest level."""
        return self.arity**self.block_levels

    @property
    def spans(self) -> Column:
        """The number of lowest-level nodes covered by one node, for each level below the block root."""
        return lit([self.arity**level for level in range(self.block_levels)])

    def leaf(self) -> Column:
        """Return the row's digest. Each field is serialized as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = [col(f"`{name}`").cast("string") for name in self.fields]
        serialized = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return _hash(*(coalesce(field, lit("-")) for field in serialized))

    def tree(self) -> Column:
        """Return the row's tree key, which is never null and sorts in ``tree_by`` order with nulls first."""
        return coalesce(
            concat(lit("="), col(f"`{self.tree_by}`").cast("string")), lit("")
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus (None if the corpus is empty) and the tables used to build its proofs.

    ``leaves`` holds each document's ``doc_id``, ``leaf``, ``tree`` and ``position``. ``blocks`` holds the lowest tier:
    each block's ``levels``, the proof for its block root (``above``), its ``subroot`` and the ``root``.
    """

    layout: MerkleLayout
    root: str | None
    leaves: DataFrame
    blocks: DataFrame

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each leaf.

        Proofs use the format expected by ``compute_root_from_proof``.
        """
        return _with_proofs(self.leaves, self.blocks, self.layout).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )


def _hash(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def _slice_nodes(level: Column, start: Column, count: Column) -> Column:
    return substring(level, start * _DIGEST_CHARS + 1, count * _DIGEST_CHARS)


def _block_number(position: Column, layout: MerkleLayout) -> Column:
    return call_function("div", position, lit(layout.block_nodes))


def _build_blocks(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Group nodes into blocks and hash each block's ``levels`` bottom-up, stopping if its tree is down to one node."""

    def compute_parent_level(level: Column) -> Column:
        last_index = (octet_length(level) / _DIGEST_CHARS).cast("int") - 1
        group_starts = sequence(lit(0), last_index, lit(layout.arity))
        return concat_ws(
            "",
            transform(
                group_starts,
                lambda start: _hash(_slice_nodes(level, start, lit(layout.arity))),
            ),
        )

    def append_parent_level(levels: Column, _: Column) -> Column:
        return array_append(levels, let(element_at(levels, -1), compute_parent_level))

    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    blocks = nodes.groupBy(
        _block_number(col("position"), layout).alias("block"), "tree", "size"
    ).agg(array(concat_ws("", ordered_digests)).cast("array<string>").alias("levels"))
    active_spans = F.filter(layout.spans, lambda span: col("size") > span)
    return blocks.withColumn(
        "levels", aggregate(active_spans, "levels", append_parent_level)
    )


def _with_proofs(
    nodes: DataFrame,
    blocks: DataFrame,
    layout: MerkleLayout,
    join_fn: Callable = DataFrame.join,
) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` columns to each node, identified by ``tree`` and ``position``."""

    def get_siblings(level: Column, height: Column) -> Column:
        node_index = (col("position") % layout.block_nodes / layout.spans[height]).cast(
            "int"
        )
        left_count = node_index % layout.arity
        left = _slice_nodes(level, node_index - left_count, left_count)
        right = _slice_nodes(level, node_index + 1, layout.arity - 1 - left_count)
        return struct(left.alias("left"), right.alias("right"))

    in_block_proof = transform(
        F.slice("levels", 1, array_size("levels") - 1), get_siblings
    )
    joined = join_fn(
        nodes.withColumn("block", _block_number(col("position"), layout)),
        blocks,
        _BLOCK_KEY,
        "left",
    )
    return with_computed_columns(joined, proof=concat(in_block_proof, "above")).select(
        *nodes.columns, "proof", "subroot", "root"
    )


def _build_trees(
    nodes: DataFrame,
    max_tree_size: int,
    layout: MerkleLayout,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the blocks over ``nodes``, each with the proof for its block root in ``above``.

    ``max_tree_size`` is the node count of the largest tree. Once each tree is reduced to a single node,
    ``add_root_proofs`` adds that node's ``proof``, ``subroot`` and ``root``.
    """
    blocks = stage(_build_blocks(nodes, layout))
    block_roots = blocks.select(
        "tree",
        col("block").alias("position"),
        (_block_number(col("size") - 1, layout) + 1).alias("size"),
        element_at("levels", -1).alias("digest"),
    )
    if max_tree_size <= layout.block_nodes:
        roots_with_proofs = add_root_proofs(block_roots)
    else:
        roots_with_proofs = _with_proofs(
            block_roots,
            _build_trees(
                block_roots,
                -(-max_tree_size // layout.block_nodes),
                layout,
                add_root_proofs,
            ),
            layout,
        )
    block_proofs = roots_with_proofs.select(
        "tree",
        col("position").alias("block"),
        col("proof").alias("above"),
        "subroot",
        "root",
    )
    return blocks.drop("size").join(block_proofs, _BLOCK_KEY)


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``position`` and the ``size`` of its tree, using range partitioning."""
    groups = (
        OrderedGroups.in_ranges(nodes, ["tree"], order_by)
        .numbered("position")
        .overall("size", F.sum, lit(1))
    )
    return groups.rows.withColumn("position", col("position") - 1)


def _max_tree_size(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def _join_subroots(subroots: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Build the top-level tree over the subroots and return each subroot with its inclusion proof."""

    def mark_as_root(root_node: DataFrame) -> DataFrame:
        return root_node.withColumns(
            {
                "proof": array().cast(_PROOF_SCHEMA),
                "subroot": col("digest"),
                "root": col("digest"),
            }
        )

    nodes = stage(
        _with_positions(
            subroots.select(col("tree").alias("name"), lit("").alias("tree"), "digest"),
            ["name"],
        )
    )
    nodes_with_proofs = _with_proofs(
        nodes, _build_trees(nodes, _max_tree_size(nodes), layout, mark_as_root), layout
    )
    return nodes_with_proofs.withColumns(
        {"tree": col("name"), "position": lit(0).cast("long"), "subroot": col("digest")}
    )


def write_manifest(
    docs: DataFrame, path: str | None = None, layout: MerkleLayout = MerkleLayout()
) -> Manifest:
    """Write a corpus manifest to the new directory ``path``, which defaults to one under the shared folder.

    Each tree's leaves are sorted by ascending ``doc_id``. Every ``arity`` consecutive nodes (possibly fewer in the last
    group) are replaced by the SHA-256 of their hex digests until one node remains. Subroots are combined the same
    way, in UTF-8 byte order of their tree keys.

    Every row becomes a leaf, including duplicates. Null ids sort first, and rows sharing an id are ordered by digest.
    Null and empty values hash differently, and rows with a null ``tree_by`` form the first tree. Texts are never
    truncated, other columns are not read, and empty input produces a manifest with no root.
    """
    spark = docs.sparkSession
    path = path or get_job_folder(spark, None, "manifest")
    digests = stage(
        docs.select(
            col("doc_id").cast("long"),
            layout.leaf().alias("leaf"),
            layout.tree().alias("tree"),
        )
    )
    leaves = write_table(_with_positions(digests, ["doc_id", "leaf"]), f"{path}/leaves")
    nodes = leaves.withColumnRenamed("leaf", "digest")
    blocks = _build_trees(
        nodes,
        _max_tree_size(leaves),
        layout,
        lambda subroots: _join_subroots(subroots, layout),
    )
    root_row = write_table(blocks, f"{path}/blocks").select("root").first()
    create_file(
        spark,
        f"{path}/{_HEADER_FILE}",
        json.dumps({"root": root_row and root_row[0], **asdict(layout)}),
    )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by ``write_manifest``."""
    header = json.loads(read_file(spark, f"{path}/{_HEADER_FILE}"))
    root = header.pop("root")
    schemas = {
        "leaves": "doc_id long, leaf string, tree string, position long",
        "blocks": f"tree string, block long, levels array<string>, above {_PROOF_SCHEMA}, subroot string, root string",
    }
    tables = {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in schemas.items()
    }
    return Manifest(MerkleLayout(**header), root, **tables)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, which lists the ``left`` and ``right`` siblings at each level."""
    return aggregate(
        proof, leaf, lambda node, step: _hash(step["left"], node, step["right"])
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all siblings in a proof, concatenated level by level from left to right."""
    return _hash(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        )
    )


def _id_key() -> Column:
    # Wrap the id in a struct to make the join key null-safe.
    return struct(col("doc_id").cast("long").alias("doc_id")).alias("id")


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a full or partial copy of a corpus against its manifest.

    For each row, returns ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof`` for that id;
    ``folded_root``, recomputed from the row's own digest and that proof; and ``verified``, true if it equals the root.
    If an id has several leaves, the first one matching the row's digest is used, falling back to the id's first leaf.
    Rows whose id is not in the manifest get nulls and fail verification. Only digests are shuffled; proofs are
    extracted from their blocks after the join.
    """
    layout = manifest.layout
    location_columns = ["tree", "position"]
    doc_digests = stage(docs.select(_id_key(), layout.leaf().alias("found")))
    manifest_leaves = manifest.leaves.select(
        _id_key(),
        col("leaf").alias("found"),
        struct(*location_columns, "leaf").alias("entry"),
    )
    matched = doc_digests
    hot_keys = find_hot_keys(doc_digests, ["id"])
    for match_column, join_keys in (("equal", ["id", "found"]), ("first", ["id"])):
        entries = first_per_group(manifest_leaves, join_keys, ["entry"]).select(
            *join_keys, col("entry").alias(match_column)
        )
        matched = salted_join_with_hot_keys(
            matched, entries, join_keys, "left", hot_keys
        )
    resolved = stage(
        matched.select("id.doc_id", "found", coalesce("equal", "first").alias("entry"))
    )
    docs_with_proofs = _with_proofs(
        resolved.select("doc_id", "found", "entry.*"),
        manifest.blocks,
        layout,
        salted_join,
    )
    docs_with_roots = with_computed_columns(
        docs_with_proofs,
        folded_root=compute_root_from_proof(col("found"), col("proof")),
    )
    is_verified = coalesce(col("folded_root") == lit(manifest.root), lit(False))
    return docs_with_roots.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        is_verified.alias("verified"),
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for each manifest leaf whose id is missing from ``docs``."""
    manifest_leaves = manifest.leaves.select(_id_key(), "doc_id", "leaf")
    return salted_join(
        manifest_leaves, docs.select(_id_key()).distinct(), ["id"], "left_anti"
    ).drop("id")


def find_changed_documents(before: Manifest, after: Manifest) -> DataFrame:
    """Diff two releases using only their manifests, returning each changed ``doc_id`` and its ``change`` type.

    ``leaves_removed`` and ``leaves_added`` count the id's rows found only in ``before`` and only in ``after``.
    ``change`` is 'removed' or 'added' if only that count is non-zero, and 'altered' otherwise. A null id is treated
    like any other id, and duplicate rows are counted individually.

    Blocks with the same position and content in both releases are skipped. Appends and updates therefore compare
    only the affected blocks, while a deletion also requires comparing all later blocks in its tree.
    """
    if (
        list(before.layout.fields) != list(after.layout.fields)
        or "doc_id" not in after.layout.fields
    ):
        raise ValueError(
            "Both manifests' leaves must cover the same fields, doc_id among them"
        )
    releases = {-1: before, 1: after}
    block_hashes = {
        sign: stage(
            release.blocks.select(*_BLOCK_KEY, _hash(col("levels")[0]).alias("content"))
        )
        for sign, release in releases.items()
    }

    def get_changed_block_leaves(sign: int) -> DataFrame:
        changed_blocks = block_hashes[sign].join(
            block_hashes[-sign], [*_BLOCK_KEY, "content"], "left_anti"
        )
        leaves = releases[sign].leaves.withColumn(
            "block", _block_number(col("position"), releases[sign].layout)
        )
        return filter_by_keys(leaves, changed_blocks, _BLOCK_KEY).select(
            "doc_id", "leaf", lit(sign).alias("gain")
        )

    candidate_leaves = get_changed_block_leaves(-1).union(get_changed_block_leaves(1))
    delta = col("gain")
    net_changes = (
        candidate_leaves.groupBy("doc_id", "leaf")
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
    )
    removed_count, added_count = (
        F.sum(greatest(sign * delta, lit(0))) for sign in releases
    )
    change_type = (
        when(added_count == 0, "removed")
        .when(removed_count == 0, "added")
        .otherwise("altered")
    )
    return net_changes.groupBy("doc_id").agg(
        change_type.alias("change"),
        removed_count.alias("leaves_removed"),
        added_count.alias("leaves_added"),
    )
