"""Merkle manifest of a corpus, for verifying any document against a single root hash.

Each document is a leaf. The leaves of each language, ordered by id, form a tree whose root is that
language's subroot, and the subroots form a top-level tree. Until a level has only one node, each
group of `arity` consecutive nodes is hashed into a parent, including a final partial group.

Nodes are not stored as individual rows. Each level is split into aligned blocks, and a block stores
each of its levels as one string of concatenated hex digests. A parent is the hash of a substring,
and a node's siblings are the substrings on either side of it. The block roots are the input nodes
for the next tier of blocks. As a result, seven binary levels cost one shuffle, no task sees more
than a block of a large language, and a document's proof is only extracted after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.algorithms import running_totals
from lapledger.storage import (
    get_current_build_path,
    ensure_checkpoint_dir,
    publish_version,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEX_DIGITS = 64
_PROOF_TYPE = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class MerkleTreeShape:
    """The number of children per parent (`arity`) and of levels per block (`block_levels`).

    `block_levels` does not affect any digest. Each block of `arity ** block_levels` nodes is
    stored as one row.
    """

    arity: int = 2
    block_levels: int = 7

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError("arity must be at least 2, and block_levels at least 1")

    @property
    def block_nodes(self) -> int:
        """The number of nodes on the bottom level of a full block."""
        return self.arity**self.block_levels

    def spans(self) -> Column:
        """Return the number of bottom-level nodes under one node, for each level of a block."""
        return F.lit([self.arity**level for level in range(self.block_levels)])


@dataclass(frozen=True)
class Manifest:
    """The `leaves` with their positions, and the bottom-tier `blocks` with proofs of their roots.

    Storage is about three digests per document, regardless of tree depth.
    """

    leaves: DataFrame
    blocks: DataFrame
    fields: Sequence[str]
    shape: MerkleTreeShape

    def root(self) -> str | None:
        """Return the Merkle root of the corpus, or None if the corpus is empty."""
        row = self.blocks.select("root").first()
        return row and row.root

    def proofs(self) -> DataFrame:
        """Return each document's `doc_id`, `lang`, `leaf`, `subroot`, `root` and `proof`.

        A proof lists the `left` and `right` siblings at each level, from the leaf to the root.
        """
        leaf_proofs = _with_proofs(self.leaves, self.blocks, self.shape)
        return leaf_proofs.select("doc_id", "lang", "leaf", "subroot", "root", "proof")

    def write(self, output: str) -> None:
        """Publish the manifest as the latest build of `output`."""
        spark = self.leaves.sparkSession
        with publish_version(spark, output) as build_path:
            self.leaves.write.parquet(f"{build_path}/leaves")
            self.blocks.write.parquet(f"{build_path}/blocks")
            spark.range(1, numPartitions=1).select(
                F.lit(list(self.fields)).alias("fields"),
                F.lit(self.shape.arity).alias("arity"),
                F.lit(self.shape.block_levels).alias("block_levels"),
            ).write.parquet(f"{build_path}/parameters")

    @classmethod
    def read(cls, spark: SparkSession, output: str) -> Manifest:
        """Load the latest manifest published to `output`."""
        build_path = get_current_build_path(spark, output)
        fields, *shape_args = spark.read.parquet(f"{build_path}/parameters").first()
        leaves, blocks = (
            spark.read.parquet(f"{build_path}/{name}") for name in ("leaves", "blocks")
        )
        return cls(leaves, blocks, fields, MerkleTreeShape(*shape_args))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> Manifest:
    """Build a manifest over the `fields` of `docs`, with one tree per `lang`.

    Languages are sorted in byte order and leaves by `doc_id`, both with nulls first. Every row
    becomes a leaf, including duplicates, and ties on id are broken by digest. Texts are hashed in
    full before any shuffle, and null hashes differently from an empty string. Other columns are
    ignored, and empty input produces a manifest with no leaves.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Build a non-null key. The prefix distinguishes an empty language from a null one.
    tree_key = (
        F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).cast("binary").alias("tree")
    )
    hashed_docs = docs.select(
        tree_key, "doc_id", "lang", leaf_digest(fields).alias("leaf")
    ).checkpoint()
    leaves = _with_positions(hashed_docs, ["doc_id", "leaf"])
    blocks = _build_blocks(
        leaves.withColumnRenamed("leaf", "node"), shape, partial(_build_top_tree, shape)
    )
    return Manifest(leaves, blocks, tuple(fields), shape)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify `docs` against each leaf of `manifest`, trusting only the root hash.

    Returns the columns of `Manifest.proofs` plus `folded_root`, the root recomputed from the
    current document and its proof, and `verified`, which is true if that equals the manifest root.
    A missing document has a null `folded_root` and fails verification. When rows share an id,
    including null, a leaf is checked against the row that matches it, falling back to the row with
    the lowest digest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Wrap the id in a struct to make the joins null-safe.
    join_key = F.struct("doc_id").alias("identity")
    current_digests = docs.select(
        join_key, leaf_digest(manifest.fields).alias("leaf")
    ).checkpoint()
    distinct_digests = current_digests.distinct().withColumn("intact", F.col("leaf"))
    fallback_digests = current_digests.groupBy("identity").agg(
        F.min("leaf").alias("namesake")
    )
    joined_leaves = (
        manifest.leaves.select("*", join_key)
        .join(distinct_digests, ["identity", "leaf"], "left")
        .join(fallback_digests, "identity", "left")
        .select(
            *manifest.leaves.columns, F.coalesce("intact", "namesake").alias("current")
        )
    )
    return (
        _with_proofs(joined_leaves, manifest.blocks, manifest.shape)
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("current"), F.col("proof"))
        )
        .select("doc_id", "lang", "leaf", "subroot", "root", "proof", "folded_root")
        .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
    )


def find_unlisted_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the distinct `doc_id` and `leaf` of rows added or modified since the manifest build."""
    current_digests = docs.select(
        "doc_id", leaf_digest(manifest.fields).alias("leaf")
    ).distinct()
    manifest_digests = manifest.leaves.select("leaf").distinct()
    return current_digests.join(manifest_digests, "leaf", "left_anti").select(
        "doc_id", "leaf"
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row with SHA-256, encoding each field as "<byte length>:<text>", or "-" if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from `leaf` and its inclusion `proof`."""
    return F.reduce(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in `proof`, concatenated level by level from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step.left, step.right)), ""
        ),
        256,
    )


def _with_positions(nodes: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `position` in its `tree` and the `size` of that level."""
    numbered_nodes = running_totals(nodes, ["tree"], order_cols, nth=F.lit(1))
    position_cols = (F.col("nth") - 1).alias("position"), F.col("final_nth").alias(
        "size"
    )
    return numbered_nodes.select(*nodes.columns, *position_cols).checkpoint()


def _build_blocks(
    nodes: DataFrame,
    shape: MerkleTreeShape,
    add_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build blocks from numbered `nodes`, with `levels`, the proof `above`, `subroot` and `root`.

    `add_root_proofs` takes the root node of each tree and adds its `proof`, `subroot` and `root`.
    """
    group_width = shape.arity * _HEX_DIGITS

    def add_parent_level(levels: Column, _: Column) -> Column:
        level = F.element_at(levels, -1)
        starts = F.sequence(F.lit(1), F.length(level), F.lit(group_width))
        parents = F.transform(
            starts, lambda start: F.sha2(F.substring(level, start, group_width), 256)
        )
        return F.array_append(levels, F.array_join(parents, ""))

    bottom_level = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "node"))).node, ""
    )
    # Keep hashing while the tree has multiple nodes on a level, even if this block has only one.
    spans_to_hash = F.filter(shape.spans(), lambda span: span < F.col("size"))
    blocks = (
        nodes.groupBy(
            "tree", "size", _block_index(F.col("position"), shape).alias("block")
        )
        .agg(bottom_level.alias("lowest"))
        .withColumn(
            "levels", F.reduce(spans_to_hash, F.array("lowest"), add_parent_level)
        )
        .drop("lowest")
        .checkpoint()
    )
    block_roots = blocks.select(
        "tree",
        F.col("block").alias("position"),
        (_block_index(F.col("size") - 1, shape) + 1).alias("size"),
        F.element_at("levels", -1).alias("node"),
    )
    if block_roots.filter(F.col("size") > 1).isEmpty():
        root_proofs = add_root_proofs(block_roots)
    else:
        root_proofs = _with_proofs(
            block_roots, _build_blocks(block_roots, shape, add_root_proofs), shape
        )
    block_proofs = root_proofs.withColumnsRenamed(
        {"position": "block", "proof": "above"}
    )
    return blocks.join(block_proofs.hint("merge"), ["tree", "block"]).select(
        "tree", "block", "levels", "above", "subroot", "root"
    )


def _build_top_tree(shape: MerkleTreeShape, tops: DataFrame) -> DataFrame:
    """Build the top-level tree over the subroots in `tops` and return each subroot's proof."""

    def mark_as_root(root_df: DataFrame) -> DataFrame:
        empty_proof = F.array().cast(_PROOF_TYPE)
        return root_df.withColumns(
            {"proof": empty_proof, "subroot": root_df.node, "root": root_df.node}
        )

    subroots = tops.select(
        F.lit(b"").alias("tree"), F.col("tree").alias("member"), "node"
    )
    nodes = _with_positions(subroots, ["member"])
    return _with_proofs(nodes, _build_blocks(nodes, shape, mark_as_root), shape).select(
        F.col("member").alias("tree"),
        F.lit(0).cast("long").alias("position"),
        "proof",
        F.col("node").alias("subroot"),
        "root",
    )


def _with_proofs(
    nodes: DataFrame, blocks: DataFrame, shape: MerkleTreeShape
) -> DataFrame:
    """Add the `proof`, `subroot` and `root` to rows that have a `tree` and a `position`."""

    def get_siblings(level: Column, height: Column) -> Column:
        node_index = F.floor(
            F.col("position") % shape.block_nodes / shape.spans()[height]
        )
        num_left = node_index % shape.arity

        def slice_digests(start: Column, count: Column) -> Column:
            return F.substring(level, start * _HEX_DIGITS + 1, count * _HEX_DIGITS)

        left = slice_digests(node_index - num_left, num_left)
        right = slice_digests(node_index + 1, shape.arity - 1 - num_left)
        return F.struct(left.alias("left"), right.alias("right"))

    in_block_proof = F.transform(
        F.slice("levels", 1, F.size("levels") - 1), get_siblings
    )
    return (
        nodes.withColumn("block", _block_index(F.col("position"), shape))
        .join(blocks.hint("merge"), ["tree", "block"])
        .select(
            *nodes.columns,
            F.concat(in_block_proof, "above").alias("proof"),
            "subroot",
            "root",
        )
    )


def _block_index(position: Column, shape: MerkleTreeShape) -> Column:
    return F.call_function("div", position, F.lit(shape.block_nodes))
