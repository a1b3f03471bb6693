"""Test Merkle manifests against reference trees built node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lapledger.llm import manifest
from lapledger.llm.manifest import (
    Manifest,
    MerkleTreeShape,
    build_manifest,
    verify_documents,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars):
    fields = (doc_id, source, lang, n_chars, text)
    return sha256("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


def compute_merkle_root_and_proof(nodes, index, arity):
    """Return the Merkle root of `nodes` and the sibling hashes on the path from `index` to it."""
    siblings = []
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        index, offset = divmod(index, arity)
        siblings += groups[index][:offset] + groups[index][offset + 1 :]
        nodes = list(map(sha256, groups))
    return nodes[0], siblings


def build_reference_manifest(rows, arity=2):
    """Return the document ID, leaf hash, subroot, root and proof digest for each row."""
    leaves_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], compute_leaf_hash(*row))
    ):
        leaves_by_lang[row[2]].append((row[0], compute_leaf_hash(*row)))
    langs = sorted(
        leaves_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subroots = [
        compute_merkle_root_and_proof(
            [leaf for _, leaf in leaves_by_lang[lang]], 0, arity
        )[0]
        for lang in langs
    ]
    entries = []
    for lang_index, lang in enumerate(langs):
        root, subroot_proof = compute_merkle_root_and_proof(subroots, lang_index, arity)
        for leaf_index, (doc_id, leaf) in enumerate(leaves_by_lang[lang]):
            subroot, leaf_proof = compute_merkle_root_and_proof(
                [leaf for _, leaf in leaves_by_lang[lang]], leaf_index, arity
            )
            entries.append(
                (doc_id, leaf, subroot, root, sha256(leaf_proof + subroot_proof))
            )
    return entries


def collect_proof_digests(proofs_df):
    columns = [
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")),
    ]
    return collect_sorted_rows(proofs_df.select(*columns))


@pytest.fixture(scope="module")
def odd_manifest(spark, odd_docs, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    build_manifest(odd_docs).write(manifest_dir)
    return Manifest.read(spark, manifest_dir)


@pytest.mark.parametrize(
    "shape", [MerkleTreeShape(2, 2), MerkleTreeShape(3, 2)], ids=["binary", "ternary"]
)
def test_manifest_matches_reference_for_any_block_size(spark, shape):
    # The last two languages sort in opposite orders in UTF-8 and UTF-16.
    doc_counts = {None: 1, "": 2, "a": 4, "b": 5, "B": 9, "c": 16, "🏁": 17, "￠": 37}
    langs = [lang for lang, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n * 37 % 91 - 40, f"text {n}", lang, "web", n) for n, lang in enumerate(langs)
    ]
    docs = documents(spark, rows)

    verification_df = verify_documents(docs, build_manifest(docs, shape=shape))

    assert_same_rows(
        collect_proof_digests(verification_df.filter("verified")),
        build_reference_manifest(rows, shape.arity),
    )


def test_every_edge_case_row_has_valid_proof(odd_docs, odd_manifest):
    expected = build_reference_manifest(EDGE_CASE_ROWS)

    assert_same_rows(collect_proof_digests(odd_manifest.proofs()), expected)
    assert odd_manifest.root() == expected[0][3]
    assert verify_documents(odd_docs, odd_manifest).filter("verified").count() == len(
        EDGE_CASE_ROWS
    )


def test_detects_modified_missing_and_added_documents(spark, odd_manifest):
    rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (1, 4, 9) and row[:2] != (None, "One")
    ]
    rows += [
        (1, ""),
        (9, EDGE_CASE_ROWS[-1][1] + "!", *EDGE_CASE_ROWS[-1][2:]),
        (77, "New"),
    ]
    docs = documents(spark, rows)

    failed_df = verify_documents(docs, odd_manifest).filter(~F.col("verified"))

    failures = collect_sorted_rows(
        failed_df.select("doc_id", F.col("folded_root").isNull())
    )
    assert failures == [(1, False), (4, True), (9, False), (None, False)]
    assert collect_sorted_rows(
        manifest.find_unlisted_documents(docs, odd_manifest), "doc_id"
    ) == [(1,), (9,), (77,)]


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_input(spark, no_docs):
    leaf = compute_leaf_hash(*EDGE_CASE_ROWS[3])

    single_doc_manifest = build_manifest(documents(spark, EDGE_CASE_ROWS[3:4]))
    empty_manifest = build_manifest(no_docs)

    assert collect_proof_digests(single_doc_manifest.proofs()) == [
        (4, leaf, leaf, leaf, sha256([]))
    ]
    assert (
        empty_manifest.root() is None
        and collect_sorted_rows(verify_documents(no_docs, empty_manifest)) == []
    )
