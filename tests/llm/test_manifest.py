"""The manifest's digests against a plain recursive tree. All documents are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest

from pyspark.sql import functions as F

from tarmac.llm.manifest import dataset_manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars, _ = row
    values = ["-" if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    raw = (doc_id, source, lang, n_chars, text)
    return digest(*("-" if r is None else f"{len(v.encode())}:{v}" for r, v in zip(raw, values)))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for every leaf the digests left and right of its way up."""
    proofs, holders = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for held in holders[k]:
                    proofs[held].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        nodes = [digest(*nodes[run[0]:run[-1] + 1]) for run in runs]
        holders = [[held for k in run for held in holders[k]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"one": 1}, {"b": 4097, None: 1, "é": 17, "a": 300, "": 2}, {str(k): 1 + k % 3 for k in range(40)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 7
            text = [f"Text {number} é", "", None, "small"][number % 4]
            rows.append((number, text, None if number % 5 else "en", source, number % 9, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")
    presented = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in dataset_manifest(docs.repartition(4).withColumn("now", presented), "now").collect()}
    assert len(found) == len(rows)
    groups = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sizes}
    ordered = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf(r, r[1]) for r in groups[s]]) for s in ordered}
    root, above = tree([below[s][0] for s in ordered])
    for s, top in zip(ordered, above):
        for row, proof in zip(groups[s], below[s][1]):
            got, proof = found[row[0]], proof + top
            text = row[1]
            if text is not None and row[0] % 3 == 0:
                text = text.lower()
            folded = leaf(row, text)
            for left, right in proof:
                folded = digest(left, folded, right)
            assert (got.leaf, got.subroot, got.root) == (leaf(row, row[1]), below[s][0], root)
            assert got.proof_sha256 == digest(*(side for pair in proof for side in pair))
            assert (got.folded_root, got.verified) == (folded, folded == root)
            assert got.verified == (text == row[1])


def test_null_and_repeated_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(None, "A", None, None, None), (None, "A", None, None, None), (3, "b", "en", "s", 1), (3, "c", "en", "s", 1)]
    found = dataset_manifest(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 4 and len({r.root for r in found}) == 1
    assert dataset_manifest(spark.createDataFrame([], schema)).count() == 0
