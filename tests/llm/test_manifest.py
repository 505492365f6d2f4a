"""Merkle manifests against trees built by hand in plain Python, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from shelfspark.llm.manifest import fold, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string, n_now long"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_equals_trees_built_by_hand(spark):
    """Trees of one leaf, of a full superblock and of several tiers; null, empty and repeated rows; taken column names."""
    rows = []
    for lang, n in ((None, 3), ("", 1), ("de", 4), ("en", 83), ("fr", 17), ("é", 5)):
        rows += [(1000 * len(rows) + i, None if i % 5 == 1 else "s", lang, None if i % 7 == 3 else i, "é" * i, "x", "y", i + (i == 2)) for i in range(n)]
    rows += [(None, "s", "de", 1, None, "x", "y", 1), rows[-1], rows[-1]]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA), now={"n_chars": "n_now"}, levels=2).collect()
    assert len(got) == len(rows)

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, x or ""))
    subroot = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0]))
        subroot[lang] = root_of([leaf(*r[:5]) for r in own])
    root = root_of([subroot[x] for x in langs])
    row_of = {leaf(*r[:5]): r for r in rows}
    for g in got:
        r = row_of[g.leaf]
        assert (g.doc_id, g.subroot, g.root) == (r[0], subroot[r[2]], root)
        assert fold(g.leaf, g.proof) == root
        changed = fold(leaf(*r[:3], r[7], r[4]), g.proof)
        assert g.folded_root == changed and g.verified == (changed == root) == (r[3] == r[7])


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "s", "en", 1, "t", "", "", 1)], SCHEMA)
    (got,) = merkle_manifest(one).collect()
    assert got.leaf == got.subroot == got.root and got.proof == [] and got.verified
    assert merkle_manifest(one.filter(F.lit(False))).count() == 0
