"""The manifest against a plain recursive tree."""

import binascii
import hashlib

import pytest
from pyspark.sql import functions as F

from beaconlake.llm import jobs, merkle_manifest as mm
from tests.llm.rows import CLASHES, SCHEMA, documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and the siblings before and after each leaf, level by level."""
    paths, nodes, places = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            start = place - place % 8
            path.append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 8])))
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], paths


def plain(rows):
    """{leaf number: (subroot, root, path)} of (lang, key, leaf) rows in order."""
    langs = sorted({r[0] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([r[2] for r in rows if r[0] == x]) for x in langs}
    root, tops = tree([trees[x][0] for x in langs])
    out, seen = [], dict.fromkeys(langs, 0)
    for lang, *_ in rows:
        out.append((trees[lang][0], root, trees[lang][1][seen[lang]] + tops[langs.index(lang)]))
        seen[lang] += 1
    return out


@pytest.mark.parametrize("levels,sizes", [(1, [1, 2, 8, 9, 64, 65, 700]), (2, [600, 513, 7]), (4, [4097, 8])])
def test_equals_a_plain_tree(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(mm, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(mm, "BLOCK", 8 ** levels)
    rows = [(f"l{n}" if n > 1 else None, i, sha(str(n), str(i))) for n in sizes for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").repartition(5)
    got = {(r.leaf): r for r in mm.merkle_manifest(df, proofs=True).collect()}
    assert len(got) == len(rows)
    for (_, key, leaf), (subroot, root, path) in zip(rows, plain(rows)):
        row = got[leaf]
        assert (row.doc_id, row.subroot, row.root, row.folded_root, row.verified) == (key, subroot, root, root, True)
        assert [tuple(step) for step in row.proof] == path and mm.fold(leaf, row.proof) == root
        assert row.proof_sha256 == sha(*(s for step in path for s in step))


def test_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumns({c: F.lit(v) for c, v in CLASHES.items()} | {"tree": F.lit(1)})
    leaves = docs.withColumn("leaf", mm.leaf_digest("doc_id", "lang", "text"))
    out = mm.merkle_manifest(leaves).collect()
    assert len(out) == docs.count() and all(r.verified for r in out) and len({r.root for r in out}) == 1
    assert mm.merkle_manifest(leaves.limit(0)).count() == 0


def test_job_over_a_table(spark, sf001):
    docs = sorted(jobs.table(spark, sf001, "documents").collect(), key=lambda r: r.doc_id)
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(value, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    want = {}
    for r, (subroot, root, path) in zip(docs, plain([(r.lang, r.doc_id, leaf(r, r.text)) for r in docs])):
        third = binascii.crc32(str(r.doc_id).encode()) % 3 == 0 and r.text is not None
        folded = mm.fold(leaf(r, r.text.encode().lower().decode() if third else r.text), path)
        want[r.doc_id] = (leaf(r, r.text), subroot, root, sha(*(s for step in path for s in step)), folded, folded == root)
    out = jobs.document_manifest(spark, sf001)
    assert out.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == want
    assert not all(v[-1] for v in want.values())
