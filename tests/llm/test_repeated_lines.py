"""Removal of repeated lines against a plain count over all texts."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from beaconlake.llm import jobs
from beaconlake.llm.line_dedup import seen_twice, without_repeated_lines
from tests.llm.rows import CLASHES, SCHEMA, documents, prose

SPACE = " \t\n\v\f\r"
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, min_documents, min_chars=1):
    """(key, kept text, lines, dropped lines) of each (key, text)."""
    split = [(k, (t or "").split("\n")) for k, t in rows]
    name = lambda line: line.strip(SPACE).translate(UPPER)
    counts = Counter(k for _, lines in split for k in {name(line) for line in lines})
    out = []
    for k, lines in split:
        stay = [x for x in lines if len(name(x)) < min_chars or counts[name(x)] < min_documents]
        out.append((k, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return Counter(out)


@pytest.fixture(scope="module")
def shared(spark):
    """Documents with lines of their own and, in some, shared ones: in other case, blank, repeated within a text."""
    rows = []
    for i in range(60):
        lines = [prose(i, 12), " Subscribe NOW \t" if i % 2 else "subscribe now", "", prose(i % 7, 9)]
        lines += ["once more\x1c", "É "] * (i % 5) + ["only two"] * (i < 2) + ["9 texts"] * (i < 9)
        rows.append((i, "\n".join(lines), "en", "src", 1))
    return spark.createDataFrame(rows + documents(), SCHEMA).repartition(7)


@pytest.mark.parametrize("broadcast_lines", [1000, 0])
@pytest.mark.parametrize("min_documents,min_chars", [(10, 1), (2, 1), (5, 9)])
def test_equals_a_plain_count(shared, broadcast_lines, min_documents, min_chars):
    out = without_repeated_lines(shared, min_documents=min_documents, min_chars=min_chars, broadcast_lines=broadcast_lines)
    got = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect())
    assert got == plain([(r.doc_id, r.text) for r in shared.collect()], min_documents, min_chars)
    assert sum(n for *_, n in got) > 0


@pytest.mark.parametrize("broadcast_lines", [1000, 0])
def test_the_first_document_keeps_the_first_occurrence(spark, broadcast_lines):
    rows = [(3, "x\nA\na "), (1, "a\nb\na"), (2, "A"), (None, "a\nb")]
    out = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=2, keep_first=True,
                                 broadcast_lines=broadcast_lines)
    assert {(r.doc_id, r.text, r.n_dropped) for r in out.collect()} == {(3, "x", 2), (1, "a\nb", 1), (2, "", 1), (None, "", 2)}


def test_other_columns_and_empty_tables(shared):
    clashing = shared.withColumns({c: F.lit(v) for c, v in CLASHES.items()} | {"n_lines": F.lit("x"), "line": F.lit("y"), "key": F.lit("z")})
    out = without_repeated_lines(clashing)
    assert out.count() == shared.count() and out.columns == [c for c in clashing.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert without_repeated_lines(shared.limit(0)).count() == 0


def test_the_filter_suspects_few_lines_that_are_unique(spark):
    docs = spark.createDataFrame([(i, f"line {i}\nshared {i % 500}") for i in range(20_000)], "doc_id long, text string")
    bitmap = seen_twice(docs.repartition(6))
    assert sum(bin(b).count("1") for b in bitmap.tobytes()) < 20_000


def test_job_over_a_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in jobs.table(spark, sf001, "documents").collect()]
    want = Counter((k, n, d, hashlib.sha256(t.encode()).hexdigest()) for k, t, n, d in plain(docs, 10).elements())
    out = jobs.lines_without_repeats(spark, sf001)
    assert out.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"] and Counter(map(tuple, out.collect())) == want
