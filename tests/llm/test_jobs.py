"""Corpus jobs over whole tables against plain versions of what they return."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from beaconlake.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text for r in jobs.table(spark, sf001, "documents").select("doc_id", "text").collect()}


def in_part(doc_id: int, parts: int, part: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_quality_rules(spark, sf001, texts):
    out = jobs.document_quality_rules(spark, sf001)
    assert out.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = out.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(r)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_documents_that_hold_an_item_word_for_word_are_found(spark, sf001, texts):
    items = [" ".join(WORD.findall(r.text.lower())) for r in jobs.table(spark, sf001, "benchmark").collect() if r.text]
    holding = {i for i, t in texts.items() if t and any(item in " ".join(WORD.findall(t.lower())) for item in items)}
    assert holding <= {r.doc_id for r in jobs.benchmark_leaks(spark, sf001).collect()}


def test_mix_spends_its_budget(spark, sf001, texts):
    rows = jobs.source_mix(spark, sf001).collect()
    drawn = Counter((r.doc_id, r.epoch) for r in rows)
    longest = max(r.n_tokens for r in rows)
    leaves = {(r.domain, r.lang, r.source): r.leaf_budget for r in rows}
    spent = Counter()
    for r in rows:
        spent[r.domain, r.lang, r.source] += r.n_tokens
    assert max(drawn.values()) == 1
    assert all(budget - 1e-6 <= spent[leaf] < budget + longest for leaf, budget in leaves.items())
    total = sum(len(WORD.findall(t or "")) for t in texts.values())
    assert sum(leaves.values()) == pytest.approx(0.9 * total, rel=0.01)


def test_shards_are_gapless_and_even(spark, sf001, texts):
    rows = jobs.document_shards(spark, sf001).collect()
    slots = {}
    for r in rows:
        content = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(content) + 8, zlib.crc32(content), "rows", None)
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(24)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_copies_by_all_pairs(spark, sf001, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    smallest = {}
    for first in sorted(prints):
        open_ = [] if first in smallest else [first]
        while open_:
            at = open_.pop()
            smallest[at] = first
            near = [d for d in prints if d not in smallest and (prints[at] ^ prints[d]).bit_count() <= 2]
            smallest |= dict.fromkeys(near, first)
            open_ += near
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.simhash_components(spark, sf001).collect()}
    assert got == {d: (f"{p:016x}", smallest[d]) for d, p in prints.items()}


def test_tokens_equal_the_library(spark, sf001, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    for r in jobs.document_tokens(spark, sf001).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(r)[1:] == (len(text.encode()), n, n > 1024)


def test_archived_pages(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in jobs.table(spark, sf001, "pages").collect()}
    latest = {}
    for page_id, html in pages.items():
        latest[html] = max(page_id, latest.get(html, page_id))
    rows = jobs.archived_pages(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        html = pages[r.page_id]
        older = len(html) >= 1000 and latest[html] != r.page_id
        assert tuple(r)[1:] == (len(html), hashlib.sha1(html).hexdigest(), "revisit" if older else "response",
                                latest[html] if older else None)


def test_learned_scores_on_held_out_documents(spark, sf001, texts):
    docs = {r.doc_id: r.lang for r in jobs.table(spark, sf001, "documents").collect()}
    spoken = jobs.document_languages(spark, sf001).collect()
    assert all(r.held_out == in_part(r.doc_id, 3, 1) and 0 <= r.score <= 1 for r in spoken) and len(spoken) == len(docs)
    unseen = [r for r in spoken if r.held_out and docs[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == docs[r.doc_id] for r in unseen) >= 0.95 * len(unseen)

    labels = {r.doc_id: r.quality for r in jobs.table(spark, sf001, "labels").collect()}
    judged = jobs.document_quality_scores(spark, sf001).collect()
    assert all(r.held_out == in_part(r.doc_id, 5, 0) and r.predicted == (r.score >= 0.3) for r in judged)
    unseen = [r for r in judged if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) == len(docs) and sum(r.predicted == labels[r.doc_id] for r in unseen) >= 0.8 * len(unseen)

    likely = jobs.document_likelihoods(spark, sf001)
    assert likely.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = likely.collect()
    training = sum(len(WORD.findall(t or "")) + 1 for d, t in texts.items() if not in_part(d, 7, 2))
    assert len(rows) == len(docs) and {r.train_tokens for r in rows} == {training}
    assert all(r.held_out == in_part(r.doc_id, 7, 2) and r.n_tokens == len(WORD.findall(texts[r.doc_id] or "")) + 1 for r in rows)
