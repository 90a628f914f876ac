"""Corpus operators against plain versions of what they compute, over odd rows too."""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from beaconlake.llm import hidden_markov as hmm
from beaconlake.llm.compression_quality import compression_quality, measure
from beaconlake.llm.hidden_markov import sequence_scores
from beaconlake.llm.language_spans import language_spans
from beaconlake.llm.quality_classifier import quality_scores
from beaconlake.llm.sharding import ring_shards
from beaconlake.llm.simhash_links import fingerprint_links, simhash_groups
from beaconlake.llm.source_mixing import leaf_budgets, mix_sources
from beaconlake.llm.template_decontamination import leaked_items, without_leaks
from beaconlake.llm.token_counts import count_tokens
from beaconlake.llm.web_archives import DICTIONARY_FRAME, read_archives, read_frames, read_record, record, write_archives
from tests.llm.rows import CLASHES, SCHEMA, documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


OPERATORS = {
    "quality": lambda d, s: compression_quality(d),
    "mixing": lambda d, s: mix_sources(d, {"lang": F.col("lang"), "source": F.col("source")}, {}),
    "shards": lambda d, s: ring_shards(d, 4),
    "simhash": lambda d, s: simhash_groups(d),
    "tokens": lambda d, s: count_tokens(d, tokenizer()),
    "leaks": lambda d, s: without_leaks(d, s.createDataFrame([(1, prose(5, 30))], "item_id long, text string")),
    "languages": lambda d, s: language_spans(d, d),
    "classifier": lambda d, s: quality_scores(d, d.select("doc_id", (F.col("lang") == "en").cast("int").alias("quality"))),
    "markov": lambda d, s: sequence_scores(d, d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_clashing_names_and_empty_tables(spark, docs, name):
    clashing = docs.withColumns({c: F.lit(v) for c, v in CLASHES.items()})
    rows = OPERATORS[name](clashing, spark).count()
    assert rows == docs.count() if name not in ("mixing", "leaks") else rows > 0
    assert OPERATORS[name](docs.limit(0), spark).count() == 0


def test_quality_counts_and_verdict():
    text = "a b c x a b c\nline #1\n\nline #1\n \n"
    out = measure(text, zstandard.ZstdCompressor())
    # Words in repeated windows: both "a b c"; "line #1" spans "c line #1" and "#1 line #1", each once.
    assert out[:6] == (11, 19, 2, 1, 6, True)
    judge = lambda t: measure(t, zstandard.ZstdCompressor())[-1]
    noise = "".join(random.Random(1).choice("".join(map(chr, range(33, 2000)))) + " " * (i % 5 == 0) for i in range(5000))
    assert judge(prose(1, 400)) and judge(prose(2, 20_000)) and not judge(noise) and not judge("spam and eggs " * 200)
    half = prose(3, 1200) + " " + "".join(f"buy {i % 2} now " for i in range(900))
    assert not judge(half)


def test_quality_of_the_last_part_of_a_text():
    rng = random.Random(4)  # made-up words
    good = " ".join("".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(2, 7))) for _ in range(3000))[:8192]
    advert = ("buy one now and get another for free today " * 100)[:4095]
    judge = lambda t: measure(t, zstandard.ZstdCompressor())[-1]
    assert judge(good) and not judge(good + advert) and not judge(advert + good)


def test_encoded_bytes_are_no_prose():
    for n in (4053, 8106, 14_861, 300_000):
        text = base64.encodebytes(random.Random(n).randbytes(n)).decode()[:n]  # made-up bytes
        assert not measure(text, zstandard.ZstdCompressor())[-1]


def test_token_counts_equal_the_library(spark):
    rng = random.Random(3)
    bits = ["a", "aa", "é", "\x1c", "　", " ", "  ", "\n", "'s", "1", "中文", "😀", "<|endoftext|>", "<|", "the", "\t"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(300)] + ["a" * 5001, "ab" * 999, prose(1, 500)]
    got = count_tokens(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), tokenizer(), limit=10)
    want = [len(e.ids) for e in Tokenizer.from_file(tokenizer()).encode_batch(texts, add_special_tokens=False)]
    assert {r.doc_id: (r.n_tokens, r.over_limit, r.n_bytes) for r in got.collect()} == {
        i: (n, n > 10, len(t.encode())) for i, (n, t) in enumerate(zip(want, texts))}


def test_rings_fill_evenly_and_move_little(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before, after = ({r.doc_id: (r.shard, r.slot) for r in ring_shards(docs, n).collect()} for n in (24, 25))
    sizes = Counter(s for s, _ in before.values())
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(slot for s, slot in before.values() if s == shard) == list(range(n)) for shard, n in sizes.items())
    assert sum(before[i][0] != after[i][0] for i in before) < 0.2 * len(before)
    loose = Counter(r.shard for r in ring_shards(docs, 24, load_factor=1.1).collect())
    assert sum(loose.values()) == 20_000 and max(loose.values()) <= math.ceil(20_000 * 1.1 / 24)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_reach_what_all_pairs_reach(spark, distance):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(200)} | {0, (1 << 64) - 1}
    crowd = rng.getrandbits(64)  # many prints around one value, and chains away from it
    prints |= {crowd ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(0, 64, 5)}
    for p in list(prints)[:60]:
        prints.add(p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]

    def groups(links):
        parent = {p: p for p in signed}

        def root(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for a, b in links:
            parent[root(a)] = root(b)
        return [root(p) for p in signed]

    found = [tuple(r) for r in fingerprint_links(
        spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance).collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in found)
    every = [(x, y) for i, x in enumerate(signed) for j, y in enumerate(signed[:i])
             if (prints[i] ^ prints[j]).bit_count() <= distance]
    a, b = groups(found), groups(every)
    assert len(set(zip(a, b))) == len(set(a)) == len(set(b))


def test_simhash_of_documents(spark, docs):
    def simhash(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return f"{sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)):016x}"

    rows = docs.where("doc_id IS NOT NULL AND (text IS NULL OR length(text) < 5000)")
    texts = {r.doc_id: r.text for r in rows.collect()}
    got = {r.doc_id: r for r in simhash_groups(rows).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: simhash(t) for i, t in texts.items()}
    assert got[40].component_id == 2 and got[41].component_id == got[42].component_id == got[43].component_id == 41


def test_quality_of_texts_that_fill_no_large_chunk():
    advert = "buy one now and get another for free today " * 24
    judge = lambda t: measure(t, zstandard.ZstdCompressor())[-1]
    rng = random.Random(5)  # made-up words
    good = " ".join("".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(2, 7))) for _ in range(300))[:1100]
    assert judge(good) and judge(good + " " + good[::-1]) and not judge(good + " " + advert) and not judge(advert + " " + good)
    for name in ("en", "fr"):
        assert judge(prose(6, 400, name)[:2000])


def test_changed_questions_are_found(spark):
    item = "Yesterday the farmer called Alice sold 12 kg of apples to Bob, and then Alice gave 5 apples back to the old man."
    swapped = item.replace("Alice", "Maria").replace("12", "30").replace("5", "7")
    mixed = item.replace("called Alice", "called Maria").replace("Bob", "Maria")
    texts = [f"{prose(1, 50)}. {item} {prose(2, 50)}", f"{prose(3, 50)}. {swapped}", f"{prose(4, 20)}. {mixed}", prose(5, 90),
             item.upper(), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = {r.doc_id: r for r in leaked_items(docs, items).collect()}
    assert set(found) == {0, 1, 4} and found[0].changed_slots == 0 and found[1].changed_slots == 3
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {2, 3, 5, 6}


# Made-up questions: (item, text, whether the text holds it).
SALE = "Natalia sold clips to 48 of her friends in April. Natalia then sold half as many clips to her other friends in May."
BAKERY = ("At the small bakery near the old harbour a woman called Alice baked many loaves of dark bread every single morning, "
          "of which Alice sold about half before noon and gave the rest to people who had nothing else to eat that day.")
FRUIT = "On Monday the boy bought 3 apples at the market and then he also bought 5 pears for his old mother."
COPIES = {
    "name at sentence starts": (SALE, SALE.replace("Natalia", "Maria"), True),
    "lower case": (SALE, SALE.lower(), True),
    "lower case and another number": (SALE, SALE.lower().replace("48", "52"), True),
    "units": ("Add 12 kg, 7 kg, 30 kg and 5 kg.", "add 12 kg, 7 kg, 30 kg and 5 kg", True),
    "other units": ("Add 12 kg, 7 kg, 30 kg and 5 kg.", "Add 1 kg, 2 kg, 3 kg and 4 kg.", False),
    "sum": ("Solve 3 + 4 * 5 - 6 / 2 = 10", "Solve 3 + 4 * 5 - 6 / 2 = 10", True),
    "names": ("Anna Maria Lopez married John Paul Smith in 1990", "Anna Maria Lopez married John Paul Smith in 1990", True),
    "short": ("Who painted Guernica?", "who painted guernica", True),
    "short and other": ("Who painted Guernica?", "Who painted Olympia?", False),
    "numbers that become equal": (FRUIT, FRUIT.replace("3", "4").replace("5", "4"), True),
    "a word put in": (BAKERY, BAKERY.replace("Alice", "Maria").replace("the rest", "all the rest"), True),
    "two names for one": (BAKERY, BAKERY.replace("Alice", "Maria", 1).replace("Alice", "Peter"), False),
    "two names for one, a word put in": (BAKERY, BAKERY.replace("Alice", "Maria", 1).replace("which Alice", "which then Peter"), False),
    "number": ("42", "it was 42 then", False),
    "word": ("Yes", "he said yes", False),
    "question and statement": ("What is the capital of France?", "Paris is the capital of France.", False),
}


def test_copies_are_found_whatever_their_case_density_and_length(spark):
    for name, (item, text, held) in COPIES.items():
        docs = spark.createDataFrame([(1, f"{prose(1, 40)}. {text} {prose(2, 40)}")], "doc_id long, text string")
        items = spark.createDataFrame([(1, item)], "item_id long, text string")
        assert (name, leaked_items(docs, items).count()) == (name, int(held))


def test_budgets_pass_shortages_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", "z"): 5}
    out = leaf_budgets(tokens, {("b", "z"): 0}, 400, 2)
    assert out == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200, ("b", "z"): 0}
    short = leaf_budgets({("a", "x"): 10, ("b", "x"): 1000}, {("a",): 3}, 400, 2)
    assert short == {("a", "x"): 20, ("b", "x"): 380}


def test_mix_takes_token_prefixes(spark):
    rows = [(i, "w " * (i % 7 + 1), "en", "big" if i % 3 else "small") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {("en", "small"): 2}, budget_share=0.8)
    for r in out.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.first("leaf_budget").alias("b")).collect():
        assert 0 <= r.n - r.b < 7
    assert out.count() == out.select("doc_id", "epoch").distinct().count()
    assert out.where("source = 'small'").agg(F.max("epoch")).first()[0] == 1


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads above and below the limit, a forged header in a URL, NULLs.
    big, small = "<p>é</p>" * 300, "<p>small</p>"
    pages = [(i, f"https://e.org/{i}", big) for i in range(5)] + [(i, "u", small) for i in range(5, 8)]
    pages += [(8, "a\r\nWARC-Type: junk", prose(1, 9000)), (9, None, None), (None, "n", big), (10, "", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    write_archives(df, f"file://{tmp_path}/a")
    got = read_archives(spark, f"file://{tmp_path}/a").collect()
    assert len(got) == len(pages) and not any(r.problem for r in got)
    for r in got:
        html = big if r.page_id is None else dict((i, h) for i, _, h in pages)[r.page_id] or ""
        older = html == big and r.page_id != 4
        assert (r.record_type, r.refers_to) == (("revisit", 4) if older else ("response", None))
        assert r.payload_bytes == len(html.encode()) and (older or bytes(r.payload) == html.encode())
        assert r.payload_digest == hashlib.sha1(html.encode()).hexdigest()
    whole = max((p.read_bytes() for p in (tmp_path / "a").glob("part-*")), key=len)
    assert whole[:4] == DICTIONARY_FRAME
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "cut.warc.zst").write_bytes(whole[:-40])
    write_archives(df.coalesce(1), f"file://{tmp_path}/c", archive_bytes=700)
    files = [p.read_bytes() for p in (tmp_path / "c").glob("part-*")]
    counts = [len(list(read_frames(f))) for f in files]
    sizes = [len(f) - 8 - int.from_bytes(f[4:8], "little") - 8 for f in files]
    assert all(f[:4] == DICTIONARY_FRAME for f in files) and max(counts) > 1 and len(files) > 2
    assert all(size <= 700 or n == 1 for n, size in zip(counts, sizes)) and max(sizes) > 700
    again = read_archives(spark, f"file://{tmp_path}/c").drop("archive", "offset").collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in read_archives(spark, f"file://{tmp_path}/a").drop(
        "archive", "offset").collect())
    write_archives(df.limit(0), f"file://{tmp_path}/none")
    assert read_archives(spark, f"file://{tmp_path}/none").count() == 0
    cut = read_archives(spark, f"file://{tmp_path}/b").collect()
    assert len(cut) == len(list(read_frames(whole))) and cut[-1].problem.startswith("unreadable")


def test_languages_of_mixed_texts(spark):
    train = [(i, prose(i, 80, lang), lang) for i in range(60) for lang in [("en", "fr")[i % 2]]]
    train += [(i, "привет мир как дела", "ru") for i in range(60, 70)]
    texts = [prose(500, 50), prose(501, 50, "fr"), prose(502, 30) + " " + prose(503, 50, "fr"), "мир 12", "42 !", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in language_spans(docs, spark.createDataFrame(train, "doc_id long, text string, lang string")).collect()}
    assert [out[i].lang_pred for i in range(6)] == ["en", "fr", "fr", "ru", "und", "und"]
    (a, b) = out[2].spans
    assert (a.lang, b.lang) == ("en", "fr") and abs(a.words - 30) <= 2 and a.words + b.words == 80


def test_classifier_ranks_held_out_texts(spark):
    rng = random.Random(9)
    rows = [(i, prose(i, 80) if i % 2 else " | ".join(rng.sample(prose(i, 80).split(), 60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality_scores(docs, docs.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert sum((r.score > 0.5) == (r.quality == 1) for r in got) >= 95
    assert all(0 <= r.score <= 1 for r in got)


def test_forward_and_expected_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    p = lambda *shape: (x := rng.random(shape) + 0.1) / x.sum(-1, keepdims=True)
    emits = np.zeros((hmm.CLASSES, hmm.STATES))
    emits[:5] = p(hmm.STATES, 5).T
    model = hmm.Model(p(hmm.STATES), p(hmm.STATES, hmm.STATES), emits)
    texts = [[0, 3, 1], [4], [2, 2]]
    flat, lengths = np.array(sum(texts, [])), np.array([len(t) for t in texts])
    want, counts = [], np.zeros((hmm.CLASSES + hmm.STATES + 1, hmm.STATES))
    for t in texts:
        paths = {}
        for path in np.ndindex(*[hmm.STATES] * len(t)):
            w = model.start[path[0]] * math.prod(emits[c, s] for c, s in zip(t, path))
            paths[path] = w * math.prod(model.moves[a, b] for a, b in zip(path, path[1:]))
        total = sum(paths.values())
        want.append(math.log10(total))
        for path, w in paths.items():
            counts[-1, path[0]] += w / total
            for c, s in zip(t, path):
                counts[c, s] += w / total
            for a, b in zip(path, path[1:]):
                counts[hmm.CLASSES + a, b] += w / total
    assert np.allclose(hmm.log_likelihoods(model, flat, lengths), want)
    assert np.allclose(hmm.expected_counts(model, flat, lengths), counts)


def test_every_training_step_reads_all_texts(spark, monkeypatch):
    steps, make = [], hmm.Model.from_counts
    monkeypatch.setattr(hmm.Model, "from_counts", lambda *counts: steps.append(counts) or make(*counts))
    texts = [prose(1, 300), prose(1, 300), prose(2, 20), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequence_scores(docs, docs)
    # Sequences and tokens, ends included; the two long texts are cut in two.
    assert [(round(start.sum(), 6), round(emits.sum(), 6)) for start, _, emits, _ in steps] == [(7, 625)] * hmm.STEPS


def test_states_gain_over_unigrams_on_held_out_texts(spark):
    rows = [(i, prose(i, 150, ("en", "fr")[i % 2])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sequence_scores(docs, docs.where("doc_id < 700")).where("doc_id >= 700").collect()
    assert sum(r.score for r in got) > 0.98 * sum(r.base_score for r in got)


def test_unigram_scores_are_exact(spark, docs, monkeypatch):
    monkeypatch.setattr(hmm, "AT_HAND", 50)  # most counts then come from the join
    monkeypatch.setattr(hmm, "OWN", 20)
    tokens = lambda t: (t or "").encode().lower().split() + [b""]
    training = docs.where("doc_id % 3 <> 0")
    counts = Counter(w for r in training.collect() for w in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    got = sequence_scores(docs, training).collect()
    for r in got:
        own = tokens(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))


def test_a_foreign_digest_costs_only_its_own_record():
    good = record(1, "https://e.org", b"<p>one</p>", None, "2026-01-01T00:00:00Z")
    head, tail = good.split(b"sha1:")
    foreign = head + b"sha256:" + tail
    length = len(good.split(b"\r\n\r\n")[0])
    assert read_record(good).get("problem") is None and length
    out = read_record(foreign)
    assert "no SHA-1" in out["problem"] and (out["page_id"], out["payload"], out["payload_digest"]) == (1, b"<p>one</p>", None)


def test_signs_that_are_no_letters_have_no_language(spark):
    docs = spark.createDataFrame([(i, prose(i, 50), "en") for i in range(5)] + [(9, "\u00bd \u00b2 \u2167 12", None)],
                                 "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_spans(docs, docs).where("doc_id = 9").collect()] == ["und"]
