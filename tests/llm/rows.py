"""Small made-up corpora for tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that operators add; here they belong to the caller.
CLASHES = {c: "1" for c in ("kept", "shard", "epoch", "score", "n_tokens", "fingerprint", "lang_pred", "n", "word", "hash", "text_id", "item_id")}
SYLLABLES = {"en": "th er ing on and the st ou".split(), "fr": "eau é que ou le tion è ment".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def documents(n: int = 40) -> list[tuple]:
    """Prose of two languages, then odd rows: NULLs, empty, blank, repeated and very long texts."""
    rows = [(i, prose(i, 60 + i, lang), lang, f"src{i % 3}", 1) for i in range(n) for lang in [("en", "fr")[i % 2]]]
    return rows + [rows[0], rows[1], (n, rows[2][1], "en", "src0", 1), (None, rows[3][1], None, None, None),
                   (None, None, None, None, None), (n + 1, None, "en", "src1", 0), (n + 2, "", "fr", None, 0),
                   (n + 3, " \n\t ", None, "src2", 4), (n + 4, prose(99, 30_000), "en", "src0", 1),
                   (n + 5, "x" * 100_000, "en", "src0", 1), (n + 6, "12 中文 ɛ 😀 \x00 \x1c", "en", "src9", 1)]
