"""Quality rules from compression: text that zstandard shrinks far more, or far
less, than prose of the same length is repetitive or close to random."""

from __future__ import annotations

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (UTF-8 bytes from which the band holds, lowest ratio, highest ratio) of compressed to plain
# bytes. Short texts repeat little and carry the frame's own bytes; long ones fill the window.
# Texts in a dozen languages reach 0.84 at 1 KB, 0.74 at 2 KB and 0.64 at 4 KB, Chinese the most;
# random bytes in base64 come to 0.80 at 1 KB and stay above 0.75 at any length.
DOCUMENT_BANDS = ((0, 0.30, 1.10), (512, 0.28, 0.90), (2048, 0.25, 0.745), (4096, 0.25, 0.70), (16384, 0.20, 0.70),
                  (262144, 0.12, 0.70))
# (Bytes of a chunk, lowest and highest ratio); texts are cut into the largest that they fill.
CHUNKS = ((4096, 0.22, 0.70), (1024, 0.20, 0.95))
MAX_BAD_CHUNKS = 0.25
LEVEL = 3

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, zstd_ratio double, n_chunks long, n_bad_chunks long, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words covered by 3-word windows that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        first = seen.setdefault(window, i)
        if first != i:
            covered[first:first + 3] = covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def band(n_bytes: int, bands=DOCUMENT_BANDS) -> tuple[float, float]:
    return next((low, high) for start, low, high in reversed(bands) if n_bytes >= start)


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """One row of FEATURES for a whole text."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    base_failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    ratio = len(compressor.compress(raw)) / len(raw) if raw else 0.0
    size, least, most = next((c for c in CHUNKS if len(raw) >= c[0]), CHUNKS[-1])
    chunks = [*range(0, len(raw) - size + 1, size)]
    if chunks and len(raw) % size:
        chunks.append(len(raw) - size)
    view, bad = memoryview(raw), 0
    for start in chunks:
        bad += not least <= len(compressor.compress(view[start:start + size])) / size <= most
    low, high = band(len(raw))
    return (len(words), len(text or "") - (len(raw) - len(raw.translate(None, WHITE))),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeats, base_failed,
            ratio, len(chunks), bad, not base_failed and low <= ratio <= high and bad <= MAX_BAD_CHUNKS * len(chunks))


def _features(texts: pd.Series) -> pd.DataFrame:
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    names = [field.split()[0] for field in FEATURES.split(", ")]
    return pd.DataFrame([measure(t, compressor) for t in texts], columns=names)


def compression_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the columns of FEATURES; `kept` is the verdict.

    A document stays if it has 50 words or more, no more than half of them in
    repeated 3-word windows, a compression ratio inside the band for its
    length, and at most a quarter of its chunks outside their band. Chunks have
    4 KB, those of shorter texts 1 KB; the last one covers the end of the text.
    Texts below 1 KB are judged as a whole. NULL and empty texts have no words and are not kept. Rows are judged
    one by one, so repeated rows agree, and columns of the same names are
    replaced.
    """
    names = [field.split()[0] for field in FEATURES.split(", ")]
    judged = docs.withColumn("__quality", F.pandas_udf(_features, FEATURES)(F.col(text).cast("string")))
    return judged.withColumns({n: F.col(f"__quality.{n}") for n in names}).drop("__quality")
