"""Exact byte-level BPE token counts, merged for many pre-tokens at once in numpy."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconlake.llm.by_value import share, shared

# The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.iinfo(np.int32).max
CACHED_PRE_TOKENS = 300_000
CHARACTERS_AT_ONCE = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class MergeTable:
    """A vocabulary's merges as sorted arrays: pair of symbols -> rank and merged symbol."""

    def __init__(self, vocab: dict[str, int], merges: list, added: list[str]):
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs] or [-1], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs] or [0], np.int64)
        self.bytes = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.added = added

    @classmethod
    def load(cls, path: str) -> MergeTable:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = spec["added_tokens"]
        split = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True)
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(spec["model"]["vocab"], spec["model"]["merges"], [t["content"] for t in added])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)


def merged_lengths(pieces: list[bytes], table: MergeTable) -> np.ndarray:
    """Symbols left of each piece once no pair of neighbours can merge.

    All pieces lie end to end in one array. Each round finds the lowest rank
    in every piece and merges all its occurrences, from the left where they
    overlap. Pieces without a pair to merge leave the array.
    """
    lengths = np.array([len(p) for p in pieces], np.int64)
    result = lengths.copy()
    symbols = table.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
    piece = np.repeat(np.arange(len(pieces)), lengths)
    # The rank of each symbol with the next one; none across two pieces.
    ranks = np.full(len(symbols), NO_RANK, np.int32)
    if len(symbols) > 1:
        ranks[:-1] = np.where(piece[1:] == piece[:-1], table.rank(symbols[:-1], symbols[1:]), NO_RANK)
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, piece[1:] != piece[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        lowest = np.minimum.reduceat(ranks, starts)
        result[piece[starts]] = sizes
        open_ = lowest != NO_RANK
        if not open_.all():
            stays = np.repeat(open_, sizes)
            symbols, piece, ranks = symbols[stays], piece[stays], ranks[stays]
            lowest, sizes = lowest[open_], sizes[open_]
            if not len(symbols):
                break
        hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
        # In a run such as "aaaa" every neighbour pair hits; every other one merges.
        first = np.r_[True, np.diff(hits) != 1]
        run_start = hits[np.flatnonzero(first)][np.cumsum(first) - 1]
        hits = hits[(hits - run_start) % 2 == 0]
        symbols[hits] = table.merged[ranks[hits]]
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        at = hits - np.arange(len(hits))
        symbols, piece, ranks = symbols[keep], piece[keep], ranks[keep]
        changed = np.r_[at, at[at > 0] - 1]
        after = np.minimum(changed + 1, len(symbols) - 1)
        joined = (piece[after] == piece[changed]) & (after != changed)
        ranks[changed] = np.where(joined, table.rank(symbols[changed], symbols[after]), NO_RANK)
    return result


class TokenCounter:
    """Counts tokens of texts; remembers the lengths of recent pre-tokens."""

    def __init__(self, table: MergeTable):
        self.table = table
        self.pattern = regex.compile(PRE_TOKENS)
        self.special = regex.compile("|".join(map(regex.escape, table.added))) if table.added else None
        self.known: dict[str, int] = {}

    def _split(self, text: str) -> tuple[list[str], int]:
        parts = self.special.split(text) if self.special else [text]
        pieces = self.pattern.findall(parts[0])
        for part in parts[1:]:
            pieces += self.pattern.findall(part)
        return pieces, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        split = [self._split(t) for t in texts]
        if len(self.known) > CACHED_PRE_TOKENS:
            self.known.clear()
        new = list({p for pieces, _ in split for p in pieces}.difference(self.known))
        if new:
            self.known.update(zip(new, merged_lengths([p.encode() for p in new], self.table).tolist()))
        return [sum(map(self.known.__getitem__, pieces)) + special for pieces, special in split]


def groups_of(texts: list[str], characters: int) -> Iterator[list[str]]:
    """Consecutive texts, in groups of about so many characters."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """`docs` with `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens).

    `tokenizer_file` is a byte-level BPE tokenizer in JSON form, read once by
    the calling process and broadcast; its size does not depend on the data.
    Special tokens written out in a text count as one token each. NULL texts
    count as empty: no bytes, no tokens. Columns of the same names are replaced.
    """
    table = share(docs.sparkSession, MergeTable.load(tokenizer_file))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shared(table))
        for batch in batches:
            yield pd.Series([n for group in groups_of([t or "" for t in batch], CHARACTERS_AT_ONCE)
                             for n in counter.count(group)], dtype="int64")

    return (docs.withColumn("n_tokens", tokens(F.col(text).cast("string")))
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
