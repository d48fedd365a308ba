"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is the encoding of its bytes exactly when each two adjacent
tokens are the encoding of theirs.  So the longest vocabulary entry is taken at
each position, a remembered test says whether it may follow the token before it,
and when no entry fits, the last token is given up for a shorter one.  A position
that failed once is never tried again.

Vocabulary entries are found in the trie of an Aho-Corasick automaton.  It works on
text, so each byte stands as the Latin-1 character with its number.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from payscreen.session import ship_package

#: Splits a text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Recent(dict):
    """Values worked out on first use, of which at most the last 2 * ``size`` used ones are kept."""

    def __init__(self, compute: Callable, size: int):
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        found = self.older.get(key)
        if found is None:
            found = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class BytePairCoder:
    """Encodes and decodes with one vocabulary; ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES, remembered: int = 150_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern)
        self.longest = max(map(len, ranks))
        self.by_text = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.entries = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, rank in self.by_text.items():
            self.entries.add_word(text, rank)
        # A pair of tokens takes about 100 bytes and a short piece 200, so both memories together stay below 100 MB.
        self.joined = Recent(self.may_join, remembered)
        self.short = Recent(self.pack, remembered)

    def encode(self, text: str) -> bytes:
        return b"".join([self.short[piece] if len(piece) <= 40 else self.pack(piece) for piece in self.pieces.findall(text)])

    def pack(self, piece: str) -> bytes:
        found = self.encode_piece(piece.encode("utf-8"))
        return struct.pack(f"<{len(found)}I", *found)

    def decode(self, ids: bytes) -> bytes:
        return decode_ids(self.tokens, ids)

    def encode_piece(self, piece: bytes) -> list[int]:
        text, ranks = piece.decode("latin-1"), self.by_text
        if text in ranks:
            return [ranks[text]]
        path: list[int] = []
        failed: set[int] = set()
        at, size = 0, self.longest_entry(text, 0)
        while at < len(text):
            while size:
                rank = ranks.get(text[at : at + size])
                if rank is not None and at + size not in failed and self.joined[(path[-1] + 1 << 32) + rank if path else rank]:
                    break
                size -= 1
            if size:
                path.append(rank)
                at += size
                size = self.longest_entry(text, at)
            elif path:
                failed.add(at)
                size = len(self.tokens[path.pop()])
                at -= size
                size -= 1
            else:
                raise ValueError(f"the vocabulary cannot encode {piece[:40]!r}")
        return path

    def longest_entry(self, text: str, at: int) -> int:
        """No entry that starts at ``at`` is longer than this."""
        return self.entries.longest_prefix(text[at : at + self.longest])

    def may_join(self, pair: int) -> bool:
        """Whether two tokens encode their bytes, or whether merges can produce a first token at all.

        ``pair`` holds one more than the left token, or 0 for none, in its upper half.
        """
        left, right = divmod(pair, 1 << 32)
        both = [left - 1, right] if left else [right]
        return self.merge(b"".join(map(self.tokens.__getitem__, both))) == both

    def merge(self, piece: bytes) -> list[int]:
        """The encoding by its definition: join the pair of lowest rank, leftmost first, until none is left."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 40:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]


@lru_cache(maxsize=1)
def _coder(lines: bytes) -> BytePairCoder:
    """One coder per Python worker."""
    return BytePairCoder(parse_ranks(lines))


@lru_cache(maxsize=1)
def _tokens(lines: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(lines).items()}


def decode_ids(tokens: dict[int, bytes], ids: bytes) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)))


def coder_functions(spark: SparkSession, path: str | None = None):
    """Functions (encode, decode, round_trip) of columns, for the vocabulary file at ``path``.

    ``encode`` takes a text (NULL counts as empty) and gives its packed ids as
    binary; ``decode`` gives back the UTF-8 bytes; ``round_trip`` gives ids and decoded
    bytes of a text together, in one Python worker instead of two.  The default file is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(spark)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        # A vocabulary has a fixed size, about 1 MB.
        lines = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = _coder(lines.value)
        return texts.map(lambda text: own.encode(text or ""))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        own = _tokens(lines.value)
        return ids.map(lambda packed: decode_ids(own, packed or b""))

    @F.pandas_udf("ids binary, decoded binary")
    def round_trip(texts: pd.Series) -> pd.DataFrame:
        own = _coder(lines.value)
        ids = [own.encode(text or "") for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(packed) for packed in ids]})

    # Marked so that Spark does not repeat the work for each column that uses the ids.
    return encode.asNondeterministic(), decode, round_trip.asNondeterministic()


def token_count(ids: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
