"""Byte-level BPE encoding and decoding by prefix dynamic programming.

A piece of text has one BPE encoding, and every prefix of that encoding is the
encoding of the bytes it covers.  So it is enough to keep, for each byte prefix
of a piece, the last token of its encoding: the token that ends there and may
follow the last token of the prefix before it.  Appending bytes extends that
table, and reading it backwards gives the tokens.

``encode`` and ``decode`` add columns to a DataFrame.  ``EncodedText`` keeps one
text encoded while it grows or is edited.  Vocabularies are rank files as the
tiktoken library reads them; a piece that is itself a token is always that token.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showroom.session import ship_package
from showroom.sources import tables

# How text is split into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pieces, and token pairs, that a Python worker has used lately and remembers.
REMEMBERED_PIECES = 100_000
REMEMBERED_PAIRS = 150_000

_NEVER = 1 << 60


class Remembered(dict):
    """Results of a function by its argument; those not asked for lately are forgotten.

    At most twice ``size`` results are held.
    """

    def __init__(self, result: Callable, size: int) -> None:
        super().__init__()
        self.result, self.size, self.older = result, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.result(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Vocabulary:
    """Ranks of a byte-level vocabulary, and the encoding of single pieces."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks), default=1)
        self.pattern = regex.compile(pattern)
        self._made_of: dict[int, tuple[int, int, int]] = {}
        self.may_follow = Remembered(self._may_follow, REMEMBERED_PAIRS)
        self._endings = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()

    def merge(self, data: bytes, least: int = 1) -> list[int]:
        """BPE by its definition: join the neighbours of lowest rank until none can be joined.

        Stops at ``least`` tokens.  Quadratic, so it serves only for the few bytes of a token.
        """
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank == _NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def made_of(self, token: int) -> tuple[int, int, int]:
        """When a token is made, and of which two; a single byte is there from the start.

        A token that no merge arrives at never stands in an encoding, and is made too late for all.
        """
        made = self._made_of.get(token)
        if made is None:
            data = self.token_bytes[token]
            halves = self.merge(data, 2)
            if len(data) == 1:
                made = (-1, token, token)
            elif len(halves) == 2:
                made = (token, *halves)
            else:
                made = (_NEVER, token, token)
            self._made_of[token] = made
        return made

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether the second token stands after the first in some encoding; -1 is the start of a piece."""
        before, token = pair
        return self.made_of(token)[0] != _NEVER if before < 0 else self._stay_apart(before, token)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbours are never merged across their border.

        Both are taken apart again, the half made last first.  They stay apart if the
        halves that met at the border were not joined before their own merge came.
        Among equal ranks, the one further left is merged first.
        """
        made, _, end = self.made_of(left)
        begun, begin, _ = self.made_of(right)
        if made == _NEVER or begun == _NEVER:
            return False
        ranks, token_bytes = self.ranks, self.token_bytes
        left_until = right_until = _NEVER
        while True:
            joined = ranks.get(token_bytes[left] + token_bytes[right], _NEVER)
            if joined < left_until and joined <= right_until and joined != _NEVER:
                return False
            if made > begun:
                left_until, left = made, end
                made, _, end = self.made_of(left)
            elif begun >= 0:
                right_until, right = begun, begin
                begun, begin, _ = self.made_of(right)
            else:
                return True

    def extend(self, last: list[int], data: bytes) -> None:
        """Continue ``last``, the last token of each byte prefix, up to the end of ``data``.

        ``last[n]`` belongs to ``data[:n]``, and ``last[0]`` is -1.  At each place the
        automaton names all tokens that end there, the longest first; one of them fits.
        """
        done, may_follow = len(last), self.may_follow
        for at, (token, length) in self._endings.iter(data.decode("latin-1"), max(0, done - self.longest)):
            if at + 1 == done and may_follow[last[done - length], token]:
                last.append(token)
                done += 1

    def read_back(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix in ``last``."""
        tokens, end = [], len(last) - 1
        while end > 0:
            tokens.append(last[end])
            end -= len(self.token_bytes[last[end]])
        return tokens[::-1]

    def piece_ids(self, piece: str) -> bytes:
        """The tokens of a piece as little-endian unsigned 32-bit integers."""
        return np.array(self.encode_piece(piece.encode("utf-8")), dtype="<u4").tobytes()

    def encode_piece(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        last = [-1]
        self.extend(last, data)
        return self.read_back(last)


class EncodedText:
    """One text and its tokens, kept exact while text is appended or edited.

    Only the pieces that a change can reach are split and encoded again, and the
    last piece continues from its prefix table.
    """

    def __init__(self, vocabulary: Vocabulary, text: str = "") -> None:
        self.vocabulary = vocabulary
        self.pieces: list[str] = []
        self.ids: list[list[int]] = []
        self._open: tuple[bytes, list[int]] = (b"", [-1])
        self.append(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    @property
    def tokens(self) -> list[int]:
        return [t for ids in self.ids for t in ids]

    def _encode(self, piece: str) -> list[int]:
        data = piece.encode("utf-8")
        known, last = self._open
        if not data.startswith(known):
            last = [-1]
        self.vocabulary.extend(last, data)
        self._open = (data, last)
        return [self.vocabulary.ranks[data]] if data in self.vocabulary.ranks else self.vocabulary.read_back(last)

    def append(self, text: str) -> None:
        self.edit(len(self.text), len(self.text), text)

    def edit(self, start: int, end: int, text: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``text``."""
        whole = self.text
        changed = whole[:start] + text + whole[end:]
        keep, at = 0, 0
        while keep < len(self.pieces) and at + len(self.pieces[keep]) <= start:
            at += len(self.pieces[keep])
            keep += 1
        # What follows a piece can join its last two: an apostrophe and letters become one.
        for _ in range(min(keep, 2)):
            keep -= 1
            at -= len(self.pieces[keep])
        # Behind the edit, splitting is as before from the first boundary that both have.
        old_ends, place = {}, 0
        for i, piece in enumerate(self.pieces):
            if place >= end:
                old_ends[place + len(changed) - len(whole)] = i
            place += len(piece)
        pieces, ids, rest = [], [], len(self.pieces)
        for match in self.vocabulary.pattern.finditer(changed, at):
            if match.start() >= start + len(text) and match.start() in old_ends:
                rest = old_ends[match.start()]
                break
            pieces.append(match.group())
            ids.append(self._encode(match.group()))
        self.pieces[keep:rest] = pieces
        self.ids[keep:rest] = ids


_LOADED: dict[int, tuple[Vocabulary, Remembered]] = {}


def _loaded(rank_lines: bytes) -> tuple[Vocabulary, Remembered]:
    """The vocabulary, built once in each Python worker."""
    key = zlib.crc32(rank_lines)
    if key not in _LOADED:
        vocabulary = Vocabulary(rank_lines)
        _LOADED[key] = (vocabulary, Remembered(vocabulary.piece_ids, REMEMBERED_PIECES))
    return _LOADED[key]


def encode(df: DataFrame, ranks_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add ``out``: the token ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens.  The rank file is read on the driver and
    broadcast; its size is that of the vocabulary, whatever the data.
    """
    ship_package(df.sparkSession)
    with open(ranks_path, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, piece_ids = _loaded(shared.value)
        split, lookup = vocabulary.pattern.findall, piece_ids.__getitem__
        for batch in batches:
            yield pa.array([b"".join(map(lookup, split(t.as_py() or ""))) for t in batch], pa.binary())

    return df.withColumn(out, F.arrow_udf(ids, "binary").asNondeterministic()(F.col(text)))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that the token ids in column ``ids`` stand for; null ids give no bytes."""
    ship_package(df.sparkSession)
    with open(ranks_path, "rb") as f:
        shared = df.sparkSession.sparkContext.broadcast(f.read())

    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = _loaded(shared.value)[0].token_bytes.__getitem__
        for batch in batches:
            yield pa.array([b"".join(map(token, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in batch],
                           pa.binary())

    return df.withColumn(out, F.arrow_udf(texts, "binary").asNondeterministic()(F.col(ids)))


def ranks_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    coded = decode(encode(docs.select("doc_id", "text"), ranks_path), ranks_path)
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, to check a corpus before it is tokenised for training."""
    return token_digests(tables.read_table(spark, folder, "documents"), ranks_file())
