"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string exactly one token can end its encoding.  That
token is the longest one whose start is a prefix with a last token that may
stand before it.  Keeping the last token of each prefix makes encoding linear
in the length, lets bytes be appended exactly, and limits the work after an
edit to its neighbourhood.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cuts a text into the pieces that are encoded separately.  Letters come first for speed: no text
# position can match both them and a contraction, so the order of these two does not matter.
PATTERN = regex.compile(r" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")

# Pieces remembered during one task.
REMEMBERED = 150_000


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """The ranks in the text of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, filter(None, lines.splitlines()))}


class Vocabulary:
    """Token ranks, and which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.tokens = self.listed(ranks)
        # Latin-1 gives each byte a character of its own.
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.histories: dict[int, list[tuple[float, bytes, bytes]]] = {}
        self.known: dict[tuple[int, int], bool] = {}

    @staticmethod
    def listed(ranks: dict[bytes, int]) -> list[bytes]:
        """The tokens in order of rank."""
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        return tokens

    def history(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """How the token's bytes grow together, always merging the adjacent pair of lowest rank.

        Each state has the rank of the merge that ends it and the parts at the left and right edge.
        """
        states = self.histories.get(token)
        if states is None:
            parts = [bytes([b]) for b in self.tokens[token]]
            states = self.histories[token] = []
            while True:
                joined = ((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                rank, i = min(joined, default=(math.inf, 0))
                states.append((rank, parts[0], parts[-1]))
                if rank == math.inf:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return states

    def follows(self, pair: tuple[int, int]) -> bool:
        """Whether the two tokens' joined bytes are encoded as just these two; remembered in ``known``.

        They are unless, while both grow side by side, the parts at their border
        would merge first.  Of equal ranks the leftmost merges first.
        """
        if len(self.known) > 2 * REMEMBERED:
            self.known.clear()
        a, b, i, j, rank = self.history(pair[0]), self.history(pair[1]), 0, 0, self.ranks.get
        while True:
            left, right = a[i][0], b[j][0]
            border = rank(a[i][2] + b[j][1], math.inf)
            if border < left and border <= right:
                valid = False
                break
            if left == right == math.inf:
                valid = True
                break
            if left <= right:
                i += 1
            else:
                j += 1
        self.known[pair] = valid
        return valid


class PrefixEncoder:
    """The encoding of a byte string, kept as the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in the place of bytes ``start`` to ``end``, re-encoding only near the edit.

        A last token depends on the ``longest`` entries before it, so once that
        many in a row are as they were, so is everything behind them.
        """
        old, longest = self.last[end + 1:], self.vocabulary.longest
        self.data = self.data[:start] + data + self.data[end:]
        del self.last[start + 1:]
        edited, same = start + len(data), 0
        self._extend(edited)
        for after in range(len(old)):
            self._extend(edited + after + 1)
            same = same + 1 if self.last[-1] == old[after] else 0
            if same > longest:
                self.last += old[after + 1:]
                break

    def _extend(self, upto: int) -> None:
        last, known, follows = self.last, self.vocabulary.known.get, self.vocabulary.follows
        settled = len(last)
        if settled > upto:
            return
        begin = max(0, settled - self.vocabulary.longest)
        # All tokens that end at a byte come together, the longest first; the first that fits is the one.
        for at, (size, token) in self.vocabulary.automaton.iter(self.data[:upto].decode("latin-1"), begin):
            if at + 1 != settled:
                continue
            start = settled - size
            if start:
                pair = last[start], token
                valid = known(pair)
                if not (follows(pair) if valid is None else valid):
                    continue
            last.append(token)
            settled += 1
        if settled <= upto:
            raise ValueError(f"no token ends at byte {settled}")

    def ids(self) -> tuple[int, ...]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return tuple(reversed(found))


class TextEncoder:
    """Encodes texts piece by piece, each distinct piece once as long as it is remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        cut, pieces = [PATTERN.findall(t) for t in texts], self.pieces
        new = set().union(*cut).difference(pieces)
        for piece in new:
            data = piece.encode()
            token = self.vocabulary.ranks.get(data)
            pieces[piece] = PrefixEncoder(self.vocabulary, data).ids() if token is None else (token,)
        ids = [list(chain.from_iterable(map(pieces.__getitem__, x))) for x in cut]
        if len(pieces) > REMEMBERED:  # what came first is what is frequent
            for piece in new:
                del pieces[piece]
        return ids


def portions(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` characters, null as empty."""
    part, length = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        length += len(part[-1])
        if length > size:
            yield part
            part, length = [], 0
    yield part


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file's content, from ``folder`` or else the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def decoded(tokens: list[bytes], lists: pa.ListArray) -> pa.Array:
    flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary())


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``__ids``, the token ids of each whole text, and ``__bytes``, what they decode to again.

    A null or empty text has no ids.  ``ranks`` is the content of a rank file.
    Its size is the vocabulary's, so it travels to the executors as a broadcast.
    Both columns come from one worker, as a second one would need its own copy
    of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids:array<int>,bytes:binary>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # What the encoder remembers goes when the task ends, as the worker may serve other jobs next.
        encoder = TextEncoder(Vocabulary(parse_ranks(shared.value)))
        for texts in batches:
            for part in portions(texts):
                encoded = [np.array(ids, np.int32) for ids in encoder.encode(part)]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in encoded])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *encoded])))
                yield pa.StructArray.from_arrays([ids, decoded(encoder.vocabulary.tokens, ids)], ["ids", "bytes"])

    return (docs.withColumn("__coded", coded("text")).withColumn("__ids", F.col("__coded.ids"))
            .withColumn("__bytes", F.col("__coded.bytes")).drop("__coded"))


def decode_ids(coded: DataFrame, ranks: bytes, ids: str) -> DataFrame:
    """Add ``__bytes``, the bytes that the token ids in column ``ids`` stand for."""
    shared = coded.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = Vocabulary.listed(parse_ranks(shared.value))
        for lists in batches:
            yield decoded(tokens, lists)

    return coded.withColumn("__bytes", joined(ids))
