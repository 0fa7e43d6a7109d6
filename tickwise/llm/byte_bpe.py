"""Byte-level BPE encoding and decoding by prefix tables.

A text is split into pieces, and each piece is merged into tokens on its own.
Whatever follows, a prefix of a piece has one encoding, and that encoding without
its last token is the encoding of a shorter prefix. So one token for each prefix,
its last, describes them all: the token that ends there and stands next to the
last token of the prefix before it. Two tokens stand next to each other if
merging their joined bytes gives them back. A table is filled from left to right,
read from right to left, and stays right when the piece grows; after an edit it
is filled only until it agrees with the former one (``EditedText``).

Null texts are encoded as empty ones, without tokens. Unpaired surrogates become
the replacement character. Rows are independent, so repeated ones and an empty table need no care.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_right
from collections.abc import Callable, Hashable, Iterable
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the rank files of ``TOKENIZER_DIR`` split texts into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces look at most so many characters past their end.
LOOKAHEAD = 2
#: Words, pieces and token pairs that a Python worker remembers; beyond it, it starts afresh.
WORDS_KEPT, PIECES_KEPT, PAIRS_KEPT = 600_000, 50_000, 600_000

#: Before a space between two white-space characters, or at the end after one, a text can't be cut.
_LONG_GAP = regex.compile(r"\s (?:\s|\Z)")
START = -1
#: From here on, what counts as a letter depends on the version of Unicode.
NEW_LETTERS = "\u0530"


def parsed_ranks(text: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line.strip())}


class Remembered(dict):
    """Results of ``find`` by key, up to ``most`` of them."""

    def __init__(self, find: Callable, most: int):
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.find(key)
        return found


class ByteBpe:
    """Encodes texts with the tokens of ``ranks``, lower ranks merged first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        if not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("every single byte must be a token")
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest, self.no_rank = max(map(len, ranks)), max(self.tokens) + 1
        self.ending = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.ending.add_word(token.decode("latin-1"), (len(token), rank))
        self.ending.make_automaton()
        self.pairs = Remembered(self._stands, PAIRS_KEPT)
        self.pieces = Remembered(self._piece, PIECES_KEPT)
        self.words = Remembered(self._word, WORDS_KEPT)

    def _stands(self, pair: int) -> bool:
        """Whether a token can follow another, or come first if that is ``START``.

        A pair is one number, the first token times ``no_rank`` plus the second.
        """
        parts = [self.tokens[t] for t in divmod(pair, self.no_rank) if t != START]
        return self._merged(b"".join(parts)) == parts

    def _merged(self, some: bytes) -> list[bytes]:
        """The tokens of a few bytes, by merging the pair of lowest rank until none is left."""
        parts = [some[i:i + 1] for i in range(len(some))]
        ranks = [self.ranks.get(a + b, self.no_rank) for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < self.no_rank:
            i = ranks.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], self.no_rank)
            if i:
                ranks[i - 1] = self.ranks.get(parts[i - 1] + parts[i], self.no_rank)
        return parts

    def last_tokens(self, piece: bytes) -> list[int]:
        """The last token of every prefix of ``piece``, from the empty one (``START``)."""
        return self._filled(piece, [START])

    def _filled(self, piece: bytes, last: list[int], done: Callable[[list[int]], bool] | None = None) -> list[int]:
        """``last`` with the entries that ``piece`` has beyond it, or until ``done``."""
        pairs, size, wanted = self.pairs, self.no_rank, len(last) - 1
        # Tokens by where they end, the longest first.
        for at, (length, token) in self.ending.iter(piece.decode("latin-1"), max(0, len(last) - self.longest)):
            if at == wanted and pairs[last[at + 1 - length] * size + token]:
                last.append(token)
                wanted += 1
                if done and done(last):
                    break
        return last

    def edited(self, piece: bytes, former: bytes, known: list[int]) -> list[int]:
        """The table of ``piece`` from that of a ``former`` piece, found anew only near where they differ."""
        same = len(os.path.commonprefix([piece, former]))
        tail = len(os.path.commonprefix([piece[same:][::-1], former[same:][::-1]]))
        shift, agreed = len(former) - len(piece), 0

        def settled(last: list[int]) -> bool:
            # An entry depends on as many bytes and entries before it as the longest token has.
            nonlocal agreed
            end = len(last) - 1
            agreed = agreed + 1 if end > len(piece) - tail and last[end] == known[end + shift] else 0
            return agreed == self.longest

        last = self._filled(piece, known[:same + 1], settled)
        return last + known[len(last) + shift:]

    def read_back(self, piece: bytes, last: list[int]) -> list[int]:
        """A piece's tokens from its table. A piece that is a token itself is never split."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        found, end = [], len(piece)
        while end:
            found.append(last[end])
            end -= len(self.tokens[last[end]])
        return found[::-1]

    def _piece(self, piece: str) -> bytes:
        some = piece.encode("utf-8", "replace")
        return array("i", [self.ranks[some]] if some in self.ranks else self.read_back(some, self.last_tokens(some))).tobytes()

    def _word(self, word: str) -> bytes:
        """The tokens of a word after a space, which belongs to its first piece."""
        if word.isalpha() and max(word) < NEW_LETTERS:  # a single piece
            return self._piece(" " + word)
        first, *rest = self.pattern.findall(" " + word)
        return self.words[first[1:]] + b"".join(map(self.pieces.__getitem__, rest)) if rest else self._piece(first)

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """A text's tokens as 32-bit integers.

        With ``PATTERN``, a space and what follows it start a new piece, unless white
        space surrounds the space. So most texts are put together from words met before.
        """
        if not text or self.pattern.pattern != PATTERN or _LONG_GAP.search(text):
            return self._pieces(text or "")
        first, *words = text.split(" ")
        return self._pieces(first) + b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EditedText:
    """A text whose tokens are kept up to date while it changes."""

    def __init__(self, bpe: ByteBpe, text: str = ""):
        self.bpe, self.text = bpe, ""
        self.starts: list[int] = []
        self.pieces: list[tuple[bytes, list[int]]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        text, longer = self.text[:start] + new + self.text[end:], len(new) - (end - start)
        first = at = max(0, bisect_right(self.starts, start - LOOKAHEAD) - 1)
        place = self.starts[first] if self.starts else 0
        former = dict(zip(self.starts[first:], self.pieces[first:]))
        starts, pieces = [], []
        for found in self.bpe.pattern.finditer(text, place):
            # Once a piece begins where one began before, beyond the edit, all others stay.
            if found.start() >= start + len(new) and found.start() - longer in former and found.start() - longer >= end:
                at = bisect_right(self.starts, found.start() - longer) - 1
                break
            piece = found.group().encode("utf-8", "replace")
            known = former.get(found.start())
            starts.append(found.start())
            pieces.append((piece, self.bpe.edited(piece, *known) if known else self.bpe.last_tokens(piece)))
        else:
            at = len(self.starts)
        self.starts[first:] = starts + [s + longer for s in self.starts[at:]]
        self.pieces[first:] = pieces + self.pieces[at:]
        self.text = text

    def ids(self) -> list[int]:
        return [token for piece, last in self.pieces for token in self.bpe.read_back(piece, last)]


_encoders: dict[int, ByteBpe] = {}


def _encoder(ranks: str, pattern: str) -> ByteBpe:
    """The Python worker's encoder, kept from task to task."""
    key = hash((ranks, pattern))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteBpe(parsed_ranks(ranks), pattern)
    return _encoders[key]


def encoded(docs: DataFrame, ranks_path: str, pattern: str = PATTERN, into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each whole ``text`` in the column ``into``.

    The rank file is read here and sent to the tasks; its size doesn't depend on the corpus.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_text(encoding="ascii"))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value, pattern)
        found = [encoder.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))]))

    return docs.withColumn(into, ids(F.col("text").cast("string")))


def decoded(rows: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that the tokens in the column ``ids`` stand for (null without ids)."""
    ranks = rows.sparkSession.sparkContext.broadcast(Path(ranks_path).read_text(encoding="ascii"))

    @F.arrow_udf("binary")
    def bytes_of(tokens: pa.Array) -> pa.Array:
        encoder = _encoder(ranks.value, PATTERN)
        ends, values = tokens.offsets.to_pylist(), tokens.values.to_numpy(zero_copy_only=False)
        return pa.array([encoder.decode(values[start:end].tolist()) if there else None
                         for start, end, there in zip(ends, ends[1:], tokens.is_valid().to_pylist())], pa.binary())

    return rows.withColumn(into, bytes_of(ids))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids, joined by commas, and of the bytes that they decode to."""
    rows = decoded(encoded(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return rows.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ``documents`` table, encoded and decoded with the rank file in ``TOKENIZER_DIR``."""
    return encoding_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
