"""Byte-pair encoding and decoding of whole texts in constant memory.

The encoder is a streaming transducer. Whether two neighbouring symbols merge depends only
on a bounded stretch of text to their right, which the merge list itself determines
(:func:`sufficient_lookahead`). A long run without a split point is therefore read through
a window: symbols further than that from its end can't change any more and are emitted.
The decoder turns token bytes into text piece by piece, keeping an unfinished character
until its last byte arrives.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies of this kind cut text into pieces; merges never cross a cut.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for ASCII text, which the standard library's engine cuts several times faster.
ASCII_PIECES = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+"
)
# A white-space character after another character always starts a piece.
PIECE_START = regex.compile(r"(?<=\S)\s")
STRETCH = 1 << 16  # characters cut into pieces at a time
CACHED_PIECES = 200_000
DECODED_TOKENS = 1 << 14  # tokens joined at a time when decoding
RETURNED_TEXTS = 256  # texts whose results a task holds at a time

RESULT = "token_ids binary, n_tokens long, decoded string"


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: printable bytes stand
    for themselves, the others take the characters from U+0100 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[int, int]], merged: list[int], lengths: dict[int, int]) -> int:
    """How many bytes, from the start of a merge on, can decide whether it takes place.

    A merge of (left, right) fails only if a merge of higher priority takes ``right``, or a
    symbol at its right edge while it forms, away to the right; that one again depends only
    on merges of still higher priority. Following these chains in order of priority gives
    their greatest reach.
    """
    edge: dict[int, tuple[int, ...]] = {}  # a symbol and those that end where it ends
    beyond: dict[int, int] = {}  # greatest reach after a symbol that is the left part of a merge
    most = 1
    for (left, right), whole in zip(merges, merged, strict=True):
        ends = edge.get(right, (right,))
        reach = lengths[right] + max(beyond.get(symbol, 0) for symbol in ends)
        beyond[left] = max(beyond.get(left, 0), reach)
        edge[whole] = (whole, *ends)
        most = max(most, lengths[left] + reach)
    return most


class _PieceCodes(dict):
    """Packed token ids by piece, encoded at first sight; pieces long unseen are forgotten."""

    def __init__(self, codec: BytePairCodec) -> None:
        super().__init__()
        self.codec = codec
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        codes = self.older.get(piece) or b"".join(self.codec.stream(piece.encode("utf-8")))
        if len(piece) <= 64:
            self[piece] = codes
        return codes

    def forget(self) -> None:
        if len(self) > CACHED_PIECES:
            self.older = dict(self)
            self.clear()


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a byte-level BPE file (its JSON text)."""

    def __init__(self, vocabulary: str) -> None:
        model = json.loads(vocabulary)
        ids, symbols = model["model"]["vocab"], byte_symbols()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["model"]["merges"]]
        self.special = {token["content"]: token["id"] for token in model["added_tokens"]}
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: content.encode("utf-8") for content, i in self.special.items()}
        self.first = [0] * 256
        for symbol, byte in symbols.items():
            self.first[byte] = ids[symbol]
        merges = [(ids[left], ids[right]) for left, right in pairs]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.merged = [ids[left + right] for left, right in pairs]
        self.lookahead = sufficient_lookahead(merges, self.merged, {i: len(b) for i, b in self.bytes_of.items()})
        self.known = _PieceCodes(self)
        self.cuts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to these symbols, each time the first of the best rank."""
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            symbols[at : at + 2] = [self.merged[best]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), none)
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), none)
        return symbols

    def stream(self, piece: bytes) -> Iterator[bytes]:
        """Token ids of one piece as little-endian unsigned 32-bit integers, as they become stable."""
        window = 2 * self.lookahead
        at = 0
        while at < len(piece):
            symbols = self.merge([self.first[byte] for byte in piece[at : at + window]])
            if at + window < len(piece):
                stable, end = 0, 0
                while end + len(self.bytes_of[symbols[stable]]) <= window - self.lookahead:
                    end += len(self.bytes_of[symbols[stable]])
                    stable += 1
                symbols = symbols[:stable]
                at += end
            else:
                at = len(piece)
            yield struct.pack(f"<{len(symbols)}I", *symbols)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.cuts.split(text) if self.cuts else [text]:
            if part in self.special:
                out.append(struct.pack("<I", self.special[part]))
                continue
            at = 0
            while at < len(part):
                cut = PIECE_START.search(part, at + STRETCH) if len(part) > at + STRETCH else None
                end = cut.start() if cut else len(part)
                stretch = part[at:end]
                pieces = (ASCII_PIECES if stretch.isascii() else PIECES).findall(stretch)
                out.append(b"".join(map(self.known.__getitem__, pieces)))
                self.known.forget()
                at = end
        return b"".join(out)

    def decode(self, token_ids: bytes) -> str:
        """The text of packed token ids; bytes that form no character become U+FFFD."""
        ids, state = np.frombuffer(token_ids, "<u4"), codecs.getincrementaldecoder("utf-8")("replace")
        out = [
            state.decode(b"".join(map(self.bytes_of.__getitem__, ids[at : at + DECODED_TOKENS].tolist())))
            for at in range(0, len(ids), DECODED_TOKENS)
        ]
        return "".join([*out, state.decode(b"", final=True)])


def encoded_frames(codec: BytePairCodec, batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Results of all texts in order, in frames of a few texts, so that a task never holds those of a whole batch."""
    for texts in (batch[at : at + RETURNED_TEXTS] for batch in batches for at in range(0, len(batch), RETURNED_TEXTS)):
        token_ids = [codec.encode(text or "") for text in texts]
        yield pd.DataFrame({
            "token_ids": token_ids,
            "n_tokens": [len(ids) // 4 for ids in token_ids],
            "decoded": [codec.decode(ids) for ids in token_ids],
        })


def encode_documents(documents: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Add a column ``encoded`` with token_ids (packed little-endian unsigned 32-bit
    integers, as token files hold them), n_tokens and decoded, the text they give back.

    Every row is kept with its columns, an older ``encoded`` aside. A null text counts as
    empty and has no tokens. The driver reads the vocabulary file and sends it to the
    executors; its size doesn't depend on the documents.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf(RESULT)
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from encoded_frames(BytePairCodec(vocabulary.value), batches)

    return documents.withColumn("encoded", encoded(F.col(text)))
