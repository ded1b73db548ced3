"""Byte-level BPE encoding and decoding by tree reduction.

The split pattern cuts a text into matches that encode on their own. A match that
isn't a token is encoded in halves, down to a few bytes, and neighbours are
joined: token sequences are right when every two neighbouring tokens, encoded
together, come out unchanged. Where that fails at the seam, a window around it is
encoded anew and grows until both its edges are stable, so the result is the one
that encoding the whole at once would give. Matches repeat a lot, so their ids are
remembered.
Decoding joins the halves of an id sequence in the same way, with no seams to mend.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from feederlens.llm.text import map_columns

# The split pattern of the vocabularies, and white space as it means it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MATCHES = regex.compile(PATTERN.replace(r"[^\s", f"[^{WHITE}").replace(r"\S", f"[^{WHITE}]").replace(r"\s", f"[{WHITE}]"))

# Longer matches, in characters, aren't remembered.
LONG = 256
# Matches and halves of up to this many bytes are encoded at once.
SHORT = 8
# Ids that are decoded at once, without halving.
LEAF = 256
# Matches, and seams, remembered by a task at most.
REMEMBERED = 300_000


class Encoder:
    """Encodes texts to packed 32-bit ids and back, for a vocabulary of token ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._plain = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._matches = _Matches(self)
        self._stable = lru_cache(REMEMBERED)(self._unchanged)

    def encode(self, text: str) -> bytes:
        if len(self._matches) > REMEMBERED:
            self._matches.clear()
        return b"".join(map(self._matches.__getitem__, _MATCHES.findall(text)))

    def encode_at_once(self, text: str) -> bytes:
        """The same ids from the tokenizer library, which is faster for texts without very long matches."""
        return array("I", self._plain.encode_ordinary(text)).tobytes()

    def encode_match(self, match: bytes) -> list[int]:
        if match in self.ranks:
            return [self.ranks[match]]
        if len(match) <= SHORT:
            return self._plain._encode_single_piece(match)
        middle = len(match) // 2
        return self._join(self.encode_match(match[:middle]), self.encode_match(match[middle:]))

    def _unchanged(self, a: int, b: int) -> bool:
        return self._plain._encode_single_piece(self.tokens[a] + self.tokens[b]) == [a, b]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        if self._stable(left[-1], right[0]):
            return left + right
        width = 4
        while True:
            i, j = max(0, len(left) - width), min(len(right), width)
            seam = self._plain._encode_single_piece(self.decode(left[i:] + right[:j]))
            if (not i or self._stable(left[i - 1], seam[0])) and (j == len(right) or self._stable(seam[-1], right[j])):
                return left[:i] + seam + right[j:]
            width *= 2

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= LEAF:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class _Matches(dict):
    """Ids of matches, encoded when first asked for."""

    def __init__(self, encoder: Encoder) -> None:
        super().__init__()
        self.encoder = encoder

    def __missing__(self, match: str) -> bytes:
        ids = array("I", self.encoder.encode_match(match.encode())).tobytes()
        if len(match) <= LONG:
            self[match] = ids
        return ids


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    """The encoder for the contents of a rank file: lines of base64 token and rank. A worker keeps it."""
    return Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def load_encoder(ranks_path: str) -> Encoder:
    return _encoder(read_ranks(ranks_path))


def read_ranks(ranks_path: str) -> bytes:
    with open(ranks_path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids array<int>``, the tokens of each whole text; null counts as empty.

    ``ranks_path`` is a file on the machine that plans the job; its contents
    travel with the tasks. Special tokens in a text are ordinary text.
    """
    ranks = read_ranks(ranks_path)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder = _encoder(ranks)
        ids = [encoder.encode(t.as_py()) if t.is_valid else b"" for t in batch["text"]]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return map_columns(docs, encode, "ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``ids`` with ``decoded``, the bytes they stand for; null ids give null."""
    ranks = read_ranks(ranks_path)

    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder = _encoder(ranks)
        return [pa.array([encoder.decode(i.values.to_pylist()) if i.is_valid else None for i in batch["ids"]], pa.binary())]

    return map_columns(encoded, decode, "decoded binary", by="ids", drop=("ids",))
