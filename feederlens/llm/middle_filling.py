"""Rearranging documents so that a model learns to fill in their middle.

A document is cut into units, a run of letters or any other character, and two
random places split it into prefix, middle and suffix. The middle goes to the end,
after marks that name the parts. Documents travel as pieces of some hundred units,
keyed by document and place in the output. A shuffle by document and a sort by place
bring them together, so a task streams documents through digests piece by piece.
To restore texts, the pieces are sorted once more, into the order that the marks tell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feederlens.llm.text import pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Where each part belongs in the text.
SECTION = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
UNITS = 1024

_ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_NOTHING = (None,) * 5


def _map_rows(table: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows that ``work`` makes of each partition, with ``columns`` (DDL)."""
    schema = StructType.fromDDL(columns)
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(work(batches), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), kinds, strict=True)], schema=kinds)

    return table.mapInArrow(run, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def unit_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin in UTF-8 bytes: a run of A-Z and a-z, or any other character; ``offsets`` bound the texts."""
    small = raw | 32
    letter = (small >= 97) & (small <= 122)
    starts = ~letter & ((raw & 0xC0) != 0x80)
    starts[1:] |= letter[1:] & ~letter[:-1]
    first = offsets[offsets < len(raw)]
    starts[first] |= letter[first]
    return np.flatnonzero(starts)


def _characters(raw: np.ndarray) -> int:
    return int(np.count_nonzero((raw & 0xC0) != 0x80))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Pieces of every document in output order; the first one says what the document is."""
    for batch in pieces(batches):
        raw, offsets = text_bytes(batch["text"])
        starts = unit_starts(raw, offsets)
        first = np.searchsorted(starts, offsets)
        for i, (row, doc, draws) in enumerate(zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "draws")), strict=True)):
            at = np.append(starts[first[i]:first[i + 1]], offsets[i + 1])
            n = len(at) - 1
            text = raw[offsets[i]:offsets[i + 1]].tobytes()
            a, b = sorted(h % (n + 1) for h in draws[:2])
            if not text or any(mark in text for mark in SECTION) or draws[2] % 100 >= 90:
                about, order = (doc, n, "plain", None, None), [(b"", 0, n)]
            else:
                suffix_first = draws[3] % 100 < 20
                about = (doc, n, "spm" if suffix_first else "psm", _characters(raw[at[0]:at[a]]), _characters(raw[at[a]:at[b]]))
                order = [(PREFIX, 0, a), (SUFFIX, b, n)]
                order = [*(order[::-1] if suffix_first else order), (MIDDLE, a, b)]
            place = 0
            for mark, start, end in order:
                parts = [raw[at[k]:at[min(k + UNITS, end)]].tobytes() for k in range(start, end, UNITS)]
                for part in ([mark, *parts] if mark else parts or [b""]):
                    yield (row, place, part, *(about if place == 0 else _NOTHING))
                    place += 1


def rearranged_pieces(docs: DataFrame) -> DataFrame:
    """The output of every document (``doc_id``, ``text``) in pieces.

    A row holds ``row``, a number for the document's row, ``place``, its order in the
    output, and ``part``, UTF-8 bytes. Marks are pieces of their own. Tasks hold whole
    documents in order. The piece at place 0 also holds ``doc_id``, ``n`` (units),
    ``form`` (plain, psm or spm), ``prefix_chars`` and ``middle_chars``.

    Draws depend on doc_id only. A null text is empty, and a null doc_id draws as an
    empty one. Texts that are empty or hold a mark stay plain, as does a tenth of the
    others. Repeated rows are documents of their own. ``docs`` has to be a stored
    table, so that a retried task numbers its rows as before. Cutting a text takes
    about ten times its size in memory.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", draws.alias("draws"))
    return _map_rows(numbered, _cut, f"row long, place long, part binary, {_ABOUT}").repartition("row").sortWithinPartitions("row", "place")


def rearranged_texts(docs: DataFrame) -> DataFrame:
    """The output of every document as a whole ``text``, with the columns that describe it."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, parts in groupby(_rows(batches), lambda piece: piece[0]):
            first = next(parts)
            yield (*first[3:], b"".join([first[2], *(p[2] for p in parts)]).decode())

    return _map_rows(rearranged_pieces(docs), join, f"{_ABOUT}, text string")


def _mark_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Digest each output and say where its pieces belong in the text, as its form and marks tell; the digest comes last."""
    for row, parts in groupby(_rows(batches), lambda piece: piece[0]):
        output, section, about = hashlib.sha256(), 0, None
        for _, place, part, *described in parts:
            about = about or described
            output.update(part)
            if about[2] != "plain" and part in SECTION:
                section = SECTION[part]
            else:
                yield (row, section, place, part, *_NOTHING, None)
        yield (row, len(SECTION), 0, None, *about, output.hexdigest())


def _digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    text = hashlib.sha256()
    for _, _, _, part, *about in _rows(batches):
        if part is not None:
            text.update(part)
        else:
            yield (*about, text.hexdigest())
            text = hashlib.sha256()


def rearranged_digests(docs: DataFrame) -> DataFrame:
    """What ``rearranged_pieces`` says of each document, ``output_sha256``, and ``restored_sha256`` of the text rebuilt from the output."""
    marked = _map_rows(rearranged_pieces(docs), _mark_sections,
                       f"row long, section long, place long, part binary, {_ABOUT}, output_sha256 string")
    return _map_rows(marked.sortWithinPartitions("row", "section", "place"), _digest_restored,
                     f"{_ABOUT}, output_sha256 string, restored_sha256 string")
