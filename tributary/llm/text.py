"""Text helpers shared by the corpus operators: Arrow text blocks, vectorised word hashing and result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

_SPACES = b"\x09\x0a\x0b\x0c\x0d\x20"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that near inputs give unrelated outputs (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * _STEP)


_VALUES = {fold: _letter_values(fold) for fold in (False, True)}
_INSIDE = np.ones(256, dtype=np.int8)
_INSIDE[list(_SPACES)] = 0


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            up = np.full(n, _BASE, dtype=np.uint64)
            down = np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)), dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class HashedBlock:
    """Words of some consecutive texts: ``hashes`` in order, text ``k`` owning words ``offsets[k]:offsets[k + 1]``."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray


@dataclass
class TextBlock(HashedBlock):
    """Hashed words with their letters: word ``w`` stands in the bytes ``starts[w]:stops[w]`` of ``data``."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def word(self, w: int) -> bytes:
        return self.data[self.starts[w] : self.stops[w]].tobytes()


def blobs(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of every text, None for null."""
    return column.cast(pa.large_binary()).to_pylist()


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``size`` bytes with the index of the first; null counts as empty."""
    first, held, block = 0, 0, []
    for text in blobs(column):
        block.append(text or b"")
        held += len(block[-1])
        if held >= size:
            yield first, block
            first, held, block = first + len(block), 0, []
    if block:
        yield first, block


def hash_block(first: int, texts: list[bytes], fold_case: bool) -> TextBlock:
    """Hash every white-space separated word of the texts to 64 bits, A-Z as a-z if ``fold_case``."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    if not len(data):
        none = np.empty(0, np.int64)
        return TextBlock(first, np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), data, none, none)
    up, down = _POWERS.of(len(data))
    sums = np.cumsum(_VALUES[fold_case][data] * up, dtype=np.uint64)
    edges = np.flatnonzero(np.diff(_INSIDE[data], prepend=np.int8(0)))
    starts, stops = edges[0::2], edges[1::2]
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[stops - 1] - before) * down[starts] + (stops - starts).astype(np.uint64))
    return TextBlock(first, hashes, np.concatenate([[0], np.searchsorted(starts, ends)]), data, starts, stops)


def hashed_blocks(column: pa.Array, fold_case: bool = False) -> Iterator[TextBlock]:
    """Word hashes of a text column, block by block."""
    for first, texts in text_blocks(column):
        yield hash_block(first, texts, fold_case)


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of the frame has that name."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_result(
    frame: DataFrame, wanted: str, work: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], kind: str, text: str = "text"
) -> tuple[DataFrame, str]:
    """Add what ``work`` makes of the text column as one struct column; return the frame and the column's name.

    The other columns do not pass through Python. The column takes a name that is free in the frame, so columns
    of the input never clash with it. The work runs once for each row, also where a later filter reads its result.
    Whole texts are long rows, so the session's Arrow batches are made smaller if they have more than ``BATCH_ROWS`` rows.
    """
    name = free_name(frame, wanted)
    settings = frame.sparkSession.conf
    if not 0 < int(settings.get(_BATCH_SETTING)) <= BATCH_ROWS:
        settings.set(_BATCH_SETTING, str(BATCH_ROWS))

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return work(columns)

    made = F.arrow_udf(apply, kind).asNondeterministic()
    return frame.withColumn(name, made(F.col(text))), name


def hash_bucket(column: str, parts: int) -> Column:
    """CRC-32 of the column as text, modulo ``parts``: a split that stays the same between runs."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts
