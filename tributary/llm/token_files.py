"""Token ids of whole documents in compact files that give any token by its number.

A file holds its ids as directly addressable codes. Every id is split into chunks of 8 bits. The lowest chunks of all ids
form the first level, and a bit for each says whether the id goes on in the next level, which holds only the chunks of
such ids. A directory counts the set bits before every 512th, so a token's place in the next level takes one look-up
and a count within 64 bytes; nothing before it is decoded. Small ids, which byte-pair vocabularies give to
frequent pieces, take 9 bits. All parts start at multiples of 8 bytes, so a trainer can map a file into memory.

Spark sorts the documents by key, and each task tokenises its share and writes it through Spark's own commit, on any
store Spark can write to: a task that runs again leaves no second copy.

Defined results: a null or empty text is its end token alone; repeated rows are written each by itself; documents
without a key come first; an empty table gives no files with documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.llm.packing import WordTokens
from tributary.llm.text import TextBlock, hash_block, mix, text_blocks
from tributary.session import cut_lineage

END_TOKEN = 0
#: A file is closed once it has this many tokens; documents are never cut.
FILE_TOKENS = 1 << 24
MAGIC = b"TOKENS01"
RANK_BITS = 512
_NO_KEY = np.iinfo(np.int64).min

#: White space that the tokenizer knows but word splitting does not, right before white space that both know.
_JOINED_SPACE = re.compile(rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[\x09-\x0d ]")
_LAST_SPACE = re.compile(rb"[\x09-\x0d ]*\Z")
_SPACES = np.uint64(0xE7037ED1A0B428DB)


class SpacedWordTokens(WordTokens):
    """Token ids of texts for byte-level vocabularies, which split before white space and keep it with the next word."""

    #: Plain letters, perhaps behind a space and before marks, are pieces that go straight to the vocabulary's merges.
    _SIMPLE = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-į]+)([!-&(-/:-@\[-`{-~]*)")

    def encode(self, word: bytes) -> list[int]:
        text = word.decode()
        simple = self._SIMPLE.fullmatch(text)
        if not simple:
            return self._by_whole_path(text)
        space, letters, marks = simple.groups()
        shown = letters if letters.isascii() else letters.translate(self.shown)
        ids = [token.id for token in self.tokenizer.model.tokenize("Ġ" + shown if space else shown)]
        return ids + self.marks(marks) if marks else ids

    def of_texts(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Ids of every text."""
        block = with_spaces(hash_block(0, texts, fold_case=False), texts)
        ids, bounds = self.of_block(block)
        odd = _JOINED_SPACE.search(b"\n".join([*texts, b""]))
        for k, text in enumerate(texts):
            if odd and _JOINED_SPACE.search(text):
                yield np.array(self.encode(text), "<u4")
            elif text[-1:].isspace():
                rest = self.encode(text[len(text.rstrip()) :])
                yield np.concatenate([ids[bounds[k] : bounds[k + 1]], np.array(rest, "<u4")])
            else:
                yield ids[bounds[k] : bounds[k + 1]]


def with_spaces(block: TextBlock, texts: list[bytes]) -> TextBlock:
    """The same words, each with the white space before it."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    begins = np.concatenate([[0], block.stops[:-1]])[: len(block.stops)]
    owned = np.diff(block.offsets) > 0
    begins[block.offsets[:-1][owned]] = (np.cumsum(lengths) - lengths)[owned]
    gaps = block.starts - begins
    spaces = np.where(gaps == 1, block.data[np.minimum(begins, len(block.data) - 1)], 0).astype(np.uint64)
    for w in np.flatnonzero(gaps > 1).tolist():
        spaces[w] = int.from_bytes(block.data[begins[w] : block.starts[w]].tobytes(), "big") % ((1 << 61) - 1) + 256
    return TextBlock(block.first, mix(block.hashes + mix(spaces + _SPACES)), block.offsets, block.data, begins, block.stops)


@lru_cache(maxsize=1)
def _tokens(vocabulary: str) -> SpacedWordTokens:
    """The word table of this worker, which later tasks find filled."""
    return SpacedWordTokens(vocabulary)


def _aligned(part: np.ndarray) -> bytes:
    made = part.tobytes()
    return made + bytes(-len(made) % 8)


class FileWriter:
    """Encodes documents one by one; until the file is closed it holds about 3 bytes for each token."""

    def __init__(self) -> None:
        self.size = 0
        self._keys: list[int] = []
        self._ends: list[int] = []
        self._levels: list[tuple[list[np.ndarray], list[np.ndarray]]] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        """Append a document."""
        self.size += len(ids)
        self._keys.append(key)
        self._ends.append(self.size)
        depth = 0
        while len(ids):
            if depth == len(self._levels):
                self._levels.append(([], []))
            chunks, bits = self._levels[depth]
            more = ids > 0xFF
            chunks.append(ids.astype("u1"))
            bits.append(more)
            ids, depth = ids[more] >> 8, depth + 1

    def close(self, order: tuple[int, int]) -> bytes:
        """The whole file; ``order`` ranks it among the files."""
        parts, sizes = [_aligned(np.array(self._keys, "<i8")), _aligned(np.array(self._ends, "<u8"))], []
        for chunks, bits in self._levels:
            more = np.concatenate(bits)
            bits.clear()
            counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype="<u4")
            sizes.append(len(more))
            parts += [_aligned(np.concatenate(chunks)), _aligned(np.packbits(more, bitorder="little"))]
            parts.append(_aligned(np.cumsum(counts, dtype="<u4") - counts))
            chunks.clear()
        header = np.array([*order, len(self._keys), *sizes, *[0] * (4 - len(sizes))], "<u8")
        return b"".join([MAGIC, header.tobytes(), *parts])


class TokenFile:
    """The ids of one file, read in place."""

    def __init__(self, content: bytes | memoryview) -> None:
        if bytes(content[:8]) != MAGIC:
            raise ValueError("not a token file")
        part, place, documents, *sizes = np.frombuffer(content, "<u8", 7, 8).tolist()
        self.order, self.size, self._at, self._content = (part, place), sizes[0], 64, content
        self.keys, self.ends = self._next("<i8", documents), self._next("<u8", documents).astype(np.int64)
        self._levels = [
            (self._next("u1", n), self._next("u1", -(-n // 8)), self._next("<u4", -(-n // RANK_BITS))) for n in sizes if n
        ]

    def _next(self, kind: str, count: int) -> np.ndarray:
        made = np.frombuffer(self._content, kind, count, self._at)
        self._at += -(-made.nbytes // 8) * 8
        return made

    def _set_before(self, level: int, place: int) -> int:
        """Number of ids before ``place`` that go on in the next level."""
        _, bits, ranks = self._levels[level]
        block = place // RANK_BITS
        inside = np.unpackbits(bits[block * RANK_BITS // 8 : place // 8 + 1], count=place % RANK_BITS, bitorder="little")
        return int(ranks[block]) + int(inside.sum())

    def tokens(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids of the tokens from ``start`` up to ``stop``."""
        if start >= stop:
            return np.empty(0, "<u4")
        chunks, bits, _ = self._levels[level]
        ids = chunks[start:stop].astype("<u4")
        more = np.unpackbits(bits[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start].view(bool)
        count = int(np.count_nonzero(more))
        if count:
            first = self._set_before(level, start)
            ids[more] |= self.tokens(first, first + count, level + 1) << np.uint32(8)
        return ids

    def token(self, number: int) -> int:
        """One id by its number in the file."""
        return int(self.tokens(number, number + 1)[0])


@contextmanager
def _rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Pass at most this many rows to a worker at once in the jobs that run inside."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_token: int = END_TOKEN
) -> None:
    """Write the ids of all documents, each followed by ``end_token``, in ascending order of an integer key.

    ``folder`` must be new. ``tokenizer`` is the path of a byte-level vocabulary on the machine that plans the job.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], "<u4")

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, place = _tokens(vocabulary.value), TaskContext.get().partitionId(), 0
        file = FileWriter()
        for batch in batches:
            keys = batch.column(0).fill_null(_NO_KEY).to_pylist()
            for first, texts in text_blocks(batch.column(1)):
                for number, ids in zip(keys[first : first + len(texts)], words.of_texts(texts), strict=True):
                    file.add(number, np.concatenate([ids, end]))
                    if file.size >= FILE_TOKENS:
                        yield pa.RecordBatch.from_pydict({"content": pa.array([file.close((part, place))], pa.binary())})
                        file, place = FileWriter(), place + 1
        if file.size:
            yield pa.RecordBatch.from_pydict({"content": pa.array([file.close((part, place))], pa.binary())})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text")).orderBy("key")
    made = rows.mapInArrow(files, "content binary").select(F.col("content").cast("string"))
    with _rows_per_batch(docs.sparkSession, 500):
        made.write.option("maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents back: ``part, place`` of their file, ``key``, ``start`` in the file and ``ids``, 4 bytes each."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_buffer())
                starts = np.concatenate([[0], file.ends[:-1]])
                for at in range(0, len(starts), 1000):
                    spans = list(zip(starts[at : at + 1000].tolist(), file.ends[at : at + 1000].tolist(), strict=True))
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([file.order[0]] * len(spans)),
                        "place": pa.array([file.order[1]] * len(spans)),
                        "key": pa.array([None if k == _NO_KEY else k for k in file.keys[at : at + 1000].tolist()], pa.int64()),
                        "start": pa.array([a for a, _ in spans]),
                        "ids": pa.array([file.tokens(a, b).tobytes() for a, b in spans], pa.binary()),
                    })

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(documents, "part bigint, place bigint, key bigint, start bigint, ids binary")


def place_in_corpus(documents: DataFrame) -> DataFrame:
    """Count ``start`` from the first token of the first file on; needs ``part, place, start, n_tokens``.

    The files are read here, one at a time in each task, and what the rows hold is kept, so they should be narrow. One task
    adds up the sizes of the files, one row for each.
    """
    with _rows_per_batch(documents.sparkSession, 1):
        rows = cut_lineage(documents)
    before = F.sum("size").over(Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1))
    files = rows.groupBy("part", "place").agg(F.sum("n_tokens").alias("size"))
    files = files.select("part", "place", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(files, ["part", "place"]).withColumn("start", F.col("start") + F.col("before")).drop("before", "part", "place")
