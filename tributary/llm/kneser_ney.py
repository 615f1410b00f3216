"""Interpolated modified Kneser-Ney language model over runs of three words, counted in Spark and read through memory maps.

Training runs in two Spark jobs. The first counts every word; each bucket of word hashes is written as one sorted
array, and a word's place in them is its id. The second counts every run of three ids, placed by its middle word. So the
task that writes a run also knows all that stands before and after the pairs in it, which is what smoothing needs, and
no pair is shuffled. Only runs around a frequent word are spread over all buckets, and their sums are added up in one
more step. Tasks combine and compress counts before they are shuffled. Only file names and totals reach the driver.
Scoring maps the arrays into each worker's memory, where the operating system shares and drops their pages.

Tokens are white-space separated words with A-Z in lower case, and one end for each text. Words never seen share the
probability that an even choice among all words leaves them.

Defined results: null texts are empty ones, whose only token is the end; with nothing to learn from, every token has
probability one.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared_arrays import mapped_array, write_array
from tributary.llm.text import HashedBlock, hash_block, mix, text_blocks, with_result
from tributary.session import work_dir

RESULT = "struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double>"
_ARROW = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

_END = np.uint64(0x454E44)
_FLUSH_TOKENS = 2_000_000
_BLOCK_TEXT = 4 << 20
_BATCH_BYTES = 8 << 20
_STAT_BITS = 14

#: What is summed for a pair or a word: different words before it, then words after it, by how often each follows.
_STATS = ("endings", "total", "once", "twice", "more")
_ROW = "bucket int, chunk binary, written string"
_WORDS = ("<u8", "<i8")
_RUNS = ("<u8", "<u8", "<u8", "<i8")
_SUMS = ("<i8", "<u8", "<u8", *("<i8",) * len(_STATS))

#: How the last bits of a table's keys are stored. Words keep all 64 bits, since their keys alone tell them apart.
_LOW = {"word": "<u4", "pair": "<u2", "followers": "<u2", "triple": "<u2"}

#: Kinds of runs, by how many of the middle and the first word are frequent; they take two bits of a bucket's number.
_KIND_BITS = 2


@dataclass
class SortedCounts:
    """Sorted 64-bit keys with ``width`` counts each, one file for each value of their top ``bits``.

    A file holds its distinct rows of counts, the next 32 bits of each key, the bits below them (as many as ``low`` has),
    and for each key the number of its row. ``starts`` numbers all keys through.
    """

    bits: int
    width: int
    low: str
    files: list[str]
    kinds: list[int]
    starts: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place (-1 if missing) and counts of each of some sorted keys."""
        places, counts = np.full(len(wanted), -1, np.int64), np.zeros((len(wanted), self.width), np.int64)
        edges = np.searchsorted(_top(wanted, self.bits), np.arange((1 << self.bits) + 1))
        for k in np.flatnonzero(np.diff(edges)).tolist():
            if not self.files[k]:
                continue
            part, data, n = slice(edges[k], edges[k + 1]), mapped_array(self.files[k], "u1"), int(self.starts[k + 1] - self.starts[k])
            lows_at = 8 * self.kinds[k] * self.width + 4 * n
            numbers_at = lows_at + np.dtype(self.low).itemsize * n
            rows = data[: lows_at - 4 * n].view("<i8").reshape(-1, self.width)
            highs, lows = data[lows_at - 4 * n : lows_at].view("<u4"), data[lows_at:numbers_at].view(self.low)
            numbers = data[numbers_at:].view(f"<u{(len(data) - numbers_at) // n}")
            at, known = _search(highs, lows, *_halves(wanted[part], self.bits, self.low))
            places[part] = np.where(known, at + self.starts[k], -1)
            counts[part] = np.where(known[:, None], rows[numbers[at]], 0)
        return places, counts

    def counts_of(self, keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Counts of the wanted keys, in any order; 0 for the others."""
        counts, at = np.zeros((len(keys), self.width), np.int64), np.flatnonzero(wanted)
        at = at[np.argsort(keys[at])]
        counts[at] = self.find(keys[at])[1]
        return counts


@dataclass
class Model:
    """Counts of words, pairs and runs of three, per-word sums for smoothing, and the totals and discounts of all levels.

    ``followers`` says what follows a pair. It leaves out pairs followed by one word once, which most pairs are.
    """

    words: SortedCounts
    tokens: int
    pairs: SortedCounts | None = None
    followers: SortedCounts | None = None
    triples: SortedCounts | None = None
    stats: dict[int, str] = field(default_factory=dict)
    endings: float = 1.0
    spare: float = 1.0
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    triple_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))

    @property
    def distinct(self) -> int:
        return int(self.words.starts[-1])

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Id (-1 if unknown) and training count of every word."""
        distinct, back = np.unique(hashes, return_inverse=True)
        ids, counts = self.words.find(distinct)
        return ids[back], counts[back, 0]

    def _keys(self, kind: np.ndarray | int, place: np.ndarray, hashed: np.ndarray) -> np.ndarray:
        """The kind, then the bucket of a place, then a hash."""
        bits = self.words.bits
        bucket = np.asarray(kind).astype(np.uint64) << np.uint64(bits) | _top(mix(place), bits).astype(np.uint64)
        return bucket << np.uint64(64 - bits - _KIND_BITS) | hashed >> np.uint64(bits + _KIND_BITS)

    def triple_keys(self, kind: np.ndarray | int, first: np.ndarray, middle: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Runs lie with their middle word; if it is frequent, with the first one too; if both are, with all three."""
        place = middle + _salt(kind, 0, first) + _salt(kind, 1, last)
        return self._keys(kind, place, mix(_pair_hash(first, middle) + last))

    def pair_keys(self, kind: np.ndarray | int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Pairs lie with their first word, or with both if it is frequent (kind 1)."""
        return self._keys(kind, first + _salt(kind, 0, second), _pair_hash(first, second))

    def follower_keys(self, kind: np.ndarray | int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """What follows a pair lies with its second word, or with both if that is frequent (kinds 1 and 2)."""
        return self._keys(kind, second + _salt(kind, 0, first), _pair_hash(first, second))

    def contexts(self, block: HashedBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token: id, training count, ids of the token before and of the one before that, and the kind of the run.

        Before the start of a text stands the id ``distinct``.
        """
        ids, counts = self.word_ids(block.hashes)
        starts = block.offsets[:-1]
        before, often = np.roll(ids, 1), np.roll(counts, 1) > self.tokens >> self.words.bits
        before[starts], often[starts] = self.distinct, True
        earlier, both = np.roll(before, 1), np.roll(often, 1)
        earlier[starts], both[starts] = self.distinct, True
        return ids, counts, before, earlier, often.astype(np.int64) + (often & both)

    def word_stats(self, ids: np.ndarray) -> np.ndarray:
        """The per-word sums of known ids, one column each."""
        distinct, back = np.unique(ids, return_inverse=True)
        found, size = np.zeros((len(distinct), len(_STATS))), 1 << _STAT_BITS
        edges = np.searchsorted(distinct, np.arange(0, self.distinct + size + 1, size))
        for k in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[k], edges[k + 1])
            found[part] = mapped_array(self.stats[k], "<f4").reshape(-1, len(_STATS))[distinct[part] - k * size]
        return found[back]


def _top(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _halves(keys: np.ndarray, bits: int, low: str) -> tuple[np.ndarray, np.ndarray]:
    """The 32 bits of each key after its top ``bits``, and those below them that fit the type ``low``."""
    rest = keys << np.uint64(bits)
    unused = np.uint64(32 - 8 * np.dtype(low).itemsize)
    return (rest >> np.uint64(32)).astype("<u4"), ((rest & np.uint64(0xFFFFFFFF)) >> unused).astype(low)


def _search(highs: np.ndarray, lows: np.ndarray, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among sorted ones, all in two halves, and whether it is there."""
    at = np.searchsorted(highs, high)
    while True:
        here = np.minimum(at, len(highs) - 1)
        same = (at < len(highs)) & (highs[here] == high)
        behind = same & (lows[here] < low)
        if not behind.any():
            return here, same & (lows[here] == low)
        at = at + behind


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first + np.uint64(1)) + second)


def _salt(kind: np.ndarray | int, above: int, ids: np.ndarray) -> np.ndarray:
    """A hash of the ids where the kind is above a number, else 0."""
    return np.where(np.asarray(kind) > above, mix(ids + np.uint64(above + 1)), np.uint64(0))


def _tokens(column: pa.Array) -> Iterator[HashedBlock]:
    """Word hashes of each text followed by its end."""
    for first, texts in text_blocks(column, _BLOCK_TEXT):
        block = hash_block(first, texts, fold_case=True)
        hashes = np.insert(block.hashes, block.offsets[1:], _END)
        yield HashedBlock(first, hashes, block.offsets + np.arange(len(block.offsets)))


def _summed(key: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, in order of the keys, and the sum of its counts."""
    order = np.argsort(key)
    ordered = key[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(key)])
    return order[first], np.add.reduceat(counts[order], first, axis=0) if len(first) else counts


def _edges(bucket: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)).tolist()
    return list(zip(edges[:-1], edges[1:], strict=True))


def _rows(bucket: list[int], chunk: list[bytes | None], written: list[str | None]) -> pa.RecordBatch:
    kinds = pa.int32(), pa.binary(), pa.string()
    columns = [pa.array(x, kind) for x, kind in zip((bucket, chunk, written), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "chunk", "written"])


def _notes(notes: list[dict]) -> pa.RecordBatch:
    return _rows([note["bucket"] for note in notes], [None] * len(notes), list(map(json.dumps, notes)))


def _chunks(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each bucket (given in order): first all low bytes of a column, then the next ones, which packs well."""
    numbers, chunks, size = [], [], 0
    for a, b in _edges(bucket):
        numbers.append(int(bucket[a]))
        planes = b"".join(np.ascontiguousarray(c[a:b]).view(np.uint8).reshape(b - a, -1).T.tobytes() for c in columns)
        chunks.append((b - a).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True))
        size += len(chunks[-1])
        if size >= _BATCH_BYTES:
            yield _rows(numbers, chunks, [None] * len(chunks))
            numbers, chunks, size = [], [], 0
    yield _rows(numbers, chunks, [None] * len(chunks))


def _unpacked(chunks: list[bytes], kinds: tuple[str, ...]) -> list[np.ndarray]:
    """The columns of all chunks."""
    parts, widths = [[] for _ in kinds], [np.dtype(kind).itemsize for kind in kinds]
    for chunk in chunks:
        n, at = int.from_bytes(chunk[:8], "little"), 0
        planes = pa.decompress(memoryview(chunk)[8:], n * sum(widths), "zstd")
        for part, kind, width in zip(parts, kinds, widths, strict=True):
            turned = np.frombuffer(planes, np.uint8, n * width, at).reshape(width, n).T
            part.append(np.ascontiguousarray(turned).view(kind).ravel())
            at += n * width
    return [np.concatenate(part) for part in parts]


def _gathered(batches: Iterator[pa.RecordBatch], kinds: tuple[str, ...]) -> tuple[list[str], Iterator[tuple[int, list[np.ndarray]]]]:
    """The notes among the rows, and the columns of one bucket after the other."""
    notes, chunks = [], defaultdict(list)
    for batch in batches:
        for bucket, chunk, note in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if chunk is None:
                notes.append(note)
            else:
                chunks[bucket].append(chunk)
    return notes, ((bucket, _unpacked(chunks.pop(bucket), kinds)) for bucket in sorted(chunks))


def _sums(batches: Iterator[pa.RecordBatch]) -> tuple[list[str], Iterator[tuple[int, list[np.ndarray]]]]:
    """The notes among the rows, and one bucket of sums after the other; a row holds sums of several buckets."""

    def buckets() -> Iterator[tuple[int, list[np.ndarray]]]:
        for _, (bucket, *columns) in groups:
            order = np.argsort(bucket, kind="stable")
            for a, b in _edges(bucket[order]):
                yield int(bucket[order[a]]), [column[order[a:b]] for column in columns]

    notes, groups = _gathered(batches, _SUMS)
    return notes, buckets()


def _counted(docs: DataFrame, text: str, bits: int, parts: Callable[[HashedBlock], tuple[np.ndarray, ...]]) -> DataFrame:
    """Count what ``parts`` makes of the tokens, a key and its columns, combined over some million tokens at a time."""

    def flush(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        key, *columns = map(np.concatenate, zip(*held, strict=True))
        at, n = _summed(key, np.ones(len(key), np.int64))
        bucket = _top(key[at], bits)
        order = np.lexsort((columns[0][at], bucket))
        at, n = at[order], n[order]
        yield from _chunks(bucket, *(column[at] for column in columns), n)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for block in _tokens(batch.column(0)):
                held.append(parts(block))
                size += len(held[-1][0])
                if size >= _FLUSH_TOKENS:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    return docs.select(F.col(text).cast("string")).mapInArrow(work, _ROW).repartition("bucket")


def _write_bucket(folder: str, level: str, bits: int, bucket: int, key: np.ndarray, counts: np.ndarray) -> dict:
    """Write sorted keys with their rows of counts, and note what the file holds."""
    mark = np.zeros(len(key), np.uint64)
    for column in counts.T:
        mark = mix(mark + column.astype(np.uint64) + np.uint64(1))
    _, first, numbers = np.unique(mark, return_index=True, return_inverse=True)
    halves = _halves(key, bits, _LOW[level])
    parts = counts[first].ravel(), *halves, numbers.astype(np.min_scalar_type(len(first)))
    file = write_array(folder, np.concatenate([part.view(np.uint8) for part in parts]))
    ones = [int((counts[:, 0] == c).sum()) for c in (1, 2, 3, 4)]
    size = {"size": len(key), "kinds": len(first), "total": int(counts[:, 0].sum())}
    return {"level": level, "bucket": bucket, "ones": ones, "file": file} | size


def _table(level: str, notes: list[dict], bits: int, width: int) -> SortedCounts:
    by_bucket = {note["bucket"]: note for note in notes}
    found = [by_bucket.get(k, {"file": "", "kinds": 0, "size": 0}) for k in range(1 << bits)]
    starts = np.concatenate([[0], np.cumsum([note["size"] for note in found])]).astype(np.int64)
    return SortedCounts(bits, width, _LOW[level], [note["file"] for note in found], [note["kinds"] for note in found], starts)


def discounts(ones: np.ndarray) -> np.ndarray:
    """What modified smoothing takes from counts 0, 1, 2 and more, given how many keys were counted 1 to 4 times."""
    if not np.all(ones):
        return np.array([0.0, 0.5, 1.0, 1.5])
    share = ones[0] / (ones[0] + 2 * ones[1])
    taken = [k - (k + 1) * share * ones[k] / ones[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *np.clip(taken, [0.05] * 3, [0.95, 1.95, 2.95])])


def count_words(docs: DataFrame, text: str, folder: str) -> Model:
    """First job: the word table."""
    bits = max(4, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4 - 1).bit_length()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, (key, n) in _gathered(batches, _WORDS)[1]:
            at, n = _summed(key, n)
            yield _notes([_write_bucket(folder, "word", bits, bucket, key[at], n[:, None])])

    counted = _counted(docs, text, bits, lambda block: (block.hashes, block.hashes))
    notes = [json.loads(row.written) for row in counted.mapInArrow(write, _ROW).collect()]
    return Model(_table("word", notes, bits, 1), sum(note["total"] for note in notes))


def count_runs(docs: DataFrame, text: str, folder: str, model: Model) -> Model:
    """Second job: the tables of runs of three words and of pairs, and the per-word sums.

    A pair or word counts once for each different word before it. At the start of a text nothing differs, so there
    every occurrence counts.
    """
    bits = model.words.bits + _KIND_BITS
    words_from = 1 << bits
    no_word, none = np.zeros(1, np.uint64), [np.zeros(1, np.int64)]

    def triples(block: HashedBlock) -> tuple[np.ndarray, ...]:
        ids, _, before, earlier, kind = model.contexts(block)
        first, middle, last = (x.astype(np.uint64) for x in (earlier, before, ids))
        return model.triple_keys(kind, first, middle, last), middle, first, last

    def followers(n: np.ndarray) -> np.ndarray:
        return np.column_stack([n, n == 1, n == 2, n > 2]).astype(np.int64)

    def send(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """Sums of a whole task, those of some buckets in one row, so that rows stay few however many buckets there are."""
        if held:
            parts = [np.broadcast_arrays(*part) for part in held]
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
            group = columns[0] % (1 << model.words.bits) >> 2
            order = np.lexsort((columns[0], group))
            yield from _chunks(group[order], *(column[order] for column in columns))

    def word_sums(pairs: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
        """Combined sums of words, from whole pairs and how many different words stand before each."""
        if pairs:
            first, second, n = map(np.concatenate, zip(*pairs, strict=True))
            at, before = _summed(second, np.ones(len(second), np.int64))
            yield word_bucket(second[at]), second[at], no_word, before, *none * 4
            at, after = _summed(first, followers(n))
            yield word_bucket(first[at]), first[at], no_word, *none, *after.T

    def word_bucket(ids: np.ndarray) -> np.ndarray:
        return words_from + (ids >> np.uint64(_STAT_BITS)).astype(np.int64)

    def write_followers(bucket: int, key: np.ndarray, after: np.ndarray) -> Iterator[pa.RecordBatch]:
        several = after[:, 0] > 1
        if several.any():
            yield _notes([_write_bucket(folder, "followers", bits, bucket, key[several], after[several])])

    def write_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, partial = [], []
        for bucket, (middle, first, last, n) in _gathered(batches, _RUNS)[1]:
            kind = bucket >> model.words.bits
            key = model.triple_keys(kind, first, middle, last)
            at, n = _summed(key, n)
            key, first, middle, last = key[at], first[at], middle[at], last[at]
            inner = middle != np.uint64(model.distinct)

            ending = model.pair_keys(min(kind, 1), middle, last)
            at, before = _summed(ending, np.where(inner, 1, n))
            if kind:
                partial.append((_top(ending[at], bits), middle[at], last[at], before, *none * 4))
            else:
                yield _notes([_write_bucket(folder, "pair", bits, bucket, ending[at], before[:, None])])
                pairs.append((middle[at], last[at], before))

            if inner.any():
                key, first, middle, n = key[inner], first[inner], middle[inner], n[inner]
                yield _notes([_write_bucket(folder, "triple", bits, bucket, key, n[:, None])])
                context = model.follower_keys(kind, first, middle)
                at, after = _summed(context, followers(n))
                if kind > 1:
                    partial.append((_top(context[at], bits), first[at], middle[at], *none, *after.T))
                else:
                    yield from write_followers(bucket, context[at], after)
        yield from send([*partial, *word_sums(pairs)])

    def write_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the pairs of frequent words, whose runs lay in several buckets, and combine the sums of words."""
        notes, buckets = _sums(batches)
        yield _rows([0] * len(notes), [None] * len(notes), notes)
        pairs, partial = [], []
        for bucket, (first, second, *counts) in buckets:
            kind = bucket >> model.words.bits
            if bucket >= words_from:
                at, summed = _summed(first, np.column_stack(counts))
                partial.append((np.array([bucket]), first[at], no_word, *summed.T))
            elif kind == 1:
                key = model.pair_keys(kind, first, second)
                at, before = _summed(key, counts[0])
                yield _notes([_write_bucket(folder, "pair", bits, bucket, key[at], before[:, None])])
                pairs.append((first[at], second[at], before))
            else:
                key = model.follower_keys(kind, first, second)
                at, after = _summed(key, np.column_stack(counts[1:]))
                yield from write_followers(bucket, key[at], after)
        yield from send([*partial, *word_sums(pairs)])

    def write_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notes, buckets = _sums(batches)
        yield _rows([0] * len(notes), [None] * len(notes), notes)
        for bucket, (ids, _, *counts) in buckets:
            block = bucket - words_from
            at, summed = _summed(ids, np.column_stack(counts))
            total, endings = np.zeros((1 << _STAT_BITS, len(_STATS)), "<f4"), summed[:, 0]
            total[ids[at].astype(np.int64) - (block << _STAT_BITS)] = summed
            ones = [int((endings == c).sum()) for c in (1, 2, 3, 4)] + [int((endings > 2).sum())]
            file = write_array(folder, total)
            yield _notes([{"level": "sums", "bucket": block, "total": int(endings.sum()), "ones": ones, "file": file}])

    found = _counted(docs, text, bits, triples).mapInArrow(write_triples, _ROW).repartition("bucket")
    found = found.mapInArrow(write_frequent, _ROW).repartition("bucket").mapInArrow(write_sums, _ROW)
    notes = [json.loads(row.written) for row in found.select("written").collect()]
    levels = "triple", "pair", "followers", "sums"
    triple, pair, after, blocks = ([note for note in notes if note["level"] == level] for level in levels)
    model.triples, model.pairs = _table("triple", triple, bits, 1), _table("pair", pair, bits, 1)
    model.followers = _table("followers", after, bits, len(_STATS) - 1)
    model.triple_discounts = discounts(np.sum([note["ones"] for note in triple] or [[0] * 4], 0))
    model.pair_discounts = discounts(np.sum([note["ones"] for note in pair], 0))
    ones = np.sum([note["ones"] for note in blocks], 0)
    model.word_discounts = discounts(ones[:4])
    model.stats = {note["bucket"]: note["file"] for note in blocks}
    model.endings = float(sum(note["total"] for note in blocks))
    model.spare = float(model.word_discounts[1:] @ [ones[0], ones[1], ones[4]]) / model.endings
    return model


def fit(docs: DataFrame, text: str = "text") -> Model:
    """Train on all texts. The arrays lie in a new folder under the checkpoint folder, as long as that is kept."""
    folder = work_dir(docs.sparkSession, "kneser-ney")
    model = count_words(docs, text, folder)
    return count_runs(docs, text, folder, model) if model.tokens else model


def _interpolated(n: np.ndarray, followers: np.ndarray, taken: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probability after a context, given what follows it; that after the shorter context where it was never seen."""
    total = followers[:, 0]
    joint = (n - taken[np.minimum(n, 3)] + followers[:, 1:] @ taken[1:] * shorter) / np.where(total > 0, total, 1)
    return np.where(total > 0, joint, shorter)


def token_scores(model: Model, block: HashedBlock) -> tuple[np.ndarray, np.ndarray]:
    """Training count and log10 probability of every token after the two before it."""
    if model.pairs is None or model.followers is None or model.triples is None:
        return np.zeros(len(block.hashes), np.int64), np.zeros(len(block.hashes))
    ids, counts, before, earlier, kind = model.contexts(block)
    first, middle, last = (x.astype(np.uint64) for x in (earlier, before, ids))
    known = ids >= 0
    even = model.spare / (model.distinct + 1)
    endings = np.where(known, model.word_stats(np.maximum(ids, 0))[:, 0], 0)
    alone = (endings - model.word_discounts[np.minimum(endings, 3).astype(int)]) / model.endings + even

    pairs = model.pairs.counts_of(model.pair_keys(np.minimum(kind, 1), middle, last), known & (before >= 0))[:, 0]
    after_word = np.where((before >= 0)[:, None], model.word_stats(np.maximum(before, 0))[:, 1:], 0)
    second = _interpolated(pairs, after_word, model.pair_discounts, alone)

    seen = np.roll(pairs, 1) > 0
    seen[block.offsets[:-1]] = False
    after_pair = model.followers.counts_of(model.follower_keys(kind, first, middle), seen)
    after_pair[seen & (after_pair[:, 0] == 0)] = 1, 1, 0, 0
    triples = model.triples.counts_of(model.triple_keys(kind, first, middle, last), known & seen)
    return counts, np.log10(_interpolated(triples[:, 0], after_pair, model.triple_discounts, second))


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> tuple[DataFrame, str]:
    """Add a struct column with the log10 probability of each text, plain and smoothed; return its name too.

    The plain score counts single words, each with half an occurrence added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_block(model: Model, block: HashedBlock) -> pa.Array:
        counts, scores = token_scores(model, block)
        plain = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
        starts = block.offsets[:-1]
        sums = [np.add.reduceat(values, starts) for values in ((counts > 0).astype(np.int64), plain, scores)]
        return pa.StructArray.from_arrays([pa.array(x) for x in (np.diff(block.offsets), *sums)], fields=list(_ARROW))

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([pa.array([], _ARROW), *(of_block(shared.value, block) for block in _tokens(column))])

    return with_result(docs, "language_model", work, RESULT, text)
