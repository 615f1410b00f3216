"""Removal of repeated passages, found by recompression.

Recompression rewrites texts in rounds. A round names every run of one symbol, then splits all symbols into two sides and
names every pair that steps from the first side to the second. A name is a hash of what it stands for, so all tasks
give equal runs and pairs the same name without asking each other, and a passage that occurs twice is rewritten
alike except near its ends. After some rounds a symbol stands for several words. Each symbol also knows how far
around it the texts had to agree for it to arise, so a window of words that holds this stretch must hold the symbol
wherever it occurs.

Spark groups the symbols: a window that holds a symbol of only one text cannot repeat and is dropped. What is left is
verified on the words themselves, as one fingerprint for each whole window, grouped to find the first text that has it.
A symbol or window in very many texts is counted within tasks first, and the joins that bring the verdicts back can be
split.

Defined results: null texts have no words; texts shorter than a window lose nothing; repeats within one text stay;
rows that share a key are never a source for each other; rows without a key lose nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import HashedBlock, blobs, hash_block, mix, text_blocks
from tributary.session import work_dir

WINDOW = 50
ROUNDS = 7
_RUN_EVERY = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Symbols:
    """Names of consecutive symbols, the text each stands in, and the words that had to agree for it to arise."""

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _name_runs(s: Symbols) -> Symbols:
    """One symbol for each run; that it ends there depends on the symbols beside it."""
    fresh = np.concatenate([[True], (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(s.name)) - 1
    length = (last - first + 1).astype(np.uint64)
    name = np.where(length > 1, mix(s.name[first] * _STEP + length), s.name[first])
    before, after = _beside(s)
    return Symbols(name, s.text[first], before[first], after[last])


def _beside(s: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of the symbols before and after begin and end; beyond a text's ends lies a word outside it."""
    same = s.text[1:] == s.text[:-1]
    before, after = s.low - 1, s.high + 1
    before[1:] = np.where(same, np.minimum(s.low[:-1], s.low[1:]), before[1:])
    after[:-1] = np.where(same, np.maximum(s.high[1:], s.high[:-1]), after[:-1])
    return before, after


def _name_pairs(s: Symbols, turn: int) -> Symbols:
    """One symbol for each step from the first side to the second; the sides change from round to round."""
    first_side = mix(s.name + np.uint64((turn + 1) * int(_STEP) % (1 << 64))) >> np.uint64(63) == 1
    joins = np.append(first_side[:-1] & ~first_side[1:] & (s.text[1:] == s.text[:-1]), False)
    joined = np.concatenate([[False], joins[:-1]])
    before, after = _beside(s)
    low, high = np.where(first_side, s.low, before), np.where(first_side, after, s.high)
    following = np.append(s.name[1:], np.uint64(0))
    name = np.where(joins, mix(s.name * _STEP + mix(following + _STEP)), s.name)
    low[joins] = np.minimum(s.low[:-1], s.low[1:])[joins[:-1]]
    high[joins] = np.maximum(s.high[:-1], s.high[1:])[joins[:-1]]
    kept = ~joined
    return Symbols(name[kept], s.text[kept], low[kept], high[kept])


def recompress(block: HashedBlock, rounds: int = ROUNDS) -> Symbols:
    """Rewrite the texts of a block; word numbers count through the block."""
    places = np.arange(len(block.hashes), dtype=np.int64)
    texts = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    symbols = Symbols(block.hashes, texts, places, places + 1)
    for turn in range(rounds if len(places) else 0):
        if turn % _RUN_EVERY == 0:
            symbols = _name_runs(symbols)
        symbols = _name_pairs(symbols, turn)
    return symbols


def anchors(block: HashedBlock, window: int) -> Symbols:
    """The symbols whose whole stretch fits into a window of their text."""
    s = recompress(block)
    fits = (s.high - s.low <= window) & (s.low >= block.offsets[s.text]) & (s.high <= block.offsets[s.text + 1])
    return Symbols(s.name[fits], s.text[fits], s.low[fits], s.high[fits])


def window_prints(block: HashedBlock, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint for the window that starts at each word, and whether that window lies within one text."""
    n = len(block.hashes)
    starts = np.arange(n)
    inside = starts + window <= np.repeat(block.offsets[1:], np.diff(block.offsets))
    up = np.full(n + 1, _BASE, np.uint64)
    down = np.full(n + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)), np.uint64)
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(block.hashes * up[:-1], dtype=np.uint64)])
    return mix((sums[np.minimum(starts + window, n)] - sums[:-1]) * down[:-1]), inside


def _covered(size: int, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Which places lie in any of the half-open ranges."""
    change = np.bincount(first, minlength=size + 1)[: size + 1] - np.bincount(stop, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def _mapped(frame: DataFrame, work: Callable[[HashedBlock, pa.RecordBatch], pa.RecordBatch], kind: str) -> DataFrame:
    """Apply ``work`` to the hashed texts and rows of each block; the text is the second column."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for first, texts in text_blocks(batch.column(1)):
                yield work(hash_block(0, texts, fold_case=False), batch.slice(first, len(texts)))

    return frame.mapInArrow(batches, kind)


def _pairs(rows: pa.RecordBatch, text: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """Distinct (value, key) rows."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    fresh = np.concatenate([[True], (text[1:] != text[:-1]) | (values[1:] != values[:-1])])[: len(text)]
    keys = rows.column(0).take(pa.array(text[fresh]))
    return pa.RecordBatch.from_pydict({name: values[fresh].view(np.int64), "key": keys})


def find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Fingerprints of the windows that also start in a text with a smaller key: ``key, repeats``.

    A window can be a source only if every symbol in it occurs under a greater key, and a repeat only if every one
    occurs under a smaller key, so most windows are neither.
    """
    kind = texts.schema["key"].dataType.simpleString()

    def name_anchors(block: HashedBlock, rows: pa.RecordBatch) -> pa.RecordBatch:
        found = anchors(block, window)
        return _pairs(rows, found.text, found.name, "name")

    def print_windows(block: HashedBlock, rows: pa.RecordBatch) -> pa.RecordBatch:
        found = anchors(block, window)
        prints, possible = window_prints(block, window)
        lengths = np.diff(rows.column(2).offsets.to_numpy())
        owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
        values = rows.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        shared = np.isin(mix(found.name + found.text.astype(np.uint64) * _STEP), mix(values + owner * _STEP))
        ruled_out = _covered(len(prints), np.maximum(found.high - window, 0)[~shared], (found.low + 1)[~shared])
        at = np.flatnonzero(possible & ~ruled_out)
        return _pairs(rows, np.searchsorted(block.offsets, at, "right") - 1, prints[at], "print")

    # Two steps read the names, so they are written once.
    spark, names = texts.sparkSession, work_dir(texts.sparkSession, "passage-names")
    _mapped(texts, name_anchors, f"name bigint, key {kind}").write.parquet(names)
    named = spark.read.parquet(names)
    ends = named.groupBy("name").agg(F.min("key").alias("least"), F.max("key").alias("greatest")).where("least < greatest")
    known = named.join(ends, "name").groupBy("key")
    known = known.agg(
        F.collect_list(F.when(F.col("greatest") > F.col("key"), F.col("name"))).alias("sources"),
        F.collect_list(F.when(F.col("least") < F.col("key"), F.col("name"))).alias("repeats"),
    )
    marked = texts.join(known, "key", "left")
    none = F.array().cast("array<bigint>")
    sources, repeats = (
        _mapped(marked.select("key", "text", F.coalesce(side, none)), print_windows, f"print bigint, key {kind}")
        for side in ("sources", "repeats")
    )
    first = sources.groupBy("print").agg(F.min("key").alias("least"))
    return repeats.join(first, "print").where("key > least").groupBy("key").agg(F.collect_list("print").alias("repeats"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts in a text with a smaller key.

    Returns ``key, n_words, n_removed, kept``, where ``kept`` joins the words that are left by single spaces.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = find_repeats(rows, window)
    marked = rows.join(found, "key", "left").withColumn("repeats", F.coalesce("repeats", F.array().cast("array<bigint>")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for content, repeats in zip(blobs(batch.column(1)), batch.column(2), strict=True):
                words = (content or b"").split()
                gone = np.zeros(len(words), bool)
                if len(repeats):
                    prints, inside = window_prints(hash_block(0, [content], fold_case=False), window)
                    at = np.flatnonzero(inside & np.isin(prints, repeats.values.to_numpy().view(np.uint64)))
                    gone = _covered(len(words), at, at + window)
                    words = [word for word, out in zip(words, gone.tolist(), strict=True) if not out]
                made.append({"n_words": len(gone), "n_removed": int(gone.sum()), "kept": b" ".join(words).decode()})
            columns = pa.Table.from_pylist(made, pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))
            yield from columns.add_column(0, "key", batch.column(0)).to_batches()

    kind = rows.schema["key"].dataType.simpleString()
    return marked.select("key", "text", "repeats").mapInArrow(cut, f"key {kind}, n_words bigint, n_removed bigint, kept string")
