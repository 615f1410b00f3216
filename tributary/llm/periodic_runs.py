"""Detection of periodic runs: stretches of a text that repeat one phrase three times or more.

Words are read in order. Of every completed block of 8, 16, 32, ... words a catcher keeps a name, which equal blocks
share. Each appended word completes one stretch of every such length, and that stretch is compared with the catchers two
and three blocks back (the shortest blocks also with nearer ones). If it is equal, the words may repeat at that
distance, so the comparison is followed to both sides, and further as words are appended. A comparison that reaches
over a whole period is a square; squares that overlap at one distance merge into one run. As a word meets a few
catchers of each length only, a text of n words takes about n log n steps, however it repeats.

Texts are appended a block at a time, with a mark between them that equals nothing, and very long texts in parts.
Equal words are known by equal 64-bit hashes.

Defined results: null and empty texts have no words and no runs; repeated rows have the same runs; runs never reach
from one text into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.llm.text import BLOCK_BYTES, hash_block, mix, text_blocks, with_result

#: A run has this many words and this many periods at least. The catchers below rely on both.
LEAST_WORDS = 24
LEAST_PERIODS = 3
_FIRST_BLOCK = 8

RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: string>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_ARROW = pa.struct([("n_words", pa.int64()), ("runs", _RUNS), ("kept", pa.string())])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MARKS = np.uint64(0xA0761D6478BD642F)
_SPACE = re.compile(rb"[\x09-\x0d ]")


class Level:
    """One block length: the names of all completed blocks, and of the last stretches, which longer ones still need."""

    def __init__(self) -> None:
        self.blocks = self.tail = np.empty(0, np.uint64)


class SquareCatcher:
    """Finds the runs of a sequence of word hashes while it is appended."""

    def __init__(self) -> None:
        self._held = np.empty(1024, np.uint64)
        self.size = 0
        self.levels: list[Level] = []
        #: Where the agreement at a distance that begins at a place ends: ``(begin, period): end``.
        self.squares: dict[tuple[int, int], int] = {}
        self.finished: dict[tuple[int, int], int] = {}

    def append(self, words: np.ndarray) -> None:
        before, self.size = self.size, self.size + len(words)
        if self.size > len(self._held):
            self._held = np.resize(self._held, 2 * self.size)
        self._held[before : self.size] = words
        self._resume(before)
        first, names, block = before, words, 1
        for depth in range(64):
            if depth == len(self.levels):
                self.levels.append(Level())
            level = self.levels[depth]
            if block >= _FIRST_BLOCK:
                self._catch(level, block, first, names)
            first -= len(level.tail)
            names = np.concatenate([level.tail, names])
            level.tail = names[-block:]
            if len(names) <= block:
                return
            names = mix(names[:-block] * _STEP + names[block:])
            block *= 2

    def _catch(self, level: Level, block: int, first: int, names: np.ndarray) -> None:
        """Compare the stretches of ``block`` words that begin from ``first`` on with the catchers before them."""
        level.blocks = np.concatenate([level.blocks, names[-first % block :: block]])
        last = first + len(names)
        for back in range(0 if block == _FIRST_BLOCK else 2, 4):
            begin = max(first, back * block)
            if begin >= last:
                return
            catchers = level.blocks[begin // block - back : (last - 1) // block - back + 1]
            expected = np.repeat(catchers, block)[begin % block :][: last - begin]
            found = begin + np.flatnonzero(names[begin - first :] == expected)
            period = found % block + back * block
            self._follow(found[period > 0], period[period > 0], block)

    def _follow(self, found: np.ndarray, period: np.ndarray, block: int) -> None:
        """Extend equal stretches to both sides, each agreement only once."""
        found, period = self._unexplained(found, period, block)
        while len(found):
            distance = int(period[0])
            group = found[: np.searchsorted(period, distance, "right")]
            found, period = found[len(group) :], period[len(group) :]
            known = len(self.squares)
            while len(group):
                end = self._agree_until(int(group[0]) + block, distance)
                begin = self._agree_from(int(group[0]), distance) - distance
                if end == self.size or end - begin >= 2 * distance:
                    self.squares[begin, distance] = end
                group = group[np.searchsorted(group, end - block, "right") :]
            if len(self.squares) > known:
                found, period = self._unexplained(found, period, block)

    def _unexplained(self, found: np.ndarray, period: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Equal stretches that no known agreement holds, by distance and place."""
        if len(found) and self.squares:
            begin, end, distance = self._widest_over(found - period)
            same = (period == distance) | ((period % distance == 0) & (end - begin >= 2 * distance))
            new = ~(same & (found - period >= begin) & (found + block <= end))
            found, period = found[new], period[new]
        order = np.lexsort((found, period))
        return found[order], period[order]

    def _widest_over(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and period of the agreement that reaches furthest among those that begin up to each place."""
        known = np.array(sorted((begin, distance, end) for (begin, distance), end in self.squares.items()))
        furthest = np.maximum.accumulate(known[:, 2])
        leads = np.diff(furthest, prepend=-1) > 0
        leader = np.maximum.accumulate(np.where(leads, np.arange(len(known)), 0))
        begin, distance, end = known[leader[np.maximum(np.searchsorted(known[:, 0], places, "right") - 1, 0)]].T
        return begin, end, distance

    def _resume(self, place: int) -> None:
        """Go on with the agreements that reached the last word; no other one can hold anything new."""
        unfinished = {key for key, end in self.squares.items() if end == place}
        self.finished.update((key, end) for key, end in self.squares.items() if end < place)
        self.squares = {(begin, distance): self._agree_until(place, distance) for begin, distance in unfinished}

    def _agree_until(self, place: int, distance: int) -> int:
        """The first word from ``place`` on that differs from the one ``distance`` before it, or the end."""
        step = 32
        while place < self.size:
            stop = min(place + step, self.size)
            differ = self._held[place:stop] != self._held[place - distance : stop - distance]
            if differ.any():
                return place + int(differ.argmax())
            place, step = stop, 2 * step
        return place

    def _agree_from(self, place: int, distance: int) -> int:
        """The first word of those up to ``place`` that all equal the one ``distance`` before them."""
        step = 32
        while place > distance:
            start = max(place - step, distance)
            differ = self._held[start:place] != self._held[start - distance : place - distance]
            if differ.any():
                return place - int(differ[::-1].argmax())
            place, step = start, 2 * step
        return place

    def runs(self) -> np.ndarray:
        """Begin, end and smallest period of every run, in order."""
        least: dict[tuple[int, int], int] = {}
        for (begin, distance), end in (self.finished | self.squares).items():
            if end - begin >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                least[begin, end] = min(distance, least.get((begin, end), distance))
        rows = sorted((begin, end, distance) for (begin, end), distance in least.items())
        return np.array(rows, np.int64).reshape(-1, 3)


def _parts(text: bytes) -> Iterator[bytes]:
    """The text cut between words into parts of about a block's size."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK_BYTES)
        stop = space.end() if space else len(text)
        yield text[start:stop]
        start = stop


def _runs_of_block(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and runs of every text."""
    if len(texts) == 1:
        catcher = SquareCatcher()
        for part in _parts(texts[0]):
            catcher.append(hash_block(0, [part], fold_case=False).hashes)
        yield catcher.size, catcher.runs()
        return
    words = hash_block(0, texts, fold_case=False)
    catcher = SquareCatcher()
    catcher.append(np.insert(words.hashes, words.offsets[1:], mix(np.arange(len(texts), dtype=np.uint64) + _MARKS)))
    runs = catcher.runs()
    begins = words.offsets + np.arange(len(texts) + 1)
    bounds = np.searchsorted(runs[:, 0], begins)
    for k, n_words in enumerate(np.diff(words.offsets).tolist()):
        yield n_words, runs[bounds[k] : bounds[k + 1]] - [begins[k], begins[k], 0]


def _without_repeats(text: bytes, n_words: int, runs: np.ndarray) -> str:
    """The words joined by single spaces, of each run only the first period."""
    words = text.split()
    if len(runs):
        change = np.zeros(n_words + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        words = compress(words, (np.cumsum(change[:-1]) == 0).tolist())
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """Add a column with each text's number of words, its runs and the text without repeats; return its name too.

    Runs are ordered by start, then period; words are numbered from 0. ``kept`` drops a word if any run holds it after
    that run's first period.
    """

    def rows(column: pa.Array) -> Iterator[dict]:
        for _, texts in text_blocks(column):
            for content, (n_words, runs) in zip(texts, _runs_of_block(texts), strict=True):
                found = [{"start": a, "length": b - a, "period": p} for a, b, p in runs.tolist()]
                found.sort(key=lambda run: (run["start"], run["period"]))
                yield {"n_words": n_words, "runs": found, "kept": _without_repeats(content, n_words, runs)}

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(list(rows(column)), _ARROW)

    return with_result(docs, "repetition", work, RESULT, text)
