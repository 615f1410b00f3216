"""Benchmark decontamination: find test passages in training texts with one Aho-Corasick automaton.

Texts are normalised to lower-case words of letters and digits. A passage is any run of ``window`` words of a benchmark
item, or the whole of an item with fewer. The automaton reads numbered words and scans each text once for all passages.
Words inside an occurrence are mapped back to their place in the original text.

Defined results: a null or wordless text has no hits; a null or wordless item has no patterns; items that repeat a
passage are all reported; an item without an id still marks words but is not listed; an empty benchmark marks
nothing. Workers hold at most ``PART_WORDS`` words of the benchmark at a time, in about 300 bytes each; a larger one is
searched for in several passes over the texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import blobs, free_name, with_result
from tributary.session import cut_lineage

WINDOW = 13
MIN_SHARE = 20
PART_WORDS = 500_000

RESULT = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, contaminated: boolean, "
    "spans: array<struct<start: int, stop: int>>>"
)
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("contaminated", pa.bool_()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
    ]
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Bytes outside words become spaces, A-Z become a-z, everything else stays.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def normalised(text: bytes | None) -> list[bytes]:
    """The text's words in lower case."""
    return (text or b"").translate(_FOLD).split()


class Passages:
    """Some items of the benchmark as numbered words, and the automaton that finds their passages.

    Every run of ``window`` words has a whole block of half as many words, counted from the start of its item. The automaton
    knows these blocks only, which takes a small part of the memory of all runs, and runs around a found block are compared
    word by word.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.words = array("I")
        self.items: list[tuple[str | None, int, int]] = []

    def add(self, item: str | None, words: list[bytes]) -> None:
        start = len(self.words)
        self.words.extend(self.numbers.setdefault(word, len(self.numbers) + 1) for word in words)
        self.items.append((item, start, len(self.words)))

    def coded(self, numbers: np.ndarray) -> str:
        """Three letters for each word. Each has an alphabet of its own, so that matches start where words do.

        The automaton looks through the letters that can follow one by one, so small alphabets make it fast.
        """
        size = int((len(self.numbers) + 1) ** (1 / 3)) + 1
        letters = np.column_stack([numbers // size**2, numbers // size % size + size, numbers % size + 2 * size])
        return (letters + 32).astype("<u4").tobytes().decode("utf-32-le")

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the blocks of long items and the whole of short ones, with their number of words."""
        automaton, coded = ahocorasick.Automaton(ahocorasick.STORE_INTS), self.coded(np.array(self.words))
        for _, start, stop in self.items:
            length = (self.window + 1) // 2 if stop - start >= self.window else stop - start
            for at in range(start, stop - length + 1, length):
                automaton.add_word(coded[3 * at : 3 * (at + length)], length)
        automaton.make_automaton()
        return automaton

    @cached_property
    def holders(self) -> dict[bytes, tuple | set]:
        """The ids of the items that hold each passage."""
        found: dict[bytes, tuple | set] = {}
        for item, start, stop in self.items:
            ids = () if item is None else (item,)
            length = min(self.window, stop - start)
            for at in range(start, stop - length + 1):
                passage = self.words[at : at + length].tobytes()
                held = found.setdefault(passage, ids)
                if isinstance(held, set):
                    held.update(ids)
                elif held is not ids:
                    found[passage] = {*held, *ids}
        return found

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, tuple | set]]:
        """First word, number of words and item ids of every passage in a text."""
        text, seen = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint32, len(words)), set()
        for letter, length in self.automaton.iter(self.coded(text)):
            stop = letter // 3 + 1
            first = stop - length
            around = range(max(0, stop - self.window), min(first, len(words) - self.window) + 1)
            for place in [(first, length), *((at, self.window) for at in around)]:
                if place not in seen:
                    seen.add(place)
                    held = self.holders.get(text[place[0] : sum(place)].tobytes())
                    if held is not None:
                        yield *place, held


def read_passages(
    benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW, part_words: int = PART_WORDS
) -> Iterator[Passages]:
    """The benchmark in parts of about ``part_words`` words. A longer item is cut so that no passage is lost."""
    part = Passages(window)
    for row in benchmark.select(F.col(item).cast("string").alias("id"), F.col(text).cast("binary").alias("words")).toLocalIterator():
        words = normalised(row.words)
        for start in range(0, max(len(words) - window + 1, min(len(words), 1)), part_words):
            part.add(row.id, words[start : start + part_words + window - 1])
            if len(part.words) >= part_words:
                yield part
                part = Passages(window)
    if part.items:
        yield part


def scan(text: bytes | None, passages: Passages, earlier: dict | None = None) -> dict:
    """Count the text's words and those inside passages, and give the latter's spans in the original text.

    ``earlier`` is what a scan for other passages found in the same text; the result covers both.
    """
    words = normalised(text)
    found = earlier or {"n_words": len(words), "n_hit": 0, "items": [], "contaminated": False, "spans": []}
    matches = list(passages.occurrences(words)) if passages.items and words else []
    if not matches:
        return found
    change, items = np.zeros(len(words) + 1, np.int64), set(found["items"])
    for first, length, ids in matches:
        change[first] += 1
        change[first + length] -= 1
        items.update(ids)
    places = [m.span() for m in WORD.finditer((text or b"").decode())]
    starts = [start for start, _ in places]
    for span in found["spans"]:
        change[np.searchsorted(starts, span["start"])] += 1
        change[np.searchsorted(starts, span["stop"])] -= 1
    hit = np.cumsum(change)[:-1] > 0
    n_hit = int(hit.sum())
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    spans = [{"start": places[a][0], "stop": places[b - 1][1]} for a, b in list(pairwise(edges.tolist()))[::2]]
    return found | {
        "n_hit": n_hit,
        "items": sorted(items),
        "contaminated": MIN_SHARE * n_hit >= len(words),
        "spans": spans,
    }


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    window: int = WINDOW,
    part_words: int = PART_WORDS,
) -> tuple[DataFrame, str]:
    """Add a struct column that says how much of each text stands in the benchmark, and where; return its name too.

    A text is contaminated if at least one word in ``MIN_SHARE`` lies inside a benchmark passage. Between passes the texts are
    kept in the checkpoint folder.
    """
    name = free_name(docs, "benchmark_text")
    parts = read_passages(benchmark, item, "text", window, part_words)
    found = _search(docs.withColumn(name, F.lit(None).cast(RESULT)), next(parts, Passages(window)), text, name)
    for part in parts:
        found = _search(cut_lineage(found), part, text, name)
    return found, name


def _search(docs: DataFrame, part: Passages, text: str, name: str) -> DataFrame:
    """Add what a part of the benchmark gives to the column ``name``, which holds the result of earlier parts."""
    passages = docs.sparkSession.sparkContext.broadcast(part)

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = zip(blobs(column.field("text")), column.field("earlier").to_pylist(), strict=True)
            yield pa.array([scan(words, passages.value, earlier) for words, earlier in rows], _ARROW)

    both = free_name(docs, "text_and_earlier")
    paired = docs.withColumn(both, F.struct(F.col(text).alias("text"), F.col(name).alias("earlier")))
    found, latest = with_result(paired, name, work, RESULT, both)
    return found.withColumn(name, F.col(latest)).drop(both, latest)
