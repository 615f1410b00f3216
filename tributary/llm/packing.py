"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece lengths). Pieces are
taken longest first; each goes to the open sequence whose weighted squared residual, after taking it, is smallest
among those with room in every dimension. Spark deals the pieces into groups of bounded size and packs each group by
itself, which costs at most one part-filled sequence a group.

Defined results: a null or empty text is a piece holding only the end token; repeated rows are packed each by itself;
only documents longer than a sequence are cut.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tributary.llm.text import TextBlock, free_name, hashed_blocks, with_result
from tributary.session import cut_lineage

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
GROUP_PIECES = 20_000
CACHED_WORDS = 2_000_000

RESULT = "array<struct<start: bigint, length: bigint, ids: binary>>"
_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))


class WordTokens:
    """Token ids of words, for tokenizers that never join what white space separates.

    Known words are kept in arrays sorted by 64-bit word hash, so a block of texts is looked up at once. Words of plain
    letters go straight to the vocabulary's merges; all others take the tokenizer's whole path. A full table starts anew
    with the words of the current block, so memory is bounded and frequent words are found again.
    """

    #: Letters below this character keep their form under composition and change case one by one.
    _PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-į]+")
    #: A plain word before marks, which are a piece of their own; apostrophes may belong to the word.
    _ENDED = re.compile(r"([A-Za-zÀ-ÖØ-öø-į]+)([!-&(-/:-@\[-`{-~]+)")

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.marks = lru_cache(maxsize=10_000)(self._by_whole_path)
        shown = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = map(chr, range(0x41, 0x130))
        self.shown = {ord(c): shown.pre_tokenize_str(c)[0][0] for c in letters if c.isalpha()}
        self._start_anew()

    def _start_anew(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self.starts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def _by_whole_path(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _by_merges(self, text: str) -> list[int]:
        low = text.lower()
        return [token.id for token in self.tokenizer.model.tokenize(low if low.isascii() else low.translate(self.shown))]

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        text = word.decode()
        if self._PLAIN.fullmatch(text):
            return self._by_merges(text)
        if ended := self._ENDED.fullmatch(text):
            return self._by_merges(ended[1]) + self.marks(ended[2])
        return self._by_whole_path(text)

    def _learn(self, hashes: np.ndarray, words: Iterable[bytes]) -> None:
        """Add words whose hashes come in order."""
        made, ends = array("I"), []
        for word in words:
            made.extend(self.encode(word))
            ends.append(len(made))
        counts = np.diff(ends, prepend=0)
        starts = len(self.ids) + np.array(ends) - counts
        self.ids = np.concatenate([self.ids, np.array(made, "<u4")])
        places = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, places, hashes)
        self.starts = np.insert(self.starts, places, starts)
        self.counts = np.insert(self.counts, places, counts)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self.hashes, hashes)
        known = places < len(self.hashes)
        known[known] = self.hashes[places[known]] == hashes[known]
        return np.flatnonzero(~known)

    def of_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts of a block, text ``k`` owning ids ``bounds[k]:bounds[k + 1]``; return ids and bounds."""
        distinct, first, codes = np.unique(block.hashes, return_index=True, return_inverse=True)
        new = self._unknown(distinct)
        if len(self.hashes) + len(new) > CACHED_WORDS:
            self._start_anew()
            new = np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], map(block.word, first[new].tolist()))
        places = np.searchsorted(self.hashes, distinct)[codes]
        counts = self.counts[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[places] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[block.offsets]


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> WordTokens:
    """The word table of this worker, which later tasks find filled."""
    return WordTokens(vocabulary)


def tokenise(
    docs: DataFrame, tokenizer: str, text: str = "text", limit: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN
) -> tuple[DataFrame, str]:
    """Add an array column with the pieces of at most ``limit`` tokens that each text gives; return its name too.

    ``tokenizer`` is the path of a vocabulary file on the machine that plans the job; tasks receive its content.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], "<u4")

    def cut(ids: np.ndarray) -> list[dict]:
        parts = {at: ids[at : at + limit] for at in range(0, len(ids), limit)}
        return [{"start": at, "length": len(part), "ids": part.tobytes()} for at, part in parts.items()]

    def pieces(column: pa.Array, words: WordTokens) -> Iterator[list[dict]]:
        for block in hashed_blocks(column):
            ids, bounds = words.of_block(block)
            for start, stop in pairwise(bounds.tolist()):
                yield cut(np.concatenate([ids[start:stop], end]))

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _word_tokens(vocabulary.value)
        for column in columns:
            yield pa.array(list(pieces(column, words)), _ARROW)

    return with_result(docs, "pieces", work, RESULT, text)


def best_fit(lengths: np.ndarray, capacities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; ``capacities`` bound tokens, documents and attention cost.

    Residuals are weighted by how much of each capacity an average piece takes, so a plentiful one hardly counts.
    """
    demand = np.column_stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)]) / capacities
    weights = np.square(demand.sum(0) / demand.sum())
    weights[np.argmax(weights)] = 1.0
    room = np.ones((len(lengths), 3))
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    live, made = np.empty(0, np.int64), 0
    least = demand.min(0) if len(demand) else demand
    for k in np.argsort(-lengths, kind="stable").tolist():
        left = room[live] - demand[k]
        fits = np.flatnonzero((left >= -1e-9).all(1))
        if len(fits):
            place = fits[np.argmin(np.square(left[fits]) @ weights)]
            chosen = live[place]
        else:
            place, chosen, made = len(live), made, made + 1
            live = np.append(live, chosen)
        bins[k], offsets[k] = chosen, used[chosen]
        used[chosen] += lengths[k]
        room[chosen] -= demand[k]
        if (room[chosen] < least - 1e-9).any():
            live = np.delete(live, place)
    return bins, offsets


def pack(
    pieces: DataFrame,
    length: str = "length",
    tokens: int = SEQUENCE_TOKENS,
    documents: int = SEQUENCE_TOKENS,
    attention: int = SEQUENCE_TOKENS**2,
) -> DataFrame:
    """Give every row a ``sequence_id`` and its ``offset`` there; columns of the input with these names are replaced.

    The rows are written to the checkpoint folder once, so they should be narrow. No row may exceed a capacity.
    """
    rows = cut_lineage(pieces.drop("sequence_id", "offset"))
    groups = -(-rows.count() // GROUP_PIECES) or 1
    group = free_name(rows, "pack_group")
    capacities = np.array([tokens, documents, attention], np.float64)

    def pack_group(table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column(length).to_numpy(), capacities)
        first = table.column(group)[0].as_py() << 32
        table = table.drop_columns([group])
        return table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))

    kind = rows.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    dealt = rows.withColumn(group, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy(group).applyInArrow(pack_group, kind)
