"""Language identification by prediction by partial matching over bytes.

For each language a context tree of depth two holds how often each byte followed the two, one and zero bytes before
it. A byte's probability comes from the deepest context that has seen it; each context above spends its escape
probability, and bytes it has seen are excluded below. With the statistics frozen, a text's exact code length is a sum
of table entries, and the language with the shortest code wins.

Letters count in lower case, other ASCII characters as one separator whose repeats are skipped, so mark-up and digits
say nothing about a language. Counting runs in Spark; the result is bounded by the number of three-byte contexts.

Defined results: ``und`` with score 0 for null texts and texts without a letter, and where nothing was learned; ties
go to the language that sorts first. Rows with null text or language teach nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import text_blocks, with_result

SYMBOLS = 128
UNKNOWN = "und"

RESULT = "struct<lang: string, score: double>"
_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64())])


def _symbol_of_byte() -> np.ndarray:
    """Separators 0, letters 1 to 26, UTF-8 continuation bytes 27 to 90, lead bytes 91 to 127."""
    table = np.zeros(256, np.int32)
    table[65:91] = table[97:123] = np.arange(1, 27)
    table[128:192] = np.arange(27, 91)
    table[192:] = 91 + np.arange(64) % 37
    return table


_SYMBOL = _symbol_of_byte()


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with the two before it as one code, and where each text's codes start."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    symbols = _SYMBOL[data]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    keep[ends - 1] = True
    kept = np.concatenate([[0, 0], symbols[keep]])
    starts = np.concatenate([[0], np.cumsum(keep)[ends[:-1] - 1]]) if texts else np.empty(0, np.int64)
    return (kept[:-2] * SYMBOLS + kept[1:-1]) * SYMBOLS + kept[2:], starts


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """How often each three-symbol code occurs in the texts of each language: ``lang, gram, n``."""
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for name in sorted(set(langs)):
                mine = batch.column("text").filter(pa.array([x == name for x in langs]))
                total = totals.setdefault(name, np.zeros(SYMBOLS**3, np.int64))
                for _, texts in text_blocks(mine):
                    codes, counts = np.unique(grams(texts)[0], return_counts=True)
                    total[codes] += counts
        for name, total in totals.items():
            codes = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(codes)), "gram": codes, "n": total[codes]})

    return rows.mapInArrow(partial, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Nats that each symbol costs after each pair of symbols, given how often each triple occurred."""
    prob = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in (counts.sum((0, 1)), counts.sum(0), counts):
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        lower = np.broadcast_to(prob[None] if seen.ndim == 3 else prob, seen.shape)
        left = 1 - np.where(seen > 0, lower, 0).sum(-1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        below = escape * lower / np.maximum(left, 1e-12)
        prob = np.where(seen > 0, seen / np.maximum(total + kinds, 1), below)
    return -np.log(np.maximum(prob, 1e-30)).astype(np.float32)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Learn the languages and their cost table, of shape (codes, languages)."""
    table = count_grams(docs, text, lang).toPandas()
    langs = sorted(table["lang"].unique())
    costs = np.zeros((SYMBOLS**3, len(langs)), np.float32)
    for k, name in enumerate(langs):
        mine = table[table["lang"] == name]
        counts = np.zeros(SYMBOLS**3, np.float64)
        counts[mine["gram"].to_numpy()] = mine["n"].to_numpy()
        costs[:, k] = code_lengths(counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)).ravel()
    return langs, costs


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode()))


def identify_language(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> tuple[DataFrame, str]:
    """Add a struct column with each text's language and the probability the codes give it; return its name too."""
    langs = model[0]
    costs = docs.sparkSession.sparkContext.broadcast(model[1])

    def judged(texts: list[bytes]) -> Iterator[dict]:
        codes, starts = grams(texts)
        total = np.add.reduceat(costs.value[codes], starts, axis=0, dtype=np.float64)
        best = total.argmin(1)
        share = 1 / np.exp(total.min(1, keepdims=True) - total).sum(1)
        for content, k, score in zip(texts, best.tolist(), share.tolist(), strict=True):
            yield {"lang": langs[k], "score": score} if has_letter(content) else {"lang": UNKNOWN, "score": 0.0}

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            if langs:
                found = [row for _, texts in text_blocks(column) for row in judged(texts)]
            else:
                found = [{"lang": UNKNOWN, "score": 0.0}] * len(column)
            yield pa.array(found, _ARROW)

    return with_result(docs, "language", work, RESULT, text)
