"""SimHash near-duplicates found by deletion-variant signatures.

A text's fingerprint has 64 bits, each set if it is set in over half of the hashes of the text's word shingles. The
fingerprint is cut into two segments of 32 bits. Of two fingerprints that differ in at most three bits, one segment
differs in at most one bit, so either the segments are equal or one becomes the other by clearing one bit. Indexing every
segment as it is and with each of its set bits cleared turns the search into one equality join, whose pairs are then
verified on all 64 bits. Equal fingerprints are joined as one, so copies cost nothing, and links are merged into groups.

Defined results: null and wordless texts have fingerprint zero and are linked like any other; repeated rows belong to
one group; rows without an id keep their fingerprint and have no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.text import blobs, with_result
from tributary.session import cut_lineage

SHINGLE = 3
DISTANCE = 3
SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The SimHash of one text as an unsigned number."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :], strict=False)
    hashes = np.array([hashed(joined[a : b - 1], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, np.uint64)
    for at in range(0, len(hashes), _CHUNK):
        ones += np.unpackbits(hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> tuple[DataFrame, str]:
    """Add a column with every text's SimHash as a signed 64-bit number; return its name too."""

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(np.array([fingerprint(t, shingle) for t in blobs(column)], np.uint64).view(np.int64))

    return with_result(docs, "fingerprint", work, "bigint", text)


def _segments(mark: Column) -> list[Column]:
    """Both halves of the fingerprint, the upper one marked by bit 32."""
    low = F.lit(0xFFFFFFFF)
    return [mark.bitwiseAND(low), F.shiftrightunsigned(mark, 32).bitwiseAND(low).bitwiseOR(F.lit(1 << 32))]


def _cleared(segment: Column) -> Column:
    """The segment with each of its set bits cleared in turn."""
    bits = F.array(*[F.lit(1 << bit) for bit in range(32)])
    ones = F.filter(bits, lambda bit: segment.bitwiseAND(bit) != 0)
    return F.transform(ones, lambda bit: segment.bitwiseXOR(bit))


def link_fingerprints(marks: DataFrame, mark: str) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in one to three bits; a pair may come twice.

    The variants are dozens of times as many as the fingerprints by whose size Spark would choose to broadcast them, so
    the join is a merge join, which keeps them out of the driver.
    """
    segments = _segments(F.col(mark))
    plain = marks.select(F.col(mark).alias("a"), F.explode(F.array(*segments)).alias("key"))
    variants = marks.select(F.col(mark).alias("b"), F.explode(F.concat(F.array(*segments), *map(_cleared, segments))).alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, DISTANCE)
    return plain.join(variants.hint("merge"), "key").where(near).select("a", "b")


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of every text and the least key among all texts that chains of links reach from it.

    Returns ``key, fingerprint, component``; only keys and fingerprints are shuffled.
    """
    made, mark = add_fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), text="text")
    marked = cut_lineage(made.select("key", F.col(mark).alias("fingerprint")))
    least = marked.groupBy("fingerprint").agg(F.min("key").alias("least"))
    ends = least.select(F.col("fingerprint").alias("mark"), "least")
    links = link_fingerprints(ends.select("mark"), "mark").distinct()
    links = links.join(ends.select(F.col("mark").alias("a"), F.col("least").alias("x")), "a")
    links = links.join(ends.select(F.col("mark").alias("b"), F.col("least").alias("y")), "b")
    groups = connected_components(links, "x", "y")
    named = least.join(groups.withColumnRenamed("node", "least"), "least", "left").select(
        "fingerprint", F.coalesce("component", "least").alias("component")
    )
    grouped = marked.join(named, "fingerprint")
    return grouped.select("key", "fingerprint", F.when(F.col("key").isNotNull(), F.col("component")).alias("component"))
