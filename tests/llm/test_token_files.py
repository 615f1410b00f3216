"""Token files: the vocabulary's own ids, any token by its number, and an exact round trip."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm import jobs, token_files
from tributary.llm.token_files import FileWriter, TokenFile


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_token_is_addressable():
    for seed in range(60):
        dice = random.Random(seed)
        values = [[1, 255, 256, 65_536, 2**32 - 1], [0, 3, 300], [7]][seed % 3]
        ids = np.array([dice.choice(values) for _ in range(dice.choice([0, 1, 511, 512, 513, 2048, 3000]))], "<u4")
        writer = FileWriter()
        writer.add(4, ids[:700])
        writer.add(5, ids[700:])
        file = TokenFile(writer.close((0, seed)) + b"\n")
        assert file.order == (0, seed) and file.size == len(ids) and file.tokens(0, len(ids)).tolist() == ids.tolist()
        for _ in range(20 if len(ids) else 0):
            start = dice.randrange(len(ids))
            stop = dice.randint(start, len(ids))
            assert file.token(start) == ids[start] and file.tokens(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(b"something else")


def test_ids_are_the_tokenizers_own(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        words = token_files.SpacedWordTokens(file.read())
    plain = Tokenizer.from_file(vocabulary)
    parts = ["a", "Bé", " ", "  ", "\n", "\t", " ", "　", "<|endoftext|>", "'s", "42", "!", "\x1c", "\x85", "the", "中文", "\r\n"]
    for seed in range(800):
        dice = random.Random(seed)
        texts = ["".join(dice.choice(parts) for _ in range(dice.randint(0, 12))) for _ in range(4)]
        for text, ids in zip(texts, words.of_texts([text.encode() for text in texts]), strict=True):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_keeps_order_nulls_and_repeats(docs, scratch, spark, vocabulary):
    texts = ["last words", None, "", "same", "same", "word " * 50_000, "  spaced\n"]
    made = docs(texts)
    made = made.union(made.where("doc_id = 4")).union(made.where("doc_id = 1").selectExpr("cast(null as long)", "text", "score"))
    token_files.write_token_files(made, f"{scratch}/files", vocabulary)
    rows = token_files.read_token_files(spark, f"{scratch}/files").orderBy("part", "place", "start").collect()
    assert [row.key for row in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7]
    plain = Tokenizer.from_file(vocabulary)
    for row in rows:
        text = texts[row.key - 1] if row.key else texts[0]
        assert np.frombuffer(row.ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    token_files.write_token_files(made.limit(0), f"{scratch}/none", vocabulary)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_positions_count_through_all_files(spark, data_root, vocabulary):
    folder, plain, start = f"{data_root}/sf0.001", Tokenizer.from_file(vocabulary), 0
    found = {row.doc_id: tuple(row)[1:] for row in jobs.token_positions(spark, folder).collect()}
    for row in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[row.doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
