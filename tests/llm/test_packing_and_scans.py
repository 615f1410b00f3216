"""Packing, personal data, licences and nearest vectors against plain rules over small made-up inputs."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm import licenses, packing, personal_data, vector_graph


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't stop, Élan! Straße 42 (x)", "İstanbul ΣΑΣ é a b\x1cc", "word " * 9000, "a <|endoftext|> b", "one", "one"]
    made, name = packing.tokenise(docs(texts), path)
    rows = made.select("doc_id", F.explode(name).alias("p")).select("doc_id", "p.*")
    got = {i: b"" for i in range(1, len(texts) + 1)}
    for row in rows.orderBy("doc_id", "start").collect():
        got[row.doc_id] += row.ids
    plain = Tokenizer.from_file(path)
    for text, ids in zip(texts, got.values(), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    packed = packing.pack(rows.drop("ids")).collect()
    for number in {row.sequence_id for row in packed}:
        inside = sorted((row.offset, row.length) for row in packed if row.sequence_id == number)
        assert [at for at, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= packing.SEQUENCE_TOKENS
    assert len({row.sequence_id for row in packed}) == 3


def test_best_fit_keeps_every_capacity():
    lengths = np.array([random.Random(k).randint(1, 100) for k in range(500)])
    bins, _ = packing.best_fit(lengths, np.array([100.0, 3.0, 10000.0]))
    assert np.bincount(bins).max() <= 3
    assert np.bincount(bins, lengths).max() <= 100
    assert np.bincount(bins, lengths**2).max() <= 10_000


def test_personal_data_is_found_and_masked(docs):
    # addresses, numbers and the credentials below are made up for this test
    secrets = [f'token = "{random.Random(k).getrandbits(160):040x}" end' for k in range(40)]
    harmless = [f"order {random.Random(k).getrandbits(60):016d}7 shipped" for k in range(40)]
    model = personal_data.fit(docs(secrets + harmless))
    text = "Write to ann.b@mail.example.org or +1 (555) 010-9999, card 4539 1488 0343 6467, host 10.0.0.255, 10.0.0.256."
    found, name = personal_data.find_personal_data(docs([text, None, "", secrets[0], "1" * 200_000]), model)
    kinds = [[span.kind for span in row[name]] for row in found.orderBy("doc_id").collect()]
    assert kinds == [["email", "phone", "card", "ip"], [], [], ["credential"], []]
    clean = personal_data.mask_personal_data(docs([text, None]), model).orderBy("doc_id").collect()
    assert clean[0].text == "Write to <email> or <phone>, card <card>, host <ip>, 10.0.0.256." and clean[1].text is None
    assert clean[0].score == "kept"


def test_short_grouped_and_assigned_values_are_candidates(docs):
    # all numbers, keys and passwords below are made up for this test
    secrets = [f'token = "{random.Random(k).getrandbits(160):040x}" end' for k in range(40)]
    harmless = [f"order {random.Random(k).getrandbits(60):016d}7 shipped" for k in range(40)]
    model = personal_data.fit(docs(secrets + harmless))
    private = {
        "password=tr0ub4dor3xyz now": "tr0ub4dor3xyz",
        "API_KEY=9f8e7d6c5b4a39281706 end": "9f8e7d6c5b4a39281706",
        "https://example.org/a?token=ab12cd34ef56ab78&page=2": "ab12cd34ef56ab78",
        "SSN: 123-45-6789.": "123-45-6789",
        "her ssn is 123-45-6789, he said": "123-45-6789",
        "PIN: 4821": "4821",
        "the PIN is 4821.": "4821",
        "password: hunter2": "hunter2",
        '{"password": "letmein", "n": 1}': "letmein",
        "password=correcthorsebattery": "correcthorsebattery",
        "IBAN DE89 3704 0044 0532 0130 00 at the bank": "DE89 3704 0044 0532 0130 00",
        "IBAN: GB29 NWBK 6016 1331 9268 19": "GB29 NWBK 6016 1331 9268 19",
    }
    for text, value in private.items():
        assert [text[a:b] for _, a, b in personal_data.private_spans(text, model)] == [value], text
    for text in ("The secret: never stop.", "in session 2024 we met", "a key point", "pages 123-45-6789", "the author 1234"):
        assert not personal_data.private_spans(text, model), text


def test_long_secrets_are_masked_to_their_end(docs):
    # all keys below are made up for this test
    secrets = [f'token = "{random.Random(k).getrandbits(160):040x}" end' for k in range(40)]
    harmless = [f"order {random.Random(k).getrandbits(60):016d}7 shipped" for k in range(40)]
    model = personal_data.fit(docs(secrets + harmless))
    key = f"{random.Random(1).getrandbits(12_000):03000x}"
    assert personal_data.masked(f"use token={key}. Then token='{key[:2000]}' too", model) == "use token=<credential>. Then token='<credential>' too"


def test_a_labeler_that_is_always_wrong_counts_the_other_way_round():
    dice, seen, truth = random.Random(7), {}, {}
    for _ in range(20_000):
        private = dice.random() < 0.4
        votes = tuple(int(private == (dice.random() < 0.85)) for _ in range(5)) + (int(not private),)
        seen[votes] = seen.get(votes, 0) + 1
        truth[votes] = truth.get(votes, 0) + private
    counts = sorted(seen.items())
    share = personal_data.aggregate_votes(counts)
    right = sum(truth[votes] if part > 0.5 else n - truth[votes] for (votes, n), part in zip(counts, share, strict=True))
    assert right >= 0.99 * 20_000
    # two of five sound labelers say harmless, as the wrong one does: the votes' plain sum would call it harmless
    assert share[[votes for votes, _ in counts].index((1, 1, 1, 0, 0, 0))] > 0.9


def test_licences_and_phrase_places(docs):
    texts = [
        "Licensed under the Apache License, Version 2.0.",
        "x MIT\nLicense and mit-license, submit license",
        "CC BY-NC 4.0",
        None,
        "",
        "accuracy by itself",
        "SPDX-License-Identifier: MIT License",
    ]
    rows = licenses.find_licenses(docs(texts)).orderBy("key").collect()
    assert [r.n_words for r in rows] == [8, 8, 5, 0, 0, 3, 5]
    assert [(r.n_phrases, r.first_phrase, r.last_phrase) for r in rows[:3]] == [(1, 3, 3), (2, 1, 4), (1, 0, 0)]
    assert [r["labels"] for r in rows] == [["apache"], ["mit"], ["cc-by", "cc-by-nc"], [], [], [], ["mit"]]
    assert [r.score for r in rows] == [0.9, 0.6, 0.6, 0.0, 0.0, 0.0, 1.0]


def test_licence_tags_and_texts_without_a_name(docs):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including"""
    bsd = """Redistribution and use in source and binary forms, with or without
        * modification, are permitted provided that the following conditions are met: 1. Redistributions of source code
        * must retain the above copyright notice. 2. Redistributions in binary form must reproduce it in the
        * documentation and/or other materials provided with the distribution."""
    advertising = "3. All advertising materials mentioning features must display this."
    endorse = "Neither the name of the holder may be used to endorse or promote products derived from this software."
    disclaimer = "THIS SOFTWARE IS PROVIDED AS IS."
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    expected = {
        "# SPDX-License-Identifier: MIT": ["mit"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache"],
        "SPDX-License-Identifier: GPL-3.0-only": ["gpl"],
        "SPDX-License-Identifier: LGPL-2.1-or-later x": ["lgpl"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC": ["apache", "isc", "mit"],
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR MIT": ["gpl", "mit"],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "a license mit Apache und isc": [],
        mit: ["mit"],
        mit.replace("deal in", "deal with"): ["ncsa"],
        f"{bsd} {disclaimer}": ["bsd-2-clause"],
        f"{bsd} {endorse} {disclaimer}": ["bsd-3-clause"],
        f"{bsd} {advertising} {endorse} {disclaimer}": ["bsd-4-clause"],
        f"{isc}, provided that the above copyright notice appears": ["isc"],
        f"{isc}.": ["0bsd"],
    }
    rows = licenses.find_licenses(docs(list(expected))).orderBy("key").collect()
    assert {text: row["labels"] for text, row in zip(expected, rows, strict=True)} == expected


def test_nearest_vectors_match_brute_force(spark):
    points = np.random.RandomState(1).normal(size=(600, 12)).astype(np.float32)
    points[50:80] = points[50]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(600, None), (601, [0.0] * 12), (602, [float("nan")] * 12), (603, [None] * 12), (604, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_graph.search_nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    exact = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query in range(0, 600, 20):
        best = np.lexsort((np.arange(600), -exact[query].round(9)))[:5].tolist()
        mine = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query]
        hits += len(set(best) & set(mine))
    assert hits >= 0.95 * 150 and len(found) == 150
    assert vector_graph.search_nearest(table.limit(0), table.limit(0)).count() == 0
