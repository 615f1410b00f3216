"""Learned scorers on small made-up corpora: held-out accuracy and exact sums."""

import collections
import itertools
import math
import random

import numpy as np
import pyarrow as pa

from tributary.llm import kneser_ney, language_id, quality
from tributary.llm.text import hash_block

SOUNDS = {"aa": ["ba", "la", "na", "ta"], "oo": ["ko", "zo", "ro", "gö"]}


def prose(seed, lang="aa", n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SOUNDS[lang], k=pick.randint(1, 3))) for _ in range(n)) + "."


def test_language_of_unseen_texts(docs):
    langs = ["aa", "oo"] * 20
    train = docs([prose(k, lang) for k, lang in enumerate(langs)] + [None, "x"], lang=[*langs, "aa", None])
    texts = [prose(100, "aa", 3), prose(101, "oo", 3), None, "", "12 !?", "BALA " * 50_000]
    found, name = language_id.identify_language(docs(texts), language_id.fit(train))
    rows = [row[name] for row in found.orderBy("doc_id").collect()]
    assert [row.lang for row in rows] == ["aa", "oo", "und", "und", "und", "aa"]
    assert all(0 <= row.score <= 1 for row in rows)
    blank, name = language_id.identify_language(docs(texts), language_id.fit(train.limit(0)))
    assert {row[name].lang for row in blank.collect()} == {"und"}


def test_symbol_costs_are_a_probability_distribution():
    counts = np.zeros((128, 128, 128))
    counts[1, 2, 3:6] = 4, 2, 1
    counts[0, 1, 2] = 5
    total = np.exp(-language_id.code_lengths(counts).astype(float)).sum(-1)
    assert np.allclose(total, 1, atol=1e-4)


def test_quality_of_unseen_texts(docs):
    noise = lambda k: " ".join(w.upper() + "!!" for w in prose(k, n=30 + k).split())
    texts = [prose(k, n=20 + 5 * k) if k % 2 else noise(k) for k in range(60)]
    labels = docs(texts, quality=[k % 2 for k in range(60)]).select("doc_id", "quality")
    model = quality.fit(docs(texts), labels)
    new = [prose(900, n=80), noise(90), None, "", "Ba.", prose(901, n=60_000)]
    found, name = quality.score_quality(docs(new), model)
    good = [row[name] >= quality.THRESHOLD for row in found.orderBy("doc_id").collect()]
    assert good == [True, False, True, True, True, True]
    blank, name = quality.score_quality(docs(new), quality.fit(docs(texts), labels.limit(0)))
    assert {row[name] for row in blank.collect()} == {1.0}


def test_model_probabilities_sum_to_one_and_beat_single_words(docs):
    texts = [prose(k, n=80) for k in range(30)] + [None, "Ba ba BA"]
    model = kneser_ney.fit(docs(texts))
    vocabulary = sorted({w for t in texts if t for w in t.lower().split()})
    for before in ("ba", "unheard"):
        scores = []
        for word in [*vocabulary, "unheard-of"]:
            block = hash_block(0, [f"{before} {word}".encode()], fold_case=True)
            scores.append(kneser_ney.token_scores(model, block)[1][1])
        end = next(kneser_ney._tokens(pa.array([before])))
        scores.append(kneser_ney.token_scores(model, end)[1][1])
        assert math.isclose(sum(10**s for s in scores), 1, rel_tol=1e-4)
    found, name = kneser_ney.score_texts(docs([*texts, "never seen"]), model)
    rows = [row[name] for row in found.orderBy("doc_id").collect()]
    assert rows[30].n_tokens == 1 and rows[-1].n_known == 1
    assert sum(r.score for r in rows[:30]) > sum(r.base_score for r in rows[:30])
    counts = list(itertools.chain.from_iterable([*(t or "").lower().split(), "</end>"] for t in texts))
    plain = sum(math.log10((counts.count(w) + 0.5) / (len(counts) + 0.5 * (len(set(counts)) + 1))) for w in ("ba", "ba", "ba", "</end>"))
    assert math.isclose(rows[31].base_score, plain)
    blank, name = kneser_ney.score_texts(docs(["a"]), kneser_ney.fit(docs(texts).limit(0)))
    assert blank.first()[name].score == 0


def test_model_uses_two_words_of_context(docs):
    # the middle word alone does not tell what follows; the word before it does
    texts = ["red door opens", "blue door closes"] * 50
    model = kneser_ney.fit(docs(texts))

    def chance(text):
        return 10 ** kneser_ney.token_scores(model, hash_block(0, [text.encode()], fold_case=True))[1][2]

    assert chance("red door opens") > 0.9 > 0.1 > chance("blue door opens")


def test_model_matches_counts_by_hand(docs):
    texts = [prose(k, n=25) for k in range(12)] + ["", "ba"]
    model = kneser_ney.fit(docs(texts))
    start = "<start>"
    split = [[start, start, *t.lower().split(), "</end>"] for t in texts]
    triples = collections.Counter(tuple(t[i - 2 : i + 1]) for t in split for i in range(2, len(t)))
    pairs = collections.Counter()
    for (_, v, w), n in triples.items():
        pairs[v, w] += n if v == start else 1
    words = collections.Counter(w for _, w in pairs)
    taken = [kneser_ney.discounts(np.array([sum(n == c for n in level.values()) for c in (1, 2, 3, 4)])) for level in (words, pairs)]
    inner = {run: n for run, n in triples.items() if run[1] != start}
    taken.append(kneser_ney.discounts(np.array([sum(n == c for n in inner.values()) for c in (1, 2, 3, 4)])))

    def chance(level, taken, context, word, shorter):
        after = [n for run, n in level.items() if run[:-1] == context]
        n = level.get((*context, word), 0)
        return (n - taken[min(n, 3)] + sum(taken[min(m, 3)] for m in after) * shorter) / sum(after) if after else shorter

    text = split[0]
    found = kneser_ney.token_scores(model, next(kneser_ney._tokens(pa.array([texts[0]]))))[1]
    for i, score in enumerate(found, 2):
        spare = sum(taken[0][min(n, 3)] for n in words.values()) / words.total() / (len(words) + 1)
        n = words[text[i]]
        p = (n - taken[0][min(n, 3)]) / words.total() + spare
        p = chance(pairs, taken[1], (text[i - 1],), text[i], p)
        p = chance(inner, taken[2], (text[i - 2], text[i - 1]), text[i], p)
        assert math.isclose(10**score, p, rel_tol=1e-5)


def test_quality_statistics_and_their_sums_run_in_separate_tasks(docs):
    texts = docs([prose(k) for k in range(4)], quality=[0, 1, 0, 1])
    rows = quality.labelled_vectors(texts, texts, "quality", "doc_id", "text")
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 4
