"""Periodic runs against a comparison of all words at all distances."""

import random

import numpy as np

from tributary.llm import jobs, text
from tributary.llm.periodic_runs import SquareCatcher, find_runs


def all_runs(words):
    """(start, length, period) of every run, by comparing at each distance in turn."""
    least = {}
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - begin >= max(24, 3 * period):
                    least.setdefault((begin, at), period)
                begin = at - period + 1
    return sorted((begin, end - begin, period) for (begin, end), period in least.items())


def repetitive(dice):
    words = []
    while len(words) < 150:
        phrase = [str(dice.randint(0, dice.choice([1, 3, 50]))) for _ in range(dice.choice([1, 2, 5, 8, 15, 16, 17, 31, 40]))]
        words += (phrase * 9)[: int(len(phrase) * dice.uniform(1, 8))]
    return words + words[: dice.choice([0, 60])] * dice.choice([1, 3])


def test_runs_match_all_comparisons_also_when_appended_in_parts():
    for seed in range(150):
        dice = random.Random(seed)
        words = repetitive(dice)
        hashes = text.hash_block(0, [" ".join(words).encode()], fold_case=False).hashes
        catcher, at = SquareCatcher(), 0
        while at < len(hashes):
            step = dice.choice([1, 7, 50, 400])
            catcher.append(hashes[at : at + step])
            at += step
        assert [(a, b - a, p) for a, b, p in catcher.runs().tolist()] == all_runs(words)


def test_texts_of_one_block_do_not_mix(docs):
    texts = [None, "", "no no " * 6, "no " * 12, "a b " * 30 + "end", " \n", *(" ".join(repetitive(random.Random(k))) for k in range(8))]
    texts.append("very long " * 120_000)
    frame, name = find_runs(docs(texts))
    rows = frame.orderBy("doc_id").collect()
    for content, row in zip(texts[:-1], rows, strict=False):
        words = (content or "").split()
        found = [(r.start, r.length, r.period) for r in row[name].runs]
        assert found == all_runs(words) and row[name].n_words == len(words) and row.score == "kept"
        gone = np.zeros(len(words), bool)
        for start, length, period in found:
            gone[start + period : start + length] = True
        assert row[name].kept == " ".join(w for w, out in zip(words, gone, strict=True) if not out)
    assert [tuple(r) for r in rows[-1][name].runs] == [(0, 240_000, 2)] and rows[-1][name].kept == "very long"
    assert find_runs(docs(["x"]).limit(0))[0].count() == 0


def test_digest_names_the_run_that_repeats_most(docs):
    two = "a b c " * 9 + "end " + "x y " * 15 + "end " + "p q " * 15
    first, none = jobs.repeated_phrases(docs([two, None])).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 28, 30, 2, 15_000)
    assert (none.n_runs, none.start, none.exponent_milli) == (0, None, None) and none.runs_sha256 == none.collapsed_sha256
