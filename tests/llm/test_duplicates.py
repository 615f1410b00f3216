"""Repeated passages, near copies and benchmark passages against brute force over small made-up texts."""

import random

import xxhash

from tributary.llm import decontaminate, simhash, substring_dedup


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


def test_repeated_passages_match_a_scan_of_all_windows(docs):
    shared = words(1, 70)
    texts = [
        " ".join(words(2, 90) + shared + words(3, 40)),
        None,
        "",
        " ".join(words(4, 30) + shared + words(5, 200)),
        " ".join(["again"] * 300),
        " ".join(["again"] * 120 + words(6, 20)),
        "\t".join(shared[:49]),
        " ".join(shared[10:60]) + " x",
        " ".join(words(2, 90) + shared + words(3, 40)),
        " ".join(words(7, 4000)),
    ]
    split = [(t or "").encode().split() for t in texts]
    first, expected = {}, []
    for i, text in enumerate(split):
        gone = set()
        for at in range(len(text) - 49):
            if first.setdefault(tuple(text[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        expected.append((len(text), len(gone), b" ".join(w for k, w in enumerate(text) if k not in gone).decode()))
    found = substring_dedup.remove_repeats(docs(texts)).orderBy("key").collect()
    assert [tuple(row)[1:] for row in found] == expected
    assert expected[8][1] == 200 and expected[5][1] > 0 and expected[6][1] == 0
    assert substring_dedup.remove_repeats(docs(texts).limit(0)).count() == 0


def plain_fingerprint(text):
    tokens = [w.decode() for w in (text or "").encode().split()]
    shingles = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(docs):
    base = words(8, 3000)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (5, 900, 2000)]
    texts = [" ".join(base), None, "", *near, *(" ".join(words(20 + k, 12)) for k in range(30)), "one", "two words", "one"]
    marks = [plain_fingerprint(t) for t in texts]
    group = list(range(1, len(texts) + 1))
    for _ in texts:
        group = [min(g for m, g in zip(marks, group, strict=True) if (m ^ mark).bit_count() <= 3) for mark in marks]
    found = simhash.group_near_copies(docs(texts)).orderBy("key").collect()
    assert [row.fingerprint % (1 << 64) for row in found] == marks
    assert [row.component for row in found] == group
    assert group[2] == group[1] and group[3] == 1 and len(set(group)) > 20


def test_links_cover_every_pattern_of_up_to_three_bits(spark):
    pick = random.Random(3)
    pairs = []
    for size in (1, 2, 3, 4):
        for _ in range(100):
            mark = pick.getrandbits(64)
            pairs.append((mark, mark ^ sum(1 << bit for bit in pick.sample(range(64), size)), size))
    signed = lambda mark: mark - (1 << 64) if mark >> 63 else mark
    marks = spark.createDataFrame([(signed(m),) for pair in pairs for m in pair[:2]], "mark long").distinct()
    found = {frozenset(row) for row in simhash.link_fingerprints(marks, "mark").collect()}
    assert found == {frozenset(map(signed, pair[:2])) for pair in pairs if pair[2] <= 3}


def test_benchmark_passages_map_to_the_original_text(spark, docs):
    item = "The quick, brown fox jumps over the lazy dog and runs far away from here"
    rows = [("a", item), ("b", None), ("c", "Short item."), ("a2", item), (None, "nameless passage"), ("d", "...")]
    benchmark = spark.createDataFrame(rows, "item_id string, text string")
    texts = [
        f"Élan -- {item.upper()}! end",
        "a SHORT  item, really",
        "shorten items",
        None,
        "a nameless passage",
        "quick brown fox " + "filler " * 500,
    ]
    found, name = decontaminate.find_benchmark_text(docs(texts), benchmark)
    hits = [row[name] for row in found.orderBy("doc_id").collect()]
    assert [h.n_hit for h in hits] == [15, 2, 0, 0, 2, 0]
    assert [h["items"] for h in hits] == [["a", "a2"], ["c"], [], [], [], []]
    assert [h.contaminated for h in hits] == [True, True, False, False, True, False]
    (span,) = hits[0].spans
    assert texts[0][span.start : span.stop] == item.upper()
    empty, name = decontaminate.find_benchmark_text(docs(texts), benchmark.limit(0))
    assert not empty.where(f"{name}.contaminated").count()


def test_benchmark_passages_match_a_scan_of_all_windows(spark, docs):
    items = [words(seed, n, 30) for seed, n in enumerate([40, 12, 13, 3, 7, 1, 90, 14, 25, 13])]
    items += [items[0][5:30], items[6], items[4] + ["tail"], []]
    rows = [(f"i{k % 12}", " ".join(item)) for k, item in enumerate(items)] + [(None, " ".join(words(50, 20))), ("none", None)]
    benchmark = spark.createDataFrame(rows, "item_id string, text string")
    noise = [words(seed, 30, 30) for seed in range(100, 110)]
    texts = [noise[k] + items[k][k:] + noise[-k] + items[6][3 * k : 3 * k + 12 + k % 3] for k in range(10)]
    texts += [items[6] * 3, words(50, 20), items[0][:12], [], ["w1"] * 500]

    def expected(text):
        hit, ids = set(), set()
        for item, passage in rows:
            known = (passage or "").split()
            length = min(13, len(known))
            for at in range(len(known) - length + 1 if known else 0):
                for place in range(len(text) - length + 1):
                    if text[place : place + length] == known[at : at + length]:
                        hit.update(range(place, place + length))
                        ids.update([item] if item else [])
        return len(text), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(text)

    whole = docs([" ".join(text) for text in texts]).withColumnRenamed("score", "benchmark_text")
    results = []
    for part_words in (decontaminate.PART_WORDS, 60):
        found, name = decontaminate.find_benchmark_text(whole, benchmark, part_words=part_words)
        assert found.columns == [*whole.columns, name]
        results.append([row[name] for row in found.orderBy("doc_id").collect()])
        assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in results[-1]] == [expected(text) for text in texts]
    assert results[0] == results[1]


def test_fingerprint_variants_are_never_broadcast(spark):
    marks = spark.createDataFrame([(0b1111,), (0b1,), (1 << 40,)], "mark long")
    links = simhash.link_fingerprints(marks, "mark")
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert {frozenset(link) for link in links.collect()} == {frozenset((0b1111, 0b1)), frozenset((0b1, 1 << 40))}
