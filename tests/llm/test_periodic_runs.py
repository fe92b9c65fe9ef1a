"""Runs of words against a search of all periods. All texts are made up for the test."""

import random

from celltrace.llm import periodic_runs


def lyndon_by_definition(word):
    """Longest piece from each place that is smaller than all of its own proper ends."""
    ends = range(1, len(word) + 1)
    return [max(j - i for j in ends if j > i and all(word[i:j] < word[k:j] for k in range(i + 1, j))) for i in range(len(word))]


def runs_by_all_periods(word, min_length, min_copies):
    found = {}
    for period in range(1, len(word) // min_copies + 1):
        i = 0
        while i + period < len(word):
            start = i
            while i + period < len(word) and word[i] == word[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_length, min_copies * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng):
    word = []
    while len(word) < 40:
        phrase = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 5))]
        word += (phrase * rng.randint(1, 6))[: rng.randint(1, 40)]
    return word


def test_lyndon_lengths_follow_the_definition():
    rng = random.Random(1)
    for _ in range(500):
        word = [rng.randint(0, rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 14))]
        assert periodic_runs.lyndon_lengths(word) == lyndon_by_definition(word)


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(2)
    for _ in range(400):
        word = repetitive_words(rng)
        for bounds in ((6, 4), (2, 2), (3, 3)):
            assert periodic_runs.runs(word, *bounds) == runs_by_all_periods(word, *bounds)
        assert periodic_runs.text_runs(" ".join(map(str, word)).encode())[1] == runs_by_all_periods(word, 6, 4)


def test_texts_collapse_to_one_period_of_each_run(spark):
    texts = [
        None, "", " \n ", "a b c", "no no no no no no", "x a b a b a b a b a y", "no no no no no", "a b a b a b a b a b\ta b",
        "one two " * 30_000, "ähm " * 6,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "z " * 9, "x"), (4, texts[4], "x")], "doc_id long, text string, runs string")
    rows = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.document_runs(docs).collect()), key=str)
    assert rows == sorted([
        (0, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), (3, 3, [], "a b c"), (4, 6, [(0, 6, 1)], "no"), (4, 6, [(0, 6, 1)], "no"),
        (5, 11, [(1, 9, 2)], "x a b y"), (6, 5, [], "no no no no no"), (7, 6, [(0, 6, 1)], "a b"), (8, 60_000, [(0, 60_000, 2)], "one two"),
        (9, 6, [(0, 6, 1)], "ähm"), (None, 9, [(0, 9, 1)], "z"),
    ], key=str)
    assert periodic_runs.document_runs(docs.limit(0)).count() == 0
