"""Runs of words and their removal, against a search through all periods."""

import random

import numpy as np

from panelscore.llm.runs import SuffixTree, collapse_repeats, find_runs


def _all_runs(words, shortest):
    """Runs by definition: for each period, the longest stretches of words equal to those one period on."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period and stop - start + period >= shortest:
                found.setdefault((start, stop - start + period), period)
            start = max(stop, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def _sequences(rng, count):
    for _ in range(count):
        words = [rng.randrange(rng.choice((1, 2, 2, 3, 6))) for _ in range(rng.randint(0, 45))]
        yield words + words[-rng.randint(1, 20) :] * rng.choice((0, 0, 2, 5))


def test_runs_equal_a_search_through_all_periods():
    for words in _sequences(random.Random(2), 1500):
        for shortest in (2, 7):
            assert [tuple(r) for r in find_runs(np.array(words), shortest).tolist()] == _all_runs(words, shortest)


def test_extensions_equal_comparison():
    rng = random.Random(6)
    text = [rng.randrange(3) for _ in range(80)] * 2
    one, other = np.triu_indices(len(text), 1)
    want = [next((k for k in range(len(text) - j) if text[i + k] != text[j + k]), len(text) - j) for i, j in zip(one, other)]
    assert SuffixTree(text).extension(one, other).tolist() == want


def test_texts_keep_one_period_of_each_run(spark):
    texts = [" ".join(f"w{k}" for k in words) for words in _sequences(random.Random(9), 300)]
    texts += [None, "", " \n\t", "word", "la " * 5000, "Buy now\n" * 40 + "end", "A a " * 6, "A a " * 5, "é é " * 12, texts[0]]
    frame = spark.createDataFrame([(k, t, "clash", [1]) for k, t in enumerate(texts)], "doc_id long, text string, id string, runs array<int>")
    got = collapse_repeats(frame.unionByName(frame.limit(3))).collect()
    assert len(got) == len(texts) + 3
    for r in got:
        words = (texts[r.id] or "").encode().split()
        runs = _all_runs(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in r.runs] == runs
        assert r.text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert collapse_repeats(frame.limit(0)).count() == 0
