"""Runs of repeated words against a search through all periods. All texts are made up."""

from __future__ import annotations

import random

from mdsync.llm import periodic_runs


def all_runs(words: list, periods: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, periods * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_search_through_all_periods():
    random.seed(1)
    for trial in range(1500):
        words = random.choices(range(random.choice([1, 2, 3])), k=random.randrange(40))
        if trial % 2:
            words = words[:5] + (words[:random.randint(1, 6)] or [0]) * random.randint(2, 7) + words[5:9]
        for limits in ((4, 6), (2, 2)):
            assert [tuple(run) for run in periodic_runs.runs_of(words, *limits).tolist()] == all_runs(words, *limits)


def test_texts(spark):
    random.seed(3)
    texts = [None, "", " \n\t", "one", "x" * 200_000, "ñ  ß\x0b" * 9, "A a " * 8, "same " * 30_000, "same\n" * 5]
    texts += [" ".join(random.choices("ab cd ef".split(), k=random.randrange(40)) + ["x", "y"] * random.randint(1, 9)
                       + ["p", "q", "r"] * random.randint(1, 9)) for _ in range(80)]
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = periodic_runs.find(rows).collect()
    assert len(found) == len(texts)
    for row in found:
        words = [w for w in (row.text or "").replace("\x0b", " ").split() if w]
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(run) for run in row.runs] == runs
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    assert periodic_runs.find(rows.limit(0)).collect() == []
