"""Fingerprint groups against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from mdsync.llm import bit_neighbours


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int]) -> list[int]:
    group = list(range(len(values)))

    def top(at: int) -> int:
        while group[at] != at:
            at = group[at]
        return at

    for i, one in enumerate(values):
        for j in range(i):
            if (one ^ values[j]).bit_count() <= 4:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return [top(at) for at in range(len(values))]


def test_texts(spark):
    random.seed(4)
    vocabulary = [f"w{i}" for i in range(300)]
    base = random.choices(vocabulary, k=300)
    texts = [None, "", "\n", "One", "one", "one two", "ÀB c D e", "z" * 100_000, " ".join(base * 60)]
    for _ in range(150):
        copy = list(base)
        for _ in range(random.randrange(6)):
            copy[random.randrange(len(copy))] = random.choice(vocabulary)
        texts.append(" ".join(copy))
        texts.append(" ".join(random.choices(vocabulary, k=random.randint(3, 60))))
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    found = {row.doc_id: row for row in bit_neighbours.groups(rows).collect()}
    values = [plain_fingerprint(text) for text in texts]
    assert [found[i].fingerprint % 2 ** 64 for i in range(len(texts))] == values
    assert [found[i].component_id for i in range(len(texts))] == plain_groups(values)
    assert bit_neighbours.groups(rows.limit(0)).collect() == []


def test_trees_lose_no_link():
    """Values in chains and clumps, dealt out by trees of a sample and split further."""
    rng = np.random.default_rng(5)
    values = rng.integers(0, 2 ** 64, 4000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (5, 4000)).astype(np.uint64)
    for k in range(1, 4000):
        if k % 3:
            values[k] = values[k - 1] ^ np.bitwise_xor.reduce(flips[:k % 5 + 1, k])
    values = np.unique(values)
    wanted = {(i, j) for i in range(len(values))
              for j in (np.flatnonzero(bit_neighbours.distance(values[i + 1:], values[i]) <= 4) + i + 1).tolist()}
    leaves: list[int] = []
    met, links = set(), []
    for mask in bit_neighbours.THIRDS:
        tree = bit_neighbours.grow(values[::5], mask, 60, leaves)
        for _, at in bit_neighbours.dealt(values, tree, mask):
            inside = set(at.tolist())
            met |= {pair for pair in wanted if pair[0] in inside and pair[1] in inside}
            for a, b in bit_neighbours.links_within(values[at], mask):
                links += zip(at[a].tolist(), at[b].tolist(), strict=True)
    assert len(leaves) > 20 and met == wanted

    def components(pairs) -> list[int]:
        label = list(range(len(values)))
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    assert components(links) == components(wanted)
