"""Runs of repeated words in texts, found with suffix trees.

A run is a stretch of words that repeats with some period and that neither
neighbour continues. Every run holds a Lyndon word that is its root, and that
root is the longest Lyndon word at its place in one of two orders of the words.
So each place gives two candidates. A candidate is extended to both sides by the
longest common extension of two places: the depth of the lowest common ancestor
of two leaves in the suffix tree of the words, or of the reversed words.

A word of a run of four periods occurs four times in it. So texts are first cut
at words that occur less often, again and again, and only what is left of them
goes into trees. This loses no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mdsync.llm.words import ragged, slices, text_bytes, word_spans

PERIODS = 4
LEAST_WORDS = 6

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


class SuffixTree:
    """Ukkonen's suffix tree of a list of non-negative numbers. An end mark (-1),
    lower than all numbers, makes every suffix a leaf."""

    def __init__(self, symbols: list[int]) -> None:
        self.symbols = symbols = [*symbols, -1]
        self.size = len(symbols)
        self.begin, self.end = begin, end = [0], [0]
        self.children: list[dict[int, int] | None] = [{}]
        children, link = self.children, [0]

        def add(start: int, stop: int, below: dict[int, int] | None) -> int:
            begin.append(start)
            end.append(stop)
            link.append(0)
            children.append(below)
            return len(begin) - 1

        node = edge = along = waiting = 0
        for at, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = at
                child = children[node].get(symbols[edge])
                if child is None:
                    children[node][symbols[edge]] = add(at, self.size, None)
                    parent = node
                else:
                    length = end[child] - begin[child]
                    if children[child] is not None and along >= length:
                        node, edge, along = child, edge + length, along - length
                        continue
                    if symbols[begin[child] + along] == symbol:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = add(begin[child], begin[child] + along, {symbol: add(at, self.size, None)})
                    children[node][symbols[edge]] = parent
                    begin[child] += along
                    children[parent][symbols[begin[child]]] = child
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if child is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Walk around the tree, branches by rising or falling symbols but the end
        mark first. Returns the place of each suffix among the leaves, and before
        each leaf the depth of the node at which the walk turned towards it."""
        begin, end, children = self.begin, self.end, self.children
        leaves, turns = [], []
        stack = [(0, 0)]
        turned = -1
        while stack:
            node, depth = stack.pop()
            if turned < 0:
                turned = depth
            below = children[node]
            if below is None:
                leaves.append(begin[node] - depth)
                turns.append(turned)
                turned = -1
                continue
            depth += end[node] - begin[node]
            order = sorted(below, reverse=not falling)
            if falling and order[0] == -1:
                order.append(order.pop(0))
            stack += [(below[symbol], depth) for symbol in order]
        place = np.empty(self.size, np.int64)
        place[leaves] = np.arange(self.size)
        return place, np.array(turns, np.int32)


class CommonExtension:
    """The common length of any two suffixes, in constant time: the least depth
    at which the walk around the tree turned between their leaves."""

    def __init__(self, place: np.ndarray, turns: np.ndarray) -> None:
        self.place = place
        self.least = [turns]
        step = 1
        while 2 * step <= len(turns):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def of(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For suffixes that differ pair by pair."""
        a, b = self.place[one], self.place[other]
        a, b = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((b - a + 1).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << int(k)) + 1])
        return out


def next_lower(place: np.ndarray) -> np.ndarray:
    """For each suffix but the last the next one that sorts lower. What lies
    between is the longest Lyndon word that begins there."""
    found = np.zeros(len(place) - 1, np.int64)
    order = place.tolist()
    open_ = []
    for at, rank in enumerate(order):
        while open_ and order[open_[-1]] > rank:
            found[open_.pop()] = at
        open_.append(at)
    return found


def runs_of(symbols: list[int], periods: int = PERIODS, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence as rows of start, length and least period, by start
    and then period: those of `periods` periods and `least` symbols or more."""
    n = len(symbols)
    if n == 0:
        return np.empty((0, 3), np.int64)
    tree = SuffixTree(symbols)
    place, turns = tree.tour()
    begin = np.tile(np.arange(n), 2)
    root_end = np.concatenate([next_lower(place), next_lower(tree.tour(falling=True)[0])])
    after = CommonExtension(place, turns).of(begin, root_end)
    del tree
    # Read backwards, what precedes place i is the suffix n - i.
    before = CommonExtension(*SuffixTree(symbols[::-1]).tour()).of(n - begin, n - root_end)
    period = root_end - begin
    length = period + after + before
    keep = (length >= periods * period) & (length >= least)
    found = np.stack([begin - before, length, period], 1)[keep]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repetitive_parts(words: np.ndarray, text: np.ndarray, periods: int = PERIODS, least: int = LEAST_WORDS
                     ) -> Iterator[np.ndarray]:
    """Stretches of places that can hold runs: every word in one occurs there
    `periods` times or more."""
    at = np.arange(len(words))
    part = text
    while len(at):
        _, where, times = np.unique(part * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        keep = times[where] >= periods
        left, part = at[keep], part[keep]
        starts = np.diff(left, prepend=-2) != 1
        starts[1:] |= part[1:] != part[:-1]
        part = np.cumsum(starts) - 1
        long = np.bincount(part)[part] >= least if len(part) else np.empty(0, bool)
        done = keep.all() and long.all()
        at, part = left[long], part[long]
        if done:
            break
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    yield from (at[a:b] for a, b in zip(cuts, [*cuts[1:], len(at)], strict=False))


def word_array(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and where each text's words begin."""
    text = text_bytes(column)
    starts, ends = word_spans(text)
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(text.data[ragged(starts, sizes)])])
    return words, np.searchsorted(starts, text.offsets)


def found_in(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and its words without the repetitions."""
    words, bounds = word_array(column)
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    rows, owners = [np.empty((0, 3), np.int64)], [np.empty(0, np.int64)]
    repeated = np.zeros(len(words) + 1, np.int64)
    for at in repetitive_parts(numbers, text):
        runs = runs_of(np.unique(numbers[at], return_inverse=True)[1].tolist())
        np.add.at(repeated, at[0] + runs[:, 0] + runs[:, 2], 1)
        np.add.at(repeated, at[0] + runs[:, 0] + runs[:, 1], -1)
        owner = text[at[0]]
        runs[:, 0] += at[0] - bounds[owner]
        rows.append(runs)
        owners.append(np.full(len(runs), owner))
    runs, owner = np.concatenate(rows), np.concatenate(owners)
    cuts = pa.array(np.searchsorted(owner, np.arange(len(sizes) + 1)), pa.int32())
    fields = [pa.array(runs[:, k]) for k in range(3)]
    listed = pa.ListArray.from_arrays(cuts, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    kept = np.cumsum(repeated)[:-1] == 0
    left = pa.array(np.concatenate([[0], np.cumsum(kept)])[bounds], pa.int32())
    return listed, pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")


def find(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", collapsed_col: str = "collapsed") -> DataFrame:
    """Add each text's runs, and its words joined by single spaces with only the
    first period of every run left.

    Runs are listed by start, then period; starts count words from 0. Null texts
    and texts without words have no runs and collapse to ''. Columns named like
    the results are replaced. A text is read whole in one task.
    """
    docs = docs.drop(runs_col, collapsed_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            yield pa.RecordBatch.from_arrays([*batch.columns, *found_in(batch.column(at))],
                                             names=[*batch.schema.names, runs_col, collapsed_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(runs_col, RUNS),
                                              T.StructField(collapsed_col, T.StringType())]))
