"""Personal data in text: fixed patterns, and a semi-Markov conditional random
field for what greedy patterns miss.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. They fail where such items stand side by side: a pattern then takes
both as one number and drops it. The random field scores whole candidate spans
(check digit, digit count, shape, what is cut off on either side) and picks
boundaries and kinds of a stretch of text together, by dynamic programming
over spans of at most MAX_ATOMS pieces. It learns from the patterns' own finds
in stretches where no pattern failed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdsync.llm.columns import few_texts

KINDS = ("email", "ip", "card", "phone")
MAX_ATOMS = 16
TRAINING_TEXTS = 4_000
TRAINING_TEXT_BYTES = 20_000
TRAINING_STRETCHES = 600
ROUNDS = 60

LOCAL = "A-Za-z0-9._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(f"[{LOCAL}]*")
# The look-behind only skips starts that cannot match, which keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Neighbouring words that hold a digit or an at sign.
STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+")
ATOM = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_quad(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(re.fullmatch(r"[0-9]+", p) and len(p.lstrip("0")) <= 3
                                   and int(p.lstrip("0") or "0") <= 255 for p in parts)


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their at signs, so that long texts without one cost nothing."""
    least = 0
    for m in DOMAIN.finditer(text):
        before = text[max(least, text.rfind("@", least, m.start()) + 1):m.start()]
        local = len(LOCAL_END.match(before[::-1])[0])
        if local:
            yield Span("email", m.start() - local, m.end())
            least = m.end()


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns find, by kind and start, and the matches they drop."""
    found, dropped = list(emails(text)) if "@" in text else [], []
    for kind, pattern, valid in (("ip", IP, is_quad), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        for m in pattern.finditer(text):
            (found if valid(m[0]) else dropped).append(Span(kind, *m.span()))
    return found, dropped


def features(text: str, start: int, end: int) -> list[float]:
    """What the random field sees of a span as a whole."""
    span = text[start:end]
    digits = digits_of(span)
    plain = not re.search(r"[^0-9\x20-]|[\x20-]{2}", span)
    left, right = text[start - 1:start], text[end:end + 2]
    return [1.0,
            bool(re.fullmatch(rf"[{LOCAL}]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", span)),
            is_quad(span),
            plain and 13 <= len(digits) <= 19 and luhn(digits),
            plain and 13 <= len(digits) <= 19,
            bool(PHONE.fullmatch(span)) and 9 <= len(digits) <= 15,
            span[0] == "+", "@" in span, " " in span, len(digits) < 9,
            bool(re.search("[A-Za-z]", span)),
            span.count("(") != span.count(")"),
            left.isalnum() or left in tuple("@._%+-"),
            right[:1].isalnum() or right[:1] in tuple("@_%+-") or right[:1] == "." and right[1:].isalnum()]


FEATURES = len(features("0", 0, 1))


def candidates(text: str) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Atom borders of a stretch, its candidate spans (by atom, ordered by end)
    and their features. A span begins and ends with a letter or digit, or begins
    with a plus sign, and holds an at sign or four digits."""
    borders = [0, *(m.end() for m in ATOM.finditer(text))]
    size = [len(digits_of(text[a:b])) + 4 * (text[a] == "@") for a, b in zip(borders, borders[1:], strict=False)]
    spans = []
    for j in range(1, len(borders)):
        if not text[borders[j] - 1].isalnum():
            continue
        weight = 0
        for i in range(j - 1, max(-1, j - 1 - MAX_ATOMS), -1):
            weight += size[i]
            if weight >= 4 and (text[borders[i]].isalnum() or text[borders[i]] == "+"):
                spans.append((i, j))
    rows = [features(text, borders[i], borders[j]) for i, j in spans]
    return borders, spans, np.array(rows, float).reshape(len(spans), FEATURES)


def best_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The most probable division of a stretch into entities and plain text."""
    borders, spans, seen = candidates(text)
    scores = seen @ weights
    best, came = [0.0] * len(borders), [None] * len(borders)
    at = 0
    for j in range(1, len(borders)):
        best[j] = best[j - 1]
        while at < len(spans) and spans[at][1] == j:
            kind = int(scores[at].argmax())
            if (total := best[spans[at][0]] + scores[at, kind]) > best[j]:
                best[j], came[j] = total, (spans[at][0], kind)
            at += 1
    out, j = [], len(borders) - 1
    while j > 0:
        if came[j]:
            i, kind = came[j]
            out.append(Span(KINDS[kind], borders[i], borders[j]))
            j = i
        else:
            j -= 1
    return out[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def expected(spans: list[tuple[int, int]], scores: np.ndarray, atoms: int) -> np.ndarray:
    """Probability of each span and kind over all divisions of the stretch."""
    ends, begins = [[] for _ in range(atoms + 1)], [[] for _ in range(atoms + 1)]
    whole = np.logaddexp.reduce(scores, axis=1).tolist()
    for k, (i, j) in enumerate(spans):
        ends[j].append((i, whole[k]))
        begins[i].append((j, whole[k]))
    ahead, behind = [0.0] * (atoms + 1), [0.0] * (atoms + 1)
    for j in range(1, atoms + 1):
        ahead[j] = _log_sum([ahead[j - 1], *(ahead[i] + s for i, s in ends[j])])
    for i in range(atoms - 1, -1, -1):
        behind[i] = _log_sum([behind[i + 1], *(behind[j] + s for j, s in begins[i])])
    outside = np.array([ahead[i] + behind[j] - ahead[-1] for i, j in spans])
    return np.exp(scores + outside[:, None])


def examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Stretches of a text with the patterns' finds in them, but for stretches
    where a pattern dropped a match that spans several words. A card number also
    comes with a wrong check digit, as plain text."""
    found, dropped = pattern_spans(text)
    for m in STRETCH.finditer(text):
        own = [s for s in found if m.start() <= s.start and s.end <= m.end()]
        if any(s.start < m.end() and m.start() < s.end and " " in text[s.start:s.end]
               and not any(o.start <= s.start and s.end <= o.end for o in own) for s in dropped):
            continue
        inside = [Span(s.kind, s.start - m.start(), s.end - m.start()) for s in own]
        yield m[0], inside
        for s in inside:
            if s.kind == "card":
                wrong = str((int(m[0][s.end - 1]) + 1) % 10)
                yield m[0][:s.end - 1] + wrong + m[0][s.end:], [o for o in inside if o != s]


def fit(texts: list[str]) -> np.ndarray:
    """Weights (features x kinds) by gradient ascent on the likelihood of at
    most TRAINING_STRETCHES distinct examples. Without any, no span is likely."""
    cases: dict[str, tuple] = {}
    for stretch, own in (e for text in texts for e in examples(text)):
        if len(cases) == TRAINING_STRETCHES:
            break
        if stretch in cases or len(stretch) > 300:
            continue
        borders, spans, seen = candidates(stretch)
        if spans:
            where = {(borders[i], borders[j]): k for k, (i, j) in enumerate(spans)}
            true = np.zeros((len(spans), len(KINDS)))
            for s in own:
                if (k := where.get((s.start, s.end))) is not None:
                    true[k, KINDS.index(s.kind)] = 1
            cases[stretch] = (spans, seen, true, len(borders) - 1)
    weights = np.zeros((FEATURES, len(KINDS)))
    weights[0] = -3
    spread = np.full_like(weights, 1e-6)
    for _ in range(ROUNDS if cases else 0):
        slope = -0.05 * weights
        for spans, seen, true, atoms in cases.values():
            slope += seen.T @ (true - expected(spans, seen @ weights, atoms))
        spread += slope ** 2
        weights += slope / np.sqrt(spread)
    return weights


def train(docs: DataFrame, text_col: str = "text", most_texts: int = TRAINING_TEXTS,
          most_bytes: int = TRAINING_TEXT_BYTES) -> np.ndarray:
    """Fit on at most `most_texts` different texts that hold a digit or an at sign,
    of up to `most_bytes` each: those with the lowest hashes."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9@]"))
    return fit([r.text for r in few_texts(texts, "text", most_texts, most_bytes).collect()])


def all_spans(text: str, best) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those that only the random field finds."""
    base, _ = pattern_spans(text)
    taken = sorted((s.start, s.end) for s in base)
    added, k = [], 0
    for m in STRETCH.finditer(text):
        for s in best(m[0]):
            start, end = m.start() + s.start, m.start() + s.end
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or taken[k][0] >= end:
                added.append(Span(s.kind, start, end))
    return base, added


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


def find(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of each text: columns id, `patterns` and `added` (arrays of
    kind, start, end in code points). Null and empty texts have none."""
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = lru_cache(100_000)(lambda stretch: best_spans(stretch, weights))
        for batch in batches:
            found = [([], [])] * batch.num_rows
            worth = pc.fill_null(pc.match_substring_regex(batch.column(1), "[0-9@]"), False)
            rows = np.flatnonzero(worth.to_numpy(zero_copy_only=False))
            for row, text in zip(rows, batch.column(1).filter(worth).to_pylist(), strict=True):
                found[row] = all_spans(text, best)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([[s._asdict() for s in f[k]] for f in found], arrow) for k in (0, 1))],
                names=[id_col, "patterns", "added"])

    schema = T.StructType([docs.schema[id_col], T.StructField("patterns", SPANS), T.StructField("added", SPANS)])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
