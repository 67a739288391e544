"""Each operator on small invented rows, odd ones included, against a plain
version, an exact round trip or held-out cases. All texts are made up."""

from __future__ import annotations

import itertools
import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mdsync.llm import (
    benchmark_overlap,
    elias_fano,
    exact_shards,
    language_model,
    near_copies,
    page_text,
    personal_data,
    source_mix,
    text_quality,
    token_files,
    toxicity,
)
from mdsync.llm.columns import few_texts, word_count

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdeilmnorstu"), RNG.integers(2, 9))) for _ in range(900)]


def prose(words: int) -> list[str]:
    return [VOCABULARY[i] for i in RNG.integers(0, len(VOCABULARY), words)]


PASSAGE = prose(60)
TEXTS = [None, "", " \t\n", "one", "One\x0bone  two", " ".join(PASSAGE), " ".join(PASSAGE), " ".join(PASSAGE[:-1] + ["z"]),
         " ".join(prose(30) + PASSAGE[:20] + prose(9)), "ñé ß\n\nñé ß\nñé ß", " ".join(["same"] * 50),
         " ".join(prose(40_000)), "x" * 300_000, "$$$ ### 12", " ".join(prose(80)), " ".join(prose(80))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts; `score` and `size` are columns that operators also use."""
    rows = [(i, t, (None, "a", "b")[i % 3], "en", "mine") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string")


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_language_model_baseline_is_exact_and_filter_never_misses(docs, spark):
    train = docs.where("doc_id % 3 <> 0")
    model, counts = language_model.train(train.select("text"))
    found = rows_of(language_model.score(docs, model, counts))
    split = {i: [w.lower() for w in WORD.findall(t or "")] + [None] for i, t in enumerate(TEXTS)}
    seen = Counter(itertools.chain.from_iterable(w for i, w in split.items() if i % 3))
    total = sum(seen.values())
    for i, words in split.items():
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base)
        assert (found[i].n_tokens, found[i].n_known) == (len(words), sum(w in seen for w in words))
        assert found[i].score < 0 and found[i].train_tokens == total
    keys = np.arange(1, 2000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    levels = language_model.levels_of(np.arange(1, 2000))
    held = language_model.LogFrequencyFilter([language_model.segment(keys, levels)], int(levels.max()))
    assert (held.levels(keys) >= levels).all() and (held.levels(keys + np.uint64(1)) > 0).mean() < 0.05


@pytest.mark.parametrize(("share", "block"), [(2.0 ** -21, 4_000_000), (0.002, 9_000), (1.0, 9_000)])
def test_language_model_scores_match_plain_discounting(docs, spark, share, block):
    """Wherever the bigrams' counts lie, down to those seen once."""
    model, blocks = language_model.train(docs.where("doc_id % 3 <> 0").select("text"), share, block)
    found = rows_of(language_model.score(docs, model, blocks))
    split = {i: [None] + [w.lower() for w in WORD.findall(t or "")] + [None] for i, t in enumerate(TEXTS)}
    words = Counter(w for i, t in split.items() if i % 3 for w in t[1:])
    pairs = Counter(p for i, t in split.items() if i % 3 for p in itertools.pairwise(t))

    def level(count):
        return int(2 * math.log2(count) + 1e-9)

    def means(counts):
        return {k: np.mean([c for c in counts.values() if level(c) == k]) for k in set(map(level, counts.values()))}

    def discount(counts):
        once, twice = (sum(c == n for c in counts.values()) for n in (1, 2))
        return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9), once * once / (2 * twice + 1) + 1

    (less, unseen), (less_pair, _), total = discount(words), discount(pairs), sum(words.values())
    mean, mean_pair = means(words), means(pairs)
    after = {k: [c for (w, _), c in pairs.items() if level(words[w]) == k] for k in mean}
    for i, text in split.items():
        expected = 0.0
        for before, word in itertools.pairwise(text):
            single = (mean[level(words[word])] - less) / total if word in words else less * len(words) / total / unseen
            back, seen = 1.0, 0.0
            if before in words:
                own = after[level(words[before])]
                back = less_pair * len(own) / sum(own)
                if (before, word) in pairs:
                    seen = min((mean_pair[level(pairs[before, word])] - less_pair) / mean[level(words[before])], 1)
            expected += math.log10(back * single + seen)
        assert found[i].score == pytest.approx(expected, rel=0.01)


def test_language_model_of_empty_tables(docs):
    model, blocks = language_model.train(docs.limit(0).select("text"))
    assert all(r.n_known == 0 and r.score < 0 for r in language_model.score(docs, model, blocks).collect())
    model, blocks = language_model.train(docs.select("text"))
    assert language_model.score(docs.limit(0), model, blocks).collect() == []


def test_near_copies_match_all_pairs(docs):
    found = rows_of(near_copies.classes(docs))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in
            ([x.lower() for x in WORD.findall(t or "")] for t in TEXTS)]
    label = list(range(len(TEXTS)))
    for a, b in itertools.combinations(range(len(TEXTS)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    assert [found[i].class_id for i in range(len(TEXTS))] == label


@pytest.mark.parametrize("tile", [near_copies.TILE_SHINGLES, 20_000])
def test_differently_edited_copies_match_all_pairs_of_their_bands(spark, monkeypatch, tile):
    monkeypatch.setattr(near_copies, "TILE_SHINGLES", tile)
    rng = np.random.default_rng(11)
    base = [f"w{k}" for k in range(400)]
    texts = []
    for n in range(300):  # made-up copies, each with other words replaced
        words = list(base)
        for at in rng.choice(400, rng.integers(4, 9), replace=False):
            words[at] = f"edit{n}x{at}"
        texts.append(" ".join(words))
    text, hashes, times = near_copies.shingles(pa.array(texts))
    keys = [set(k) for k in near_copies.band_keys(near_copies.signatures(text, hashes, times, len(texts))).tolist()]
    sets = [set(hashes[text == k].tolist()) for k in range(len(texts))]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if keys[a] & keys[b] and len(sets[a] & sets[b]) >= near_copies.SIMILAR * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    found = rows_of(near_copies.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    # Texts in one class by their bands are never apart; a class is never wider than similar texts reach.
    assert all(found[k].class_id == found[low].class_id for k, low in enumerate(label))
    reach = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if reach[a] != reach[b] and len(sets[a] & sets[b]) >= near_copies.SIMILAR * len(sets[a] | sets[b]):
            low, high = sorted((reach[a], reach[b]))
            reach = [low if x == high else x for x in reach]
    assert all(reach[found[k].class_id] == reach[k] for k in range(len(texts)))


def test_near_copies_of_an_empty_table(docs):
    assert near_copies.classes(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_with_replaced_words(docs, spark):
    changed = [w if i % 9 else "other" for i, w in enumerate(PASSAGE[:40], 4)]
    items = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(prose(40))), (3, None), (4, "a b")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlap.find_overlaps(docs, items).collect()}
    assert found == {(5, 1), (6, 1), (7, 1), (8, 1)}


def test_short_benchmark_items(spark):
    items = ["one two three four five", "p q r s t u v w x y", "few words", "a b c d e f g h"]
    texts = ["zero One two  three four five six", "one two three four six five", "p q r s t u v w x y".replace("p", "!"),
             "p q r ! t u v w x !", "few words", "ONE TWO THREE FOUR FIVE", "a b c d e f g", None]
    docs, benchmark = (spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
                       for rows, key in ((texts, "doc_id"), (items, "item_id")))
    found = {(r.doc_id, r.item_id) for r in benchmark_overlap.find_overlaps(docs, benchmark).collect()}
    assert found == {(0, 0), (5, 0), (2, 1), (3, 1)}
    assert benchmark_overlap.find_overlaps(docs, benchmark.limit(0)).collect() == []
    assert benchmark_overlap.find_overlaps(docs.limit(0), benchmark).collect() == []


def test_counts_of_the_quality_rules(docs):
    found = rows_of(text_quality.judge(text_quality.measure(docs)))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words, found[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
    assert found[11].kept and not found[10].kept and not found[0].kept


def test_quality_of_a_language_without_common_words(spark):
    cyrillic = str.maketrans("abcdeilmnorstu", "абцдеилмнорсту")
    texts = [("ru", f"{' '.join(prose(60))}.".translate(cyrillic)) for _ in range(20)]
    texts += [("en", f"{' '.join(prose(30) + ['the', 'of', 'and'] * 10)}.") for _ in range(20)]
    # Made-up junk: one text of symbols, and one in letters that its language does not use.
    texts += [("ru", " ".join(f"#{k}$%&" for k in range(60))), ("en", texts[0][1]), ("uk", texts[0][1][:150])]
    # Without a known language: the same symbols, prose, and prose in a script of no reference.
    clean = f"{' '.join(prose(60))}."
    texts += [(None, texts[40][1]), (None, clean), ("el", clean.translate(str.maketrans("aeio", "αειο"))),
              ("xx", texts[40][1])]
    rows = [(k, lang, text) for k, (lang, text) in enumerate(texts)]
    found = rows_of(text_quality.judge(text_quality.measure(
        spark.createDataFrame(rows, "doc_id long, lang string, text string"))))
    assert all(found[k].kept for k in range(20))
    assert [found[k].kept for k in range(40, 47)] == [False, False, True, False, True, True, False]


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.range(30_000).selectExpr("id doc_id", "10 size", "if(id % 3 = 0, null, if(id % 3 = 1, 'a', 'b')) source")
    one, two = (source_mix.mix(docs, docs["size"], (5.0, 2.0, 1.0), 1.5, 2.0) for _ in range(2))
    assert one.exceptAll(two).count() == 0
    taken = source_mix.emitted(one).groupBy("source").sum("size").collect()
    # a would get 281,250 of 450,000 but stops at twice its size; the excess goes to b, then null.
    assert {r[0]: r[1] for r in taken} == {"a": 200_000, "b": pytest.approx(166_667, rel=0.03),
                                           None: pytest.approx(83_333, rel=0.03)}


def test_shards_are_even_and_gapless(spark, monkeypatch):
    monkeypatch.setattr(exact_shards, "PART_ROWS", 100)
    rows = exact_shards.assign(spark.range(2003).withColumnRenamed("id", "doc_id"), 4).collect()
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(501 if shard < 3 else 500))
    sizes, _ = exact_shards.block_sizes(2003, 4)
    ends = np.cumsum([100] * 20 + [3])
    assert (sum(exact_shards.part_counts(p, ends, sizes, 1) for p in range(21)) == sizes).all()


def test_large_draws_follow_the_hypergeometric_law(monkeypatch):
    class Fixed:
        def __init__(self, value):
            self.value = value

        def random(self):
            return self.value

    for good, bad, take in ((30, 50, 20), (5, 3, 7), (200, 9000, 4000), (0, 9, 4), (9, 0, 4), (40, 40, 0)):
        ways = [math.comb(good, k) * math.comb(bad, take - k) for k in range(take + 1)]
        for u in (0.0, 0.01, 0.3, 0.77, 0.999999):
            expected = next(k for k in range(take + 1) if sum(ways[:k + 1]) / sum(ways) > u)
            assert exact_shards.successes(good, bad, take, Fixed(u)) == expected
    sizes = np.full(40_000, 100_000)
    drawn = exact_shards.draw(sizes, 10 ** 9, np.random.default_rng(3))
    assert drawn.sum() == 10 ** 9 and (drawn <= sizes).all()
    assert drawn.var() == pytest.approx(100_000 * 0.25 * 0.75, rel=0.05)


def test_few_texts_are_different_and_not_long(spark):
    texts = ["again"] * 5000 + [f"text {k}" for k in range(3000)] + ["long " * 9000, None]
    found = [r.text for r in few_texts(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"),
                                       "text", 1000, 20_000).collect()]
    assert len(found) == len(set(found)) == 1000 and max(map(len, found)) < 100


def test_elias_fano_round_trip():
    for values in ([], [7], [-5, -5, 0, 3], np.cumsum(RNG.integers(0, 900, 5000)), [0] * 2000):
        coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
        assert coded.all().tolist() == list(values)
        assert [coded[i] for i in range(0, len(coded), 37)] == list(values)[::37]


def test_token_files_hold_the_tokenizers_ids(docs, spark, tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    vocabulary = {"<e>": 0, "</s>": 1} | {w: i + 2 for i, w in enumerate(VOCABULARY)}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="<e>"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    (tmp_path / "t.json").write_text(tokenizer.to_str())
    token_files.write(docs, str(tmp_path / "out"), str(tmp_path / "t.json"))
    found, start = rows_of(token_files.read(spark, str(tmp_path / "out"))), 0
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "").ids + [1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_words_encoded_together_keep_their_own_ids():
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"<e>": 0, "~": 1, "a": 2, "b": 3}, unk_token="<e>"))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Split("-", "removed")])
    encoder = token_files.WordEncoder(tokenizer.to_str())
    assert encoder.parting_id == 1
    for words in (["a", "-", "b-a-b", "c"], ["a-b", "~", "b-~-a"], ["b"]):
        ids, sizes = encoder.encode_words([memoryview(w.encode()) for w in words])
        each = [tokenizer.encode(w).ids for w in words]
        assert ids.tolist() == sum(each, []) and sizes.tolist() == [len(x) for x in each]


def test_tasks_of_a_worker_share_one_encoder(docs, tmp_path, monkeypatch):
    from pyspark import cloudpickle
    from tokenizers import Tokenizer, models

    sent, made = [], []

    def map_in_arrow(self, run, schema):
        sent.append(run)
        return self.selectExpr("'' AS data")

    class Definition:
        """Stands for a broadcast value, which only a Spark worker can unpack."""
        value = Tokenizer(models.WordLevel({"a": 0, "?": 1}, "?")).to_str()

    (tmp_path / "t.json").write_text(Definition.value)
    monkeypatch.setattr(type(docs), "mapInArrow", map_in_arrow)
    monkeypatch.setattr(type(docs.sparkSession.sparkContext), "broadcast", lambda *_: Definition)
    monkeypatch.setattr(token_files.WordEncoder, "clear", lambda self: made.append(self))
    token_files.write(docs, str(tmp_path / "out"), str(tmp_path / "t.json"))
    for _ in range(2):
        assert list(cloudpickle.loads(cloudpickle.dumps(sent[0]))(iter([]))) == []
    assert len(made) == 1


def test_toxicity_arrays_stay_small_with_many_different_words():
    texts = pa.array([" ".join(f"word{i}x{i * 7919}" for i in range(at, at + 1_000)) for at in range(0, 100_000, 1_000)])
    tracemalloc.start()
    words = toxicity.vocabulary(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words.sizes) == 100_000
    assert most < 80 * texts.nbytes


def test_toxicity_of_held_out_misspellings(docs):
    texts = [" ".join(prose(40)) for _ in range(600)]
    toxic = np.arange(600) % 2
    # Invented insults: one stem with many endings.
    texts = [f"{t} grobnak{''.join(RNG.choice(list('aeiou'), 3))}" if y else t for t, y in zip(texts, toxic, strict=True)]
    model = toxicity.fit(pa.array(texts[:400]), toxic[:400])
    assert ((model.score(pa.array(texts[400:])) >= 0.5) == toxic[400:]).mean() > 0.95
    scored = toxicity.score(docs, model, score_col="toxic").collect()
    assert scored[0].toxic == 0 and scored[0].score == "mine" and all(0 <= r.toxic <= 1 for r in scored)


def test_toxicity_sample_is_of_different_texts(spark):
    # One made-up text holds most of both classes.
    rows = [(i, "again and again" if i % 10 else f"text {i}", i % 2 if i % 7 else None) for i in range(2000)]
    docs = spark.createDataFrame([(i, text, "mine") for i, text, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows], "doc_id long, toxic int")
    hashed = docs.selectExpr("doc_id as id", "xxhash64(text) as hash", "octet_length(text) as size")
    texts = [rows[i][1] for i in toxicity.sampled_ids(hashed, 50, 10_000)]
    assert len(texts) == len(set(texts)) == 50
    assert 0 < len(toxicity.sampled_ids(hashed, 50, 200)) <= 25
    assert toxicity.train(docs, labels, per_class=60).margins.any()
    assert not toxicity.train(docs.limit(0), labels).margins.any()


def test_personal_data_side_by_side(spark):
    # Made-up numbers of test ranges.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "340000000000009"]
    texts = [f"word a{i}.b@mail.example.com word {cards[i % 4]} word +1 (20{i % 10}) 555-01{i % 10}7 word 10.0.{i}.7 word"
             for i in range(60)]
    weights = personal_data.fit(texts)
    text = f"call +1 (201) 555-0143 {cards[0]} now"
    base, added = personal_data.all_spans(text, lambda s: personal_data.best_spans(s, weights))
    assert {(s.kind, text[s.start:s.end]) for s in base + added} == {("phone", "+1 (201) 555-0143"), ("card", cards[0])} \
        or {s.kind for s in base + added} == {"phone", "card"}
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for odd in ["a@b.c_d@e.f.g@h.i", "@@a@b.c", "a@b.c@d.e", "..@a.b", "é@a.b", "a@-.-@x.y", "1" * 50_000]:
        assert [m.span() for m in re.finditer(email, odd)] == [(s.start, s.end) for s in personal_data.emails(odd)]


def test_page_text_leaves_out_boilerplate():
    body = "".join(f"<p>{' '.join(prose(25))}, and so on.</p>" for _ in range(4))
    page = (f"<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='sidebar'>Side</div>"
            f"<div class=content><h1>Big &amp; small</h1>{body}<p>End.</div><script>var a='<p>x</p>'</script>"
            f"<div id='comments'><p>{' '.join(prose(60))}.</p></div><footer>f</footer>")
    text = page_text.main_text(page).split("\n\n")
    assert text[0] == "Big & small" and text[-1] == "End." and len(text) == 6
    assert [page_text.main_text(p) for p in (None, "", "<", "<!--")] == ["", "", "<", ""]


PARTS = ["<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>", "<table><tr><td><div>{}</div></td></tr></table>"]


@pytest.mark.parametrize("size", [100, 900])
@pytest.mark.parametrize(("around", "part"), [*itertools.product(["article", "div"], PARTS),
                                              ("article", "<section id='long'><p>{}</p></section>")])
def test_page_text_keeps_paragraphs_beside_a_long_part(around, part, size):
    paragraphs = [f"Paragraph {k} of the page, {' '.join(prose(30))}." for k in range(10)]
    long = f"Long part, {' '.join(prose(size))}."
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    page = f"<body><div class='top'><a>Home</a></div><{around}><h1>Title</h1>{body}{part.format(long)}</{around}></body>"
    assert page_text.main_text(page).split("\n\n") == ["Title", *paragraphs, long]


@pytest.mark.parametrize("opened", ["<div class='content has-sidebar'>", "<form id=page>", "<form><div class='no-comments'>",
                                    "<main><div class='with-sidebar'>"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_inside_of_a_marked_wrapper(opened, tag):
    paragraphs = [f"Paragraph {k}, {' '.join(prose(30))}." for k in range(5)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    page = (f"<body><h1>Site</h1>{opened}<nav>Home</nav><{tag} class=text>{body}</{tag}>"
            f"<div class=sidebar><p>Elsewhere, {' '.join(prose(20))}.</p></div>")
    found = page_text.main_text(page).split("\n\n")
    assert [p for p in found if p != "Site"] == paragraphs


@pytest.mark.parametrize("names", ["", " class=card"])
def test_page_text_leaves_out_teasers_and_buttons_without_telling_names(names):
    paragraphs = [f"Paragraph {k} of the story, {' '.join(prose(40))}." for k in range(6)]
    story = "".join(f"<p>{p}</p>" for p in [*paragraphs, "Short."])
    teaser = f"<article{names}><h2>Other</h2><p>Read this too, {' '.join(prose(20))}.</p></article>"
    page = (f"<body><main>{teaser}<article{names}><h1><a href=x>Title</a></h1><div><a href=b>Buy now</a></div>{story}"
            f"<div><a href=s>Share</a> <a href=t>Print</a></div></article>{teaser * 8}</main></body>")
    assert page_text.main_text(page).split("\n\n") == ["Title", *paragraphs, "Short."]


def test_page_text_keeps_an_article_in_several_parts():
    paragraphs = [f"Paragraph {k} of the text, {' '.join(prose(40))}." for k in range(6)]
    sections = "".join(f"<section><p>{p}</p></section>" for p in paragraphs)
    assert page_text.main_text(f"<body><div>{sections}</div></body>").split("\n\n") == paragraphs
    articles = "".join(f"<article><p>{p}</p></article>" for p in paragraphs)
    assert page_text.main_text(f"<body><div>{articles}</div></body>").split("\n\n") == paragraphs


def test_page_text_after_a_link_left_open():
    body = "".join(f"<p>{' '.join(prose(30))}.</p>" for _ in range(3))
    found = page_text.main_text(f"<body><article><p><a href=x>Open link.<div>Beside it</div>{body}<div>No sentence</div></article></body>")
    assert "No sentence" in found and found.count("\n\n") >= 4


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_leaves_out_replies_longer_than_the_post(tag):
    post = f"The post, {' '.join(prose(60))}."
    replies = "".join(f"<{tag}><p>Reply {k}, {' '.join(prose(40))}.</p></{tag}>" for k in range(9))
    page = f"<body><{tag} class=post><p>{post}</p></{tag}><div id=comments>{replies}</div>"
    assert page_text.main_text(page) == post


def test_word_counts_of_columns(docs):
    assert [r[0] for r in docs.orderBy("doc_id").select(word_count(docs.text)).collect()] == [
        len(WORD.findall(t or "")) for t in TEXTS]
