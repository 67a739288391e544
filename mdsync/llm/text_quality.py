"""Quality rules: repetition counts, and how far a text's make-up is from prose.

Each text becomes two histograms: classes of characters, and common words of
each language. Their Jensen-Shannon distance to the languages' references
tells symbols, digits and word lists from prose. The references are the mean
histograms of all documents of a language. Languages without a list of common
words have a reference for characters only, which holds for their own texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mdsync.llm.columns import words_of

# The most frequent function words of each language with a reference.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he his are this from or at",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur",
}
CHARACTERS = {"upper": "[A-Z]", "digit": "[0-9]", "stop": "[.,;:!?'\"()-]",
              "symbol": r"[#$%&*+/<=>@\[\\\]^_`{|}~]"}
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 0.3
#: A language with fewer documents has no reference, so that junk isn't measured by itself.
LEAST_DOCUMENTS = 10
#: Texts with fewer words are too short for their histograms to tell anything.
LEAST_WORDS_CHARACTERS, LEAST_WORDS_COMMON = 20, 50
MOST_DISTANT_CHARACTERS, MOST_DISTANT_COMMON = 0.21, 0.23


def with_windows(docs: DataFrame) -> DataFrame:
    """Add `_windows`, the hash of each REPEAT_WINDOW (a power of two) words of
    `_words`. Each step joins the hashes of two halves; it is a column of its
    own, as an expression nested in itself would be worked out again each time."""
    docs, width = docs.withColumn("_windows", F.transform("_words", lambda w: F.xxhash64(w))), 1
    while width < REPEAT_WINDOW:
        half = F.lit(width)
        docs = docs.withColumn("_windows", F.transform(
            "_windows", lambda h, i: F.xxhash64(h, F.get("_windows", i + half))))
        width *= 2
    full = F.greatest(F.size("_windows") - REPEAT_WINDOW + 1, F.lit(0))
    return docs.withColumn("_windows", F.slice("_windows", F.lit(1), full))


def repeated_words(windows: Column) -> Column:
    """Words that lie in a window found twice or more in the text.

    Equal windows stand side by side once sorted by hash; the positions of those
    that have an equal one, in order, then tell the words that they cover.
    Only texts with equal windows are sorted.
    """
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), ranked)


def covered(ranked: Column) -> Column:
    """Words covered by those of the sorted windows that have an equal one."""
    n = REPEAT_WINDOW
    again = F.array_sort(F.transform(F.filter(ranked, lambda w, i: (
        (F.when(i > 0, F.get(ranked, i - 1)["h"]).eqNullSafe(w["h"]))
        | F.get(ranked, i + 1)["h"].eqNullSafe(w["h"]))), lambda w: w["at"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-n).alias("last"))
    return F.aggregate(again, start, lambda s, at: F.struct(
        (s["words"] + F.least(F.lit(n), at - s["last"])).alias("words"), at.alias("last")), lambda s: s["words"])


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts and histograms that the rules use; null texts read as
    empty. Columns of these names that the table already has are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\t-\r ]"))
    every = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    counted = with_windows(docs.withColumn("_words", words_of(text))).withColumns({
        "_lines": lines, "_ranked": repeated_words(F.col("_windows")),
        "_common": F.filter("_words", lambda w: w.isin(every)),
        **{f"_{k}": F.regexp_count(text, F.lit(v)) for k, v in CHARACTERS.items()}})
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered(F.col("_ranked")), F.lit(0)).cast("long")})
    # Bytes beyond one for each character stand for letters outside of ASCII.
    foreign = (F.octet_length(text) - F.char_length(text)).cast("double")
    kinds = [*(F.col(f"_{k}").cast("double") for k in CHARACTERS), foreign]
    lower = F.greatest(F.col("word_chars") - sum(kinds), F.lit(0.0))

    def share(words: str) -> Column:
        return F.size(F.filter("_common", lambda w: w.isin(words.split()))).cast("double")

    shares = F.array(*(share(words) for words in COMMON_WORDS.values()))
    rest = F.greatest(F.col("n_words") - F.size("_common"), F.lit(0)).cast("double")
    return counted.withColumns({
        "_characters": F.array(*kinds, lower), "_vocabulary": F.concat(shares, F.array(rest)),
    }).drop("_words", "_lines", "_windows", "_ranked", "_common", *(f"_{k}" for k in CHARACTERS))


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def references(counted: DataFrame, lang_col: str) -> dict[str, dict[str, list[float]]]:
    """Of each language, the mean shares of both histograms over all its
    documents that have enough words; one row for each language is collected."""
    rows = (counted.where(F.col(lang_col).isNotNull() & (F.col("n_words") >= LEAST_WORDS_COMMON))
            .groupBy(F.col(lang_col).alias("_lang")).agg(*(
                F.array(*(F.avg(F.get(name, F.lit(k)) / total(F.col(name))) for k in range(size))).alias(name)
                for name, size in (("_characters", len(CHARACTERS) + 2), ("_vocabulary", len(COMMON_WORDS) + 1))), F.count("*").alias("_documents"))
            .where(F.col("_documents") >= LEAST_DOCUMENTS).collect())
    return {"_characters": {r["_lang"]: r["_characters"] for r in rows},
            "_vocabulary": {r["_lang"]: r["_vocabulary"] for r in rows if r["_lang"] in COMMON_WORDS}}


def distance(counts: Column, reference: list[Column]) -> Column:
    """Jensen-Shannon distance (base 2, so 0 to 1) of a histogram to shares."""
    whole = F.greatest(total(counts), F.lit(1e-9))
    terms = F.lit(0.0)
    for k, q in enumerate(reference):
        p = F.get(counts, F.lit(k)) / whole
        middle = (p + q) / 2
        terms = terms + F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        terms = terms + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)
    return F.sqrt(F.greatest(terms / 2, F.lit(0.0)))


def judge(counted: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Add the distance to the nearest reference of each histogram, `base_failed`
    and `kept` to measured documents, which are read twice: write them first.

    A text fails the base rules with under LEAST_WORDS words or over
    MOST_REPEATED of them in repeated windows. It is kept if neither distance
    is too large. A text with too few words for a histogram is not judged by it. One
    in no language or in one without references is judged by the nearest characters of
    any language, with letters of all scripts taken alike, and has the vocabulary distance 0.
    """
    known = references(counted, lang_col)

    def nearest(name: str) -> Column:
        if not known[name]:
            return F.lit(0.0)
        shared = [distance(F.col(name), [F.lit(q) for q in r]) for lang, r in known[name].items() if lang in COMMON_WORDS]
        others = {lang: r for lang, r in known[name].items() if lang not in COMMON_WORDS}
        if others:
            table = F.create_map(*(x for lang, r in others.items() for x in (F.lit(lang), F.array(*map(F.lit, r)))))
            own = [F.get(table[F.col(lang_col)], F.lit(k)) for k in range(len(next(iter(others.values()))))]
            shared.append(F.when(F.col(lang_col).isin(list(others)), distance(F.col(name), own)))
        return F.when(F.col(lang_col).isin(list(known[name])), F.array_min(F.array(*shared))).otherwise(
            nearest_of_any_script(list(known[name].values())) if name == "_characters" else F.lit(0.0))

    def nearest_of_any_script(shares: list[list[float]]) -> Column:
        plain = len(CHARACTERS)
        counts = F.concat(F.slice("_characters", 1, plain), F.array(total(F.slice("_characters", plain + 1, 2))))
        merged = F.array(*(F.array(*map(F.lit, [*r[:plain], sum(r[plain:])])) for r in shares))
        return F.array_min(F.transform(merged, lambda r: distance(counts, [F.get(r, F.lit(k)) for k in range(plain + 1)])))

    words = F.col("n_words")
    failed = (words < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * words)
    judged = counted.withColumns({"character_distance": nearest("_characters"),
                                  "vocabulary_distance": nearest("_vocabulary"), "base_failed": failed})
    far = (((words >= LEAST_WORDS_CHARACTERS) & (F.col("character_distance") > MOST_DISTANT_CHARACTERS))
           | ((words >= LEAST_WORDS_COMMON) & (F.col("vocabulary_distance") > MOST_DISTANT_COMMON)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~far).drop("_characters", "_vocabulary")
