"""Quality verdicts from how far a text's make-up lies from its language's.

A text is described by two histograms: the classes of its characters
(lower-case and other letters, capitals, digits, punctuation, symbols) and the
common words of its language.  Both are compared with the histograms of all
documents of the language by Jensen-Shannon distance.  Texts that are too
short for a stable histogram are not judged by it.

Everything runs as built-in column expressions.  The references are one
aggregation to a row per language of ``COMMON_WORDS``, so their size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words per language, as they stand inside a sentence.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "with", "as"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "nicht", "ein"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "que", "est", "dans", "une"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "del", "las", "por", "con", "una"),
}
OTHER = "other"
N_COMMON = 12

# Classes of the characters that are neither white space nor lower case.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()\-]", r"[^\p{L}\p{M}\p{Nd}.,;:!?'\"()\-]")
SYMBOLS = r"[#*$%&|<>]"

_sum = lambda a: F.aggregate(a, F.lit(0.0), lambda total, x: total + x)


def _language_key(lang: Column) -> Column:
    return F.when(lang.isin(*COMMON_WORDS), lang).otherwise(OTHER)


def _common_hashes(key: Column) -> Column:
    """Hashes of the common words of a language; a language without a list has none."""
    out = F.array(*[F.lit(0).cast("long")] * N_COMMON)
    for lang, words in COMMON_WORDS.items():
        out = F.when(key == lang, F.array(*[F.xxhash64(F.lit(w)) for w in words])).otherwise(out)
    return out


def histograms(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the histograms of characters and of common words, as counts.

    The columns start with ``_q_``.  Words are compared by their 64-bit hash.
    """
    spaced = F.coalesce(F.col(text), F.lit(""))
    for c in "\t\n\x0b\f\r":
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    docs = docs.withColumn("_q_spaced", spaced).withColumn("_q_key", _language_key(F.col(lang)))
    docs = docs.withColumn("_q_words", F.array_remove(F.split("_q_spaced", " "), ""))
    docs = docs.withColumn("_q_hashes", F.transform("_q_words", lambda w: F.xxhash64(w)))
    listed = [F.xxhash64(F.lit(w)) for w in sorted({w for words in COMMON_WORDS.values() for w in words})]
    docs = (
        docs.withColumn("_q_rest", F.regexp_replace("_q_spaced", r"[\p{Ll} ]+", ""))
        .withColumn("_q_chars", F.length(F.replace("_q_spaced", F.lit(" "), F.lit(""))).cast("long"))
        .withColumn("_q_listed", F.filter("_q_hashes", lambda h: h.isin(*listed)))
        .withColumn("_q_list", _common_hashes(F.col("_q_key")))
    )
    classes = [F.regexp_count("_q_rest", F.lit(c)).cast("double") for c in CHARACTER_CLASSES]
    size = F.size("_q_listed")
    common = [(size - F.size(F.array_remove("_q_listed", F.col("_q_list")[i]))).cast("double") for i in range(N_COMMON)]
    docs = docs.withColumn("_q_classes", F.array(*classes)).withColumn("_q_common", F.array(*common))
    rest = lambda whole, part: F.concat(part, F.array(F.col(whole).cast("double") - _sum(part)))
    docs = docs.withColumn("_q_n", F.size("_q_words").cast("long"))
    return docs.withColumn("_q_char_hist", rest("_q_chars", F.col("_q_classes"))).withColumn(
        "_q_word_hist", rest("_q_n", F.col("_q_common"))
    )


def language_references(described: DataFrame) -> DataFrame:
    """Histogram sums over all documents: a row per language with a word list, and one for all others."""
    sums = lambda c, n: F.array(*[F.sum(F.col(c)[i]) for i in range(n)])
    return described.groupBy(F.col("_q_key").alias("_q_ref")).agg(
        sums("_q_char_hist", len(CHARACTER_CLASSES) + 1).alias("_q_ref_chars"),
        sums("_q_word_hist", N_COMMON + 1).alias("_q_ref_words"),
    )


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as counts."""
    p_total, q_total = F.greatest(_sum(counts), F.lit(1.0)), F.greatest(_sum(reference), F.lit(1.0))
    shares = F.zip_with(counts, reference, lambda p, q: F.struct((p / p_total).alias("p"), (q / q_total).alias("q")))
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))
    parts = F.transform(shares, lambda s: term(s.p, (s.p + s.q) / 2) + term(s.q, (s.p + s.q) / 2))
    return F.sqrt(F.greatest(_sum(parts) / 2, F.lit(0.0)))


def _hashed_windows(hashes: Column) -> Column:
    """Every three-word window as its 64-bit hash ``h`` and its position ``i``, sorted."""
    heads = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    hashed = lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))
    return F.sort_array(F.transform(heads, lambda h, i: F.struct(hashed(h, i).alias("h"), i.alias("i"))))


def _repeated_windows(windows: Column) -> Column:
    """Sorted positions of the windows that have an equal neighbour in hash order."""
    same = lambda x, i: (x.h == F.get(windows, i + 1).h) | (x.h == F.get(windows, i - 1).h)
    return F.sort_array(F.transform(F.filter(windows, same), lambda x: x.i))


def _words_covered(positions: Column) -> Column:
    """How many words three-word windows at these sorted positions cover."""
    step = lambda x, i: F.least(F.coalesce(F.get(positions, i + 1) - x, F.lit(3)), F.lit(3))
    return F.aggregate(F.transform(positions, step), F.lit(0).cast("long"), lambda a, x: a + x)


def describe(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the histograms and the counts of words, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    docs = (
        histograms(docs, text, lang)
        .withColumn("_q_lines", lines)
        .withColumn("_q_windows", _hashed_windows(F.col("_q_hashes")))
        .withColumn("_q_repeated", _repeated_windows(F.col("_q_windows")))
        .withColumn("n_words", F.col("_q_n"))
        .withColumn("word_chars", F.col("_q_chars"))
        .withColumn("n_symbols", F.regexp_count("_q_rest", F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long"))
        .withColumn("n_repeat_words", _words_covered(F.col("_q_repeated")))
    )
    used = ("_q_key", "_q_char_hist", "_q_word_hist")
    return docs.drop(*[c for c in docs.columns if c.startswith("_q_") and c not in used])


def judge(
    described: DataFrame,
    references: DataFrame,
    min_words: int = 50,
    min_words_for_common: int = 100,
    max_char_distance: float = 0.3,
    max_word_distance: float = 0.25,
) -> DataFrame:
    """Add ``base_failed``, both distances and ``kept`` to the rows of :func:`describe`.

    * ``base_failed``: fewer than ``min_words`` words, or over half of them in repeated windows;
    * ``char_distance``, ``word_distance``: distance from all documents of the language;
    * ``kept``: false if ``base_failed`` or if a distance exceeds its limit.  The common words are
      judged from ``min_words_for_common`` words on, as their shares vary in shorter texts.

    A null text counts as empty and fails.  Documents whose language is null
    or has no word list are compared with all such documents, by characters
    alone.  Columns that already have one of the added names are replaced.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = (F.col("char_distance") <= max_char_distance) & (
        (F.col("n_words") < min_words_for_common) | (F.col("word_distance") <= max_word_distance)
    )
    judged = (
        described.join(F.broadcast(references), F.col("_q_key") == F.col("_q_ref"), "left")
        .withColumn("char_distance", jensen_shannon(F.col("_q_char_hist"), F.col("_q_ref_chars")))
        .withColumn("word_distance", jensen_shannon(F.col("_q_word_hist"), F.col("_q_ref_words")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & near)
    )
    return judged.drop(*[c for c in judged.columns if c.startswith("_q_")])
