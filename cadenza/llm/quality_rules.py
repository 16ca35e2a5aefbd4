"""Rule-based quality filter: word statistics, and distance of a text's histograms from its language.

Two histograms describe a text: its characters by class and its use of each language's most common
words. Running text lies close to its language in both (Jensen-Shannon distance, 0 to 1); tables,
shouting, symbol noise and word lists do not. All of it is built-in column expressions.

Defined results: a NULL or empty text has no words and fails the base rules; texts of fewer than
``MIN_WORDS`` words are not judged by histogram, since short texts scatter too widely; where a text's
language has too few documents for a reference, or none is labelled, the base rules decide alone.
Texts without a language are compared with the common languages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import Scratch, let, sized_join, window_hashes, words_of

# The 15 most common words of English, German, French and Spanish running text.
COMMON_WORDS = (
    "the of and to in is that for it as with was on be by "
    "der die und in den von zu das mit sich des auf für ist im "
    "de la le et les des en un du une que est pour qui dans "
    "de la que el en y a los se del las un por con no"
).split()
WORD_BINS = tuple(dict.fromkeys(COMMON_WORDS))

# Characters are counted as capitals, digits, punctuation, symbols, white space and the rest, which in
# running text is small letters.
COUNTED_CLASSES = (r"\p{Lu}", r"\p{Nd}", r".,;:!'\"?()\-", r"#*$%&|<>")

MIN_WORDS = 60
# Greatest distances: a limit for endless text, plus a part that shrinks with the root of the words,
# as the scatter of small samples does.
CHARACTER_LIMIT = (0.16, 0.8)
WORD_LIMIT = (0.15, 1.5)
# Every text is compared with the languages of at least this share of the documents, which bounds their
# number; texts of a rarer language also with their own, if it has enough documents.
MIN_LANGUAGE_SHARE = 0.01
MIN_REFERENCE_DOCS = 100

WINDOW = 5


def repeated_words(words: Column) -> Column:
    """How many words stand in a five-word window that the text holds at least twice."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        )

    return let(
        window_hashes(words, WINDOW), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))
    ).cast("long")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def profile_texts(docs: DataFrame) -> DataFrame:
    """Word statistics and both histograms of every document, without its text."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    common = F.transform(F.filter(words, lambda w: F.lower(w).isin(*WORD_BINS)), F.lower)
    word_counts = let(
        common,
        lambda found: F.array(
            *[F.size(found) - F.size(F.array_remove(found, w)) for w in WORD_BINS], F.size(words) - F.size(found)
        ),
    )
    capitals, digits, punctuation, symbols = (
        F.length(text) - F.length(F.regexp_replace(text, f"[{c}]+", "")) for c in COUNTED_CLASSES
    )
    word_chars = F.length(F.array_join(words, ""))
    measured = docs.select("doc_id", "lang", "text", words_of("text").alias("words")).select(
        "doc_id",
        "lang",
        F.size(words).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        _repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words).alias("n_repeat_words"),
        F.array(capitals, digits, punctuation, symbols, F.length(text) - word_chars).alias("counted"),
        word_counts.alias("word_counts"),
    )
    rest = F.col("word_chars") - F.aggregate(F.slice("counted", 1, len(COUNTED_CLASSES)), F.lit(0), lambda n, x: n + x)
    return measured.select("*", F.concat("counted", F.array(rest.cast("int"))).alias("class_counts")).drop("counted")


def base_failed() -> Column:
    """Too few words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _shares(counts: str | Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda n, x: n + x)
    return let(total, lambda n: F.transform(counts, lambda c: c / n))


def language_references(profiles: DataFrame) -> DataFrame:
    """(lang, common, classes, words): the shares of each language with enough sound documents, over all of them."""
    n_classes, n_words = len(COUNTED_CLASSES) + 2, len(WORD_BINS) + 1
    sound = profiles.where(F.col("lang").isNotNull() & ~base_failed())
    common = F.col("docs") >= MIN_LANGUAGE_SHARE * sound.count()
    return (
        sound.groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("docs"),
            F.array(*[F.sum(F.get("class_counts", F.lit(i))) for i in range(n_classes)]).alias("classes"),
            F.array(*[F.sum(F.get("word_counts", F.lit(i))) for i in range(n_words)]).alias("words"),
        )
        .where(common | (F.col("docs") >= MIN_REFERENCE_DOCS))
        .select("lang", common.alias("common"), _shares("classes").alias("classes"), _shares("words").alias("words"))
    )


def js_distance(counts: str, reference: Column) -> Column:
    """Jensen-Shannon distance of a histogram from reference shares."""

    def term(p: Column, q: Column) -> Column:
        def part(share: Column) -> Column:
            return F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0)

        return part(p) + part(q)

    terms = F.zip_with(_shares(counts), reference, term)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2))


def judge_quality(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per document: its word statistics, ``base_failed``, ``kept`` and the two distances.

    A text is kept when it passes the base rules and lies within both distances of one language, or has a
    language without a reference.
    """
    profiles = scratch.store(profile_texts(docs), "profiles")
    references = scratch.store(language_references(profiles), "references")

    def limit(of: tuple[float, float]) -> Column:
        return of[0] + of[1] / F.sqrt("n_words")

    def compared(classes: Column, words: Column) -> Column:
        character_distance, word_distance = js_distance("class_counts", classes), js_distance("word_counts", words)
        return F.struct(
            F.greatest(character_distance / limit(CHARACTER_LIMIT), word_distance / limit(WORD_LIMIT)).alias("excess"),
            character_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
        )

    # At most 1 / MIN_LANGUAGE_SHARE short lists reach the driver.
    common = [
        compared(F.array(*map(F.lit, r["classes"])), F.array(*map(F.lit, r["words"])))
        for r in references.where("common").orderBy("lang").collect()
    ]
    own = F.when(~F.col("common"), compared(F.col("classes"), F.col("words")))
    judgeable = (F.col("n_words") >= MIN_WORDS) & (F.col("lang").isNull() | F.col("common").isNotNull())
    judged = sized_join(profiles, references, "lang", "left").withColumn(
        "nearest", F.when(judgeable, F.array_min(F.array(*common, own)))
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & F.coalesce(F.col("nearest.excess") <= 1, F.lit(True))).alias("kept"),
        F.col("nearest.character_distance").alias("character_distance"),
        F.col("nearest.word_distance").alias("word_distance"),
    )


def drop_low_quality(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents, all columns unchanged, that the quality rules keep; those without an id stay."""
    rejected = scratch.store(judge_quality(docs, scratch).where(~F.col("kept")).select("doc_id"), "rejected")
    return sized_join(docs, rejected, "doc_id", "left_anti").select(*docs.columns)
