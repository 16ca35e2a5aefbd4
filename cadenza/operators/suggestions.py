"""The catalog title nearest to a search text, by an index of parts of titles.

Two strings are at most two edits apart only if they share one of these keys:

- short titles: the whole title with up to two characters left out;
- longer titles, cut into halves: two edits leave a half with at most one, so one half with up to one
  character left out;
- long titles, cut into thirds: two edits leave a third as it is, moved by at most two places.

So the index grows with the length of a title at most, and only strings that share a key are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.picking import first_per_key
from cadenza.operators.search import serving_view

MAX_EDITS = 2
# Longest titles indexed whole and by halves, in characters.
WHOLE_LENGTH = 12
HALVES_LENGTH = 48


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without_one(text: Column) -> Column:
    """The text without each of its characters in turn; the text itself if it has none."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _keys(kind: str, length: Column, variants: Column) -> Column:
    return F.transform(variants, lambda variant: F.xxhash64(F.lit(kind), length, variant))


def _whole_keys(text: Column) -> Column:
    """Keys of the text with up to two characters left out."""
    once = _without_one(text)
    twice = F.flatten(F.transform(once, _without_one))
    return _keys("whole", F.lit(0), F.concat(F.array(text), once, twice))


def _title_keys(title: Column) -> Column:
    n = F.length(title)
    half, third = (n / 2).cast("int"), (n / 3).cast("int")
    with_edit = lambda part: _let(part, lambda p: F.concat(F.array(p), _without_one(p)))
    halves = F.concat(
        _keys("left", n, with_edit(F.substring(title, F.lit(1), half))), _keys("right", n, with_edit(F.substring(title, half + 1, n)))
    )
    thirds = _keys("third", n, F.array(*[F.concat(F.lit(str(k)), F.substring(title, third * k + 1, third)) for k in range(3)]))
    keys = F.when(n <= WHOLE_LENGTH, _whole_keys(title)).when(n <= HALVES_LENGTH, halves).otherwise(thirds)
    return F.array_distinct(keys)


def _text_keys(text: Column) -> Column:
    """Keys that every title within two edits of the text has at least one of."""
    m = F.length(text)

    def half_keys(n: Column) -> Column:
        left = (n / 2).cast("int")
        # A half of a title with one edit is one character shorter, as long, or one longer.
        variants = lambda part, size: F.concat(
            F.array(part(size - 1), part(size)), _let(part(size), _without_one), _let(part(size + 1), _without_one)
        )
        start = lambda size: F.substring(text, F.lit(1), size)
        end = lambda size: F.substring(text, F.greatest(m - size, F.lit(0)) + 1, size)
        return F.concat(_keys("left", n, variants(start, left)), _keys("right", n, variants(end, n - left)))

    def third_keys(n: Column) -> Column:
        third = (n / 3).cast("int")
        moved = [(k, by) for k in range(3) for by in range(-MAX_EDITS, MAX_EDITS + 1) if k or not by]
        parts = [F.concat(F.lit(str(k)), F.substring(text, third * k + 1 + by, third)) for k, by in moved]
        return _keys("third", n, F.array(*parts))

    by_parts = lambda n: F.when(n <= HALVES_LENGTH, half_keys(n)).otherwise(third_keys(n))
    lengths = F.filter(F.sequence(m - MAX_EDITS, m + MAX_EDITS), lambda n: n > WHOLE_LENGTH)
    whole = F.when(m <= WHOLE_LENGTH + MAX_EDITS, _whole_keys(text)).otherwise(F.array().cast("array<bigint>"))
    return F.array_distinct(F.concat(whole, F.flatten(F.transform(lengths, by_parts))))


def nearest_titles(catalog: DataFrame, texts: DataFrame) -> DataFrame:
    """(text, suggestion, distance) for each distinct ``text``: the title fewest edits away, both in lower case.

    Titles more than two edits away are not suggested. Equally near ones go by popularity, then row_no.
    Long strings stay out of the exchange: pairs are found by ids, and then joined with their strings.
    """
    titles = first_per_key(
        serving_view(catalog).withColumn("lower", F.lower("title")), ["lower"], [-F.col("popularity"), F.col("row_no")], ["title", "popularity", "row_no"]
    )
    asked = texts.select("text").distinct().withColumn("lower_text", F.lower("text"))
    asked = asked.withColumn("text_id", F.unhex(F.md5("lower_text")))
    lowered = asked.select("text_id", "lower_text").distinct()
    pairs = (
        lowered.select("text_id", F.explode(_text_keys(F.col("lower_text"))).alias("key"))
        .join(titles.select("row_no", F.explode(_title_keys(F.col("lower"))).alias("key")), "key")
        .select("text_id", "row_no")
        .distinct()
    )
    near = (
        pairs.join(titles, "row_no")
        .join(lowered, "text_id")
        .withColumn("distance", F.levenshtein("lower_text", "lower", MAX_EDITS))
        .where(F.col("distance") >= 0)
    )
    best = first_per_key(near, ["text_id"], [F.col("distance"), -F.col("popularity"), F.col("row_no")], ["title", "distance"])
    return asked.join(best, "text_id", "left").select("text", F.col("title").alias("suggestion"), "distance")
