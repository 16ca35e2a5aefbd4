"""Title search for one query or a whole table of requests."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza import spec
from cadenza.functions.text import has_wildcard, longest_literal_run, strip_whitespace, title_like_pattern, title_matches
from cadenza.operators.hot_keys import spread_join
from cadenza.operators.tiling import tile
from cadenza.sources.tables import store


# Texts per tile and catalog rows per bucket where texts are tested against every row.
TEXTS_PER_TILE = 20000
ROWS_PER_BUCKET = 65536

# Titles are found by the short runs of characters (grams) that they hold: long ones are rarer, short ones serve short texts.
SHORT_GRAM, LONG_GRAM = 3, 5
# Characters of a text that its gram is picked from; the title is then checked against the whole text.
NEEDLE_START = 64
# Grams are counted by slot, so that their counts stay small however many different ones the titles hold.
SLOTS = 32768


def serving_view(catalog: DataFrame) -> DataFrame:
    """The columns answers need: row_no, title, artist, popularity.

    Titles and artists of a prepared catalog are already stripped of outer spaces.
    """
    return catalog.select(
        F.col(spec.LINE_ID).alias("row_no"),
        F.col(spec.TITLE).alias("title"),
        F.col(spec.ARTIST).alias("artist"),
        F.col(spec.POPULARITY).alias("popularity"),
    )


def serving_columns(catalog: DataFrame) -> DataFrame:
    """The catalog's own columns that ``serving_view`` reads."""
    return catalog.select(spec.LINE_ID, spec.TITLE, spec.ARTIST, spec.POPULARITY)


def _rank_window(partition: str) -> Window:
    return Window.partitionBy(partition).orderBy(F.desc("popularity"), F.asc("row_no"))


def _grams(text: Column, size: int) -> Column:
    """Distinct substrings of ``size`` characters (empty for shorter strings)."""
    n = F.length(text) - (size - 1)
    grams = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(text, i, F.lit(size)))
    return F.when(n >= 1, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def _title_grams() -> Column:
    return F.concat(_grams(F.col("title"), SHORT_GRAM), _grams(F.col("title"), LONG_GRAM))


def _needle_grams() -> Column:
    """Grams of a needle's beginning; every title that holds the needle has each of them."""
    start = F.substring("needle", 1, NEEDLE_START)
    return F.when(F.length("needle") >= LONG_GRAM, _grams(start, LONG_GRAM)).otherwise(_grams(start, SHORT_GRAM))


def _by_slot(slots: dict[int, int]) -> Callable[[Column], Column]:
    """A look-up of a gram's number in ``slots``, 0 if it has none."""
    numbers = F.from_json(F.lit(json.dumps([slots.get(i, 0) for i in range(SLOTS)])), "array<bigint>")
    return lambda gram: numbers[_slot(gram)]


def _slot(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(SLOTS)).cast("int")


def _rarest_grams(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """(text, gram): a gram of each text's needle that few titles hold; texts that no title can hold are left out."""
    longest = rows.agg(F.max(F.length("title"))).first()[0] or 0
    held = rows.select(F.explode(_title_grams()).alias("gram")).groupBy(_slot(F.col("gram")).alias("slot")).count()
    titles = _by_slot({r.slot: r["count"] for r in held.collect()})
    rated = F.transform(_needle_grams(), lambda gram: F.struct(titles(gram).alias("n"), gram.alias("gram")))
    picked = probes.where(F.length("needle") <= longest).select("text", F.array_min(rated).alias("pick"))
    return picked.where(F.col("pick.n") > 0).select("text", F.col("pick.gram").alias("gram"))


def _titles_by_gram(rows: DataFrame, picked: DataFrame) -> DataFrame:
    """(gram, row_no, title, popularity) of each title under its grams, without most of those that no text has picked."""
    wanted = _by_slot({r.slot: 1 for r in picked.select(_slot(F.col("gram")).alias("slot")).distinct().collect()})
    grams = F.filter(_title_grams(), lambda gram: wanted(gram) > 0)
    return rows.select(F.explode(grams).alias("gram"), "row_no", "title", "popularity")


def _verify(title: Column) -> Column:
    return F.when(F.col("__like"), F.like(title, F.col("__pattern"))).otherwise(F.instr(title, F.col("text")) > 0)


def _indexed_matches(rows: DataFrame, probes: DataFrame) -> DataFrame:
    """Matches of texts whose ``needle`` (a substring every match holds) has 3+ characters.

    A title holding the needle holds each of its grams, so only rows with one rare gram of
    the needle are candidates; each candidate is then checked against the full text.
    The result is exact. Hot grams are split by adaptive skew-join handling.

    The index carries each title, so a candidate is checked where it is found and only matches go on.

    Each text picks its gram where it is read, and the index leaves out most of what no text looks under, so that
    fewer grams are exchanged.

    The index holds many rows per title, which Spark's size estimate leaves out, and there may be as many texts
    as requests: neither is broadcast.
    """
    rarest = store(_rarest_grams(rows, probes), "text-grams")
    index = _titles_by_gram(rows, rarest)
    picked = rarest.join(probes.hint("merge"), "text")
    # Most candidates lack the needle, which is found out much faster than by their pattern.
    found = F.contains(F.col("title"), F.col("needle")) & _verify(F.col("title"))
    return picked.join(index.hint("merge"), "gram").where(found).select("text", "row_no", "title", "popularity")


def _scanned_matches(rows: DataFrame, probes: DataFrame, possible: Column | None = None) -> DataFrame:
    """Matches by testing every (text, row) pair: for wildcard, empty and very short texts.

    ``possible``, a cheap condition that every match meets, spares most pairs the test of a pattern.
    """
    fits = _verify(F.col("title"))
    condition = (F.length("text") == 0) | (fits if possible is None else possible & fits)
    tiled = tile(probes, "text", rows, "row_no", TEXTS_PER_TILE, ROWS_PER_BUCKET)
    pairs = tiled.rows.join(tiled.probes.hint("merge"), ["__tile", "__bucket"]).where(condition).drop("__tile", "__bucket")
    return pairs.select("text", "row_no", "title", "popularity")


def _matches_per_text(catalog: DataFrame, texts: DataFrame, literal: bool) -> DataFrame:
    """(text, row_no, title, popularity) for every catalog row a distinct text matches.

    Each distinct text is tested once however many requests carry it. Plain texts of
    three or more characters go through the index of grams; the rest are scanned.
    """
    rows = serving_view(catalog)
    like = F.lit(False) if literal else has_wildcard("text")
    needle = F.col("text") if literal else F.when(has_wildcard("text"), longest_literal_run("text")).otherwise(F.col("text"))
    probes = texts.select("text", like.alias("__like"), title_like_pattern("text").alias("__pattern"), needle.alias("needle"))
    # Stored, so that patterns and needles are worked out once and not again by each step that reads them.
    probes = store(probes, "search-texts")
    use_index = F.coalesce(F.length("needle") >= 3, F.lit(False))
    indexed = _indexed_matches(rows, probes.where(use_index))
    holds_needle = F.coalesce(F.contains(F.col("title"), F.col("needle")), F.lit(True))
    scanned = _scanned_matches(rows, probes.where(~use_index), holds_needle)
    return indexed.unionByName(scanned)


def search_texts(catalog: DataFrame, texts: DataFrame, k: int = 10, literal: bool = False) -> DataFrame:
    """Up to k best matches per distinct ``text``: (text, rank, row_no, title, artist, popularity).

    Ranked by popularity descending, then row_no. Filtering on ``row_number() <= k`` lets
    Spark keep only k rows per text in each task before the shuffle.
    """
    matches = _matches_per_text(catalog, texts.select("text").distinct(), literal)
    rank = F.row_number().over(_rank_window("text"))
    ranked = matches.withColumn("rank", rank).where(F.col("rank") <= k)
    # A stored catalog's artists take few bytes on disk, so it has to be said that they are not to be broadcast.
    answers = ranked.join(serving_view(catalog).select("row_no", "artist").hint("merge"), "row_no")
    return answers.select("text", F.col("rank").cast("int"), "row_no", "title", "artist", "popularity")


def search_requests(catalog: DataFrame, requests: DataFrame, k: int = 10, literal: bool = False) -> DataFrame:
    """Answer every (request_id, text) row: its up to k ranked matches."""
    answers = search_texts(catalog, requests.select("text"), k, literal)
    return spread_join(requests.select("request_id", "text"), answers, "text", "request_id").select(
        "request_id", "rank", "row_no", "title", "artist", "popularity"
    )


def match_counts(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Per (request_id, text) row, how many catalog rows its text matches, 0 when none."""
    texts = requests.select("text").distinct()
    counts = _matches_per_text(catalog, texts, literal=False).groupBy("text").agg(F.count(F.lit(1)).alias("n_matches"))
    return spread_join(requests.select("request_id", "text"), counts, "text", "request_id", "left").select(
        "request_id", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches")
    )


def search_title(catalog: DataFrame, query: str, k: int = 10) -> DataFrame:
    """One search: rank, row_no, title, artist, popularity for the query stripped of outer whitespace.

    One filtered pass over the catalog that keeps the best k rows of each task.
    """
    found = serving_view(catalog).where(title_matches("title", strip_whitespace(F.lit(query))))
    order = [F.desc("popularity"), F.asc("row_no")]
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return found.orderBy(*order).limit(k).select(rank.alias("rank"), "row_no", "title", "artist", "popularity")
