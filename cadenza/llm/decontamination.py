"""Benchmark leaks in documents, found by templates so that re-parameterised questions count too.

Numbers, units after numbers and capitalised words become typed placeholders; case, white space and
punctuation go. Windows of eight tokens, with placeholders and without, are hash-joined with the windows
of all benchmark items; those without find copies in any case. A document leaks an item when at least ``MIN_COVERAGE`` of the item's windows occur in it and the
slots agree: every value of the item stands for one value in the document, or the reverse. One way is
enough, because new numbers may coincide where the old ones differed. Whatever its share of the item, a
quoted part leaks too when it has ``MIN_RUN`` tokens in a row and as many of its tokens are unchanged.
Only built-in column expressions and joins are used.

Defined results: NULL and empty texts match nothing; items of fewer than ``WINDOW`` tokens are matched
as a whole, and those of fewer than ``MIN_TOKENS`` tokens never, since ordinary prose holds them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import Scratch, let, sized_join, window_hashes

WINDOW = 8
MIN_TOKENS = 5
MIN_COVERAGE = 0.5
MIN_RUN = 13

_TOKEN = r"\d+(?:[.,]\d+)*|[\p{L}\p{M}]+"
_UNITS = (
    "km cm mm m kg mg g l ml h min s ms mph kmh "
    "miles inches feet pounds ounces dollars euros cents hours minutes seconds days weeks months years percent"
).split()
# Shouted words are no names: only the first letter is a capital.
_NAME = r"^\p{Lu}\p{Ll}"

# Placeholders begin with a character that no token holds.
_SLOT = "#"


def text_tokens(text: str) -> Column:
    """Numbers and words of a text, as written."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN), F.lit(0))


def template_tokens(tokens: str) -> Column:
    """Lower-case tokens with typed placeholders for numbers, units and names, each in its place."""

    def is_number(token: Column) -> Column:
        # Digits sort before the colon, letters after it.
        return token < ":"

    def typed(all_tokens: Column) -> Column:
        return F.transform(
            all_tokens,
            lambda t, i: F.when(is_number(t), f"{_SLOT}number")
            .when(F.lower(t).isin(*_UNITS) & is_number(F.get(all_tokens, i - 1)), f"{_SLOT}unit")
            .when(t.rlike(_NAME), f"{_SLOT}name")
            .otherwise(F.lower(t)),
        )

    return let(F.col(tokens), typed)


def _windows(width: int) -> Column:
    """For each place, the hashes of its window with placeholders and without; one if they are equal."""
    plain = F.transform("tokens", F.lower)
    return F.zip_with(
        window_hashes(F.col("template"), width), window_hashes(plain, width), lambda t, p: F.array_distinct(F.array(t, p))
    )


def _slots() -> Column:
    """(place, value) of every slot of a text."""
    placed = F.transform("tokens", lambda t, i: F.struct(i.alias("place"), F.lower(t).alias("value")))
    slots = F.zip_with("template", placed, lambda t, s: F.when(t.startswith(_SLOT), s))
    return F.filter(slots, lambda s: s.isNotNull())


def _tokenised(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(key, text_tokens("text").alias("tokens")).select(key, "tokens", template_tokens("tokens").alias("template"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per leaked (doc_id, item_id): coverage of the item's windows, slots and changed slots."""
    items = scratch.store(_tokenised(benchmark, "item_id").where(F.size("tokens") >= MIN_TOKENS), "items")
    widths = sorted(r[0] for r in items.select(F.least(F.size("tokens"), F.lit(WINDOW))).distinct().collect())
    if not widths:
        widths = [WINDOW]
    width = F.least(F.size("tokens"), F.lit(WINDOW))
    own_windows = F.coalesce(*[F.when(width == w, _windows(w)) for w in widths])
    item_windows = scratch.store(
        items.select(
            "item_id", (F.size("tokens") - width + 1).alias("n_windows"), F.posexplode(own_windows).alias("item_place", "windows")
        ).select("item_id", "n_windows", "item_place", F.explode("windows").alias("window")),
        "item-windows",
    )
    doc_windows = (
        _tokenised(docs, "doc_id")
        .select("doc_id", F.explode(F.array(*map(_windows, widths))).alias("places"))
        .select("doc_id", F.posexplode("places").alias("place", "windows"))
        .select("doc_id", "place", F.explode("windows").alias("window"))
    )
    matches = scratch.store(
        sized_join(doc_windows, item_windows, "window").drop("window"),
        "matches",
    )
    shares = matches.groupBy("doc_id", "item_id", "n_windows").agg(F.count_distinct("item_place").alias("found"))
    # Item places where a run of MIN_RUN matched tokens begins, and how many tokens these runs cover.
    more = MIN_RUN - WINDOW
    run_starts = let(
        F.sort_array(F.collect_set("item_place")), lambda places: F.filter(places, lambda x, i: F.get(places, i + more) == x + more)
    )
    run_tokens = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("n"), F.lit(-MIN_RUN).alias("last")),
        lambda acc, x: F.struct((acc["n"] + F.least(F.lit(MIN_RUN), x - acc["last"])).alias("n"), x.alias("last")),
        lambda acc: acc["n"],
    )
    covered_enough = F.col("found") >= MIN_COVERAGE * F.col("n_windows")
    offsets = scratch.store(
        matches.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("offset"))
        .agg(run_starts.alias("runs"))
        .join(shares, ["doc_id", "item_id"])
        .where(covered_enough | (F.size("runs") > 0))
        .select(
            "doc_id",
            "item_id",
            "offset",
            "runs",
            run_tokens.alias("run_tokens"),
            covered_enough.alias("covered"),
            (F.col("found") / F.col("n_windows")).alias("coverage"),
        ),
        "offsets",
    )
    covered = offsets.select("doc_id", "item_id", "coverage").distinct()

    # Slots of the matched stretches, side by side.
    item_slots = items.select("item_id", F.explode(_slots()).alias("s")).select(
        "item_id", F.col("s.place").alias("item_place"), F.col("s.value").alias("item_value")
    )
    slotted = scratch.store(
        covered.join(item_slots.select("item_id").distinct(), "item_id", "left_semi").select("doc_id").distinct(), "slotted"
    )
    doc_slots = (
        _tokenised(sized_join(docs.select("doc_id", "text"), slotted, "doc_id", "left_semi"), "doc_id")
        .select("doc_id", F.explode(_slots()).alias("s"))
        .select("doc_id", F.col("s.place").alias("place"), F.col("s.value").alias("value"))
    )
    paired = (
        offsets.join(item_slots, "item_id")
        .withColumn("place", F.col("offset") + F.col("item_place"))
        .where(F.col("covered") | F.exists("runs", lambda x: F.col("item_place").between(x, x + (MIN_RUN - 1))))
        .join(doc_slots, ["doc_id", "place"])
    )
    slots = paired.groupBy("doc_id", "item_id", "offset", "covered", "run_tokens").agg(
        F.count_distinct("item_place").alias("slots"),
        F.count_distinct(F.when(F.col("value") != F.col("item_value"), F.col("item_place"))).alias("changed_slots"),
        (
            F.greatest(F.count_distinct("item_value"), F.count_distinct("value"))
            == F.count_distinct(F.struct("item_value", "value"))
        ).alias("consistent"),
    )
    # An item that occurs several times in a document leaks when one occurrence does.
    leaks = F.col("consistent") & (F.col("covered") | (F.col("run_tokens") - F.col("changed_slots") >= MIN_RUN))
    best = slots.groupBy("doc_id", "item_id").agg(F.max(F.struct(leaks.alias("leaks"), "slots", "changed_slots")).alias("best"))
    return (
        covered.join(best, ["doc_id", "item_id"], "left")
        .where(F.coalesce("best.leaks", F.lit(True)))
        .select(
            "doc_id",
            "item_id",
            "coverage",
            F.coalesce("best.slots", F.lit(0)).cast("long").alias("slots"),
            F.coalesce("best.changed_slots", F.lit(0)).cast("long").alias("changed_slots"),
        )
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, scratch: Scratch) -> DataFrame:
    """The documents, all columns unchanged, that leak no benchmark item; those without an id stay."""
    leaking = scratch.store(benchmark_leaks(docs, benchmark, scratch).select("doc_id").distinct(), "leaking")
    return sized_join(docs, leaking, "doc_id", "left_anti").select(*docs.columns)
