"""Main text of web pages: the stretch of a page where words outweigh tags the most.

A page is read as blocks of text. A block scores for its words and against its tags; the weights
depend on the element around it and are learnt from pages that mark their article themselves. One
scan over the running score finds the contiguous stretch with the highest sum. Blocks inside it that
belong to boilerplate (an advert between paragraphs) are left out.

Defined results: NULL or empty pages, and pages without any scoring block, give an empty text; of
stretches with equal sums the first wins.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.llm.common import bounded_sample

MAX_TRAINING_PAGES = 4_000

_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*[^\s<>"'][^\s<>]*|[^<>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end where the next block begins, since pages often leave them open.
_LOOSE = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 td th tr option".split())
_BOILERPLATE = frozenset("nav header footer aside form menu dialog button fieldset head".split())
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HINT = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|footer|header|cookies?|consent|notices?|alert|popup|modal|"
    r"comments?|replies|related|share|social|subscribe|newsletter|breadcrumbs?|login|search",
    re.I,
)
# First parts of names that tell what a page or an article has or is about, such as has-sidebar or post-red-alert.
_STATES = frozenset("no not has with without post".split())
_ARTICLE = "article"


def _is_marked(attributes: str) -> bool:
    """Whether a class, id or role names a kind of boilerplate, as site-header does and no-header does not."""
    names = [re.split("[-_]+", name) for found in _NAMES.finditer(attributes) for name in (found[1] or found[2] or found[3] or "").split()]
    return any(parts[0].lower() not in _STATES and any(map(_HINT.fullmatch, parts)) for parts in names)


def read_blocks(page: str | None) -> list[tuple[str, str, int, bool]]:
    """(text, surrounding, tags before it, inside an article element) of each block with text.

    Elements around the page's first article or main element are wrappers, whatever they are called, and so is a
    form that holds most of the page's words.
    """
    blocks: list[tuple[str, str, int, bool]] = []
    pieces: list[str] = []
    # Name, nearest mark and whether inside an article, for each open element.
    open_elements: list[tuple[str, str, bool]] = [("", "", False)]
    loose, tags, at, article_seen = "", 0, 0, False
    open_count: Counter = Counter()
    page = page or ""

    def flush() -> None:
        nonlocal pieces, tags
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces = []
        if text:
            _, around, inside = open_elements[-1]
            blocks.append((text, around or loose, tags, inside))
            tags = 0

    for part in _PARTS.finditer(page):
        pieces.append(page[at : part.start()])
        at = part.end()
        name = (part[3] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            continue
        flush()
        tags += 1
        if name in _VOID:
            continue
        if name in _LOOSE:
            loose = "" if part[2] else name
        elif part[2]:
            if open_count[name]:
                while open_elements[-1][0] != name:
                    open_count[open_elements.pop()[0]] -= 1
                open_elements.pop()
                open_count[name] -= 1
            loose = ""
        else:
            if name in (_ARTICLE, "main") and not article_seen:
                article_seen = True
                open_elements = [(opened, "", inside) for opened, _, inside in open_elements]
            _, around, inside = open_elements[-1]
            marked = name not in ("html", "body") and _is_marked(part[4])
            kind = name if name in _BOILERPLATE else "boilerplate" if marked else around
            open_elements.append((name, kind, inside or name == _ARTICLE))
            open_count[name] += 1
            loose = ""
    pieces.append(page[at:])
    flush()
    in_forms = sum(text.count(" ") + 1 for text, around, _, _ in blocks if around == "form")
    if 2 * in_forms > sum(text.count(" ") + 1 for text, _, _, _ in blocks):
        blocks = [(text, "" if around == "form" else around, tags, inside) for text, around, tags, inside in blocks]
    return blocks


def _prior(around: str) -> float:
    return -1.0 if around in _BOILERPLATE or around == "boilerplate" else 1.0


def learn_weights(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> dict[str, float]:
    """Weight of a word by its surrounding, between -1 and 1, from pages with an article element.

    Learns from about ``max_pages`` pages at most; the driver gets one row per kind of surrounding.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                for text, around, _, inside in read_blocks(page):
                    counts[around, inside] += text.count(" ") + 1
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["around", "inside", "n"])

    labelled = pages.where(F.lower("html").contains(f"<{_ARTICLE}")).select("page_id", "html")
    rows = (
        bounded_sample(labelled, "page_id", max_pages)
        .select("html")
        .mapInPandas(counted, "around string, inside boolean, n long")
        .groupBy("around")
        .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
        .collect()
    )
    # Twenty words' worth of the built-in expectation keeps rare surroundings sensible.
    return {r["around"]: (2 * r["inside"] - r["n"] + 20 * _prior(r["around"])) / (r["n"] + 20) for r in rows}


TAG_WEIGHT = -0.3


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The best contiguous stretch of a page, without the boilerplate inside it."""
    blocks = read_blocks(page)
    best, span, running, start = 0.0, (0, 0), 0.0, 0
    worth = [weights.get(around, _prior(around)) for _, around, _, _ in blocks]
    for k, ((text, _, tags, _), weight) in enumerate(zip(blocks, worth, strict=True)):
        if running <= 0:
            running, start, tags = 0.0, k, 0
        running += weight * (text.count(" ") + 1) + TAG_WEIGHT * math.log1p(tags)
        if running > best:
            best, span = running, (start, k + 1)
    return " ".join(blocks[k][0] for k in range(*span) if worth[k] > 0)


def extract_main_text(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    weights = learn_weights(pages, max_pages)

    @F.pandas_udf(StringType())
    def extracted(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, weights) for t in texts], dtype=object)

    return pages.select("page_id", "url", extracted("html").alias("text")).select("*", F.length("text").cast("long").alias("n_chars"))
