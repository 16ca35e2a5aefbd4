"""String expressions: stripping, genre tokens, title patterns and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of request texts: the whitespace set of Python's
# str.strip(), i.e. ASCII controls 9-13 and 28-31, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
REQUEST_WHITESPACE = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_OUTER_WHITESPACE = f"\\A[{REQUEST_WHITESPACE}]+|[{REQUEST_WHITESPACE}]+\\z"

# A backslash that escapes nothing in a title pattern: the last of an odd run of
# backslashes that is not followed by %, _ or another backslash.
_LONE_BACKSLASH = r"(?<!\\)((?:\\\\)*)\\(?![%_\\])"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces from both ends; tabs, case and other characters stay."""
    return F.trim(_col(c))


def strip_whitespace(c: str | Column) -> Column:
    """Remove outer Unicode whitespace, as request texts are cleaned."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def genre_tokens(c: str | Column) -> Column:
    """Lower-case the label, drop trailing whitespace, split at every ASCII whitespace character.

    Leading and inner empty tokens stay ('a  b' -> [a, '', b]); '' gives [''] and an
    all-whitespace label gives []. Hyphens stay inside tokens. NULL gives NULL.
    """
    label = _col(c)
    trimmed = F.regexp_replace(F.lower(label), r"\s+\z", "")
    return (
        F.when(label.isNull(), F.lit(None).cast("array<string>"))
        .when((F.length(trimmed) == 0) & (F.length(label) > 0), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"\s", -1))
    )


def title_like_pattern(query: str | Column) -> Column:
    """A LIKE pattern that finds the query anywhere in a title.

    % and _ in the query are wildcards and a backslash before %, _ or a backslash makes
    that character literal. Any other backslash is taken literally, so no query can
    produce an invalid pattern.
    """
    escaped = F.regexp_replace(_col(query), _LONE_BACKSLASH, r"$1\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def longest_literal_run(query: str | Column) -> Column:
    """The longest run of literal characters in a title pattern, escapes resolved.

    Any title the pattern matches contains this run. Escaped characters are swapped for
    private-use placeholders while the pattern is split at its wildcards; queries that
    already hold those placeholders give NULL (no run is claimed for them).
    """
    q = _col(query)
    marked = F.regexp_replace(q, r"\\\\", "\uE000")
    marked = F.regexp_replace(marked, r"\\%", "\uE001")
    marked = F.regexp_replace(marked, r"\\_", "\uE002")
    runs = F.transform(
        F.split(marked, "[%_]", -1),
        lambda r: F.translate(r, "\uE000\uE001\uE002", "\\%_"),
    )
    longest = F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    return F.when(~q.rlike("[\uE000-\uE002]"), longest)


def has_wildcard(query: str | Column) -> Column:
    """True when the query holds %, _ or a backslash, i.e. needs the LIKE matcher."""
    return _col(query).rlike(r"[%_\\]")


def title_matches(title: str | Column, query: str | Column) -> Column:
    """Case-sensitive title search: a plain substring test unless the query has wildcards."""
    t, q = _col(title), _col(query)
    return F.when(has_wildcard(q), F.like(t, title_like_pattern(q))).otherwise(F.instr(t, q) > 0)


def display_label(title: str | Column, artist: str | Column) -> Column:
    """The 'title - artist' label a result list shows and submits."""
    return F.concat(_col(title), F.lit(" - "), _col(artist))
