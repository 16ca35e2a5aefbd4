"""Column roles of a raw track catalog.

A raw catalog line carries a title, an artist string, a genre label and numeric audio
features as text. The names below are the defaults every job uses; callers with another
item table pass their own lists.
"""

from __future__ import annotations

# The 11 numeric features, in the order they appear in every feature vector.
FEATURE_COLUMNS: tuple[str, ...] = (
    "popularity",
    "duration_ms",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "liveness",
    "valence",
)

# Numeric columns that are typed but neither validated nor part of the vector.
CAST_ONLY_COLUMNS: tuple[str, ...] = ("instrumentalness", "tempo", "time_signature")

NUMERIC_COLUMNS: tuple[str, ...] = FEATURE_COLUMNS + CAST_ONLY_COLUMNS

TITLE = "track_name"
ARTIST = "artists"
GENRE = "track_genre"
POPULARITY = "popularity"
LINE_ID = "row_no"
TRACK_ID = "track_id"

# Columns the preparation job cannot run without.
REQUIRED_COLUMNS: tuple[str, ...] = (TITLE, ARTIST, GENRE) + NUMERIC_COLUMNS

# Largest vocabulary kept when fitting genre tokens (the common count-vectorizer default).
MAX_VOCABULARY = 262144

SEARCH_ROUTE = "/search_song"
PLAYLIST_ROUTE = "/generate_playlist"
CHART_ROUTE = "/recommend_initial"
