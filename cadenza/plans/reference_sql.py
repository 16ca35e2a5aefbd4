"""DuckDB SQL stating what the jobs return, over tables registered under their names.

Tests run these next to the Spark jobs and compare the rows. The SQL is a statement
of the result, not how Spark computes it: it sorts whole groups with window functions,
which is fine for a check on small tables.
"""

# Raw lines with a value in every column.
COMPLETE_LINES = """
SELECT * FROM track_rows
WHERE COLUMNS(*) IS NOT NULL
"""

# True when a feature text is a valid finite float32 number.
_VALID = "coalesce(regexp_full_match({c}, '[+-]?[0-9]*(\\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({c} AS FLOAT)), false)"
_FEATURES = ["popularity", "duration_ms", "danceability", "energy", "key", "loudness", "mode",
             "speechiness", "acousticness", "liveness", "valence"]
_NUMERIC = _FEATURES + ["instrumentalness", "tempo", "time_signature"]


def _valid(c: str) -> str:
    return _VALID.format(c=c)


def _as_float(c: str) -> str:
    return f"CASE WHEN {_valid(c)} THEN TRY_CAST({c} AS FLOAT) END AS {c}"


_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Clean lines: complete, valid features, numbers typed; then one line per exact title.
PREPARED_CTES = f"""
WITH complete AS ({COMPLETE_LINES}),
clean AS (
  SELECT row_no, track_id, artists, album_name, track_name, explicit, track_genre,
         {", ".join(_as_float(c) for c in _NUMERIC)}
  FROM complete
  WHERE {" AND ".join(_valid(c) for c in _FEATURES)}
),
dedup AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY track_name ORDER BY popularity DESC, row_no) = 1
),
prepared AS (
  SELECT * REPLACE (trim(track_name, ' ') AS track_name, trim(artists, ' ') AS artists),
    CASE WHEN regexp_replace(lower(track_genre), '{_WHITESPACE}+$', '') = '' AND length(track_genre) > 0
         THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(lower(track_genre), '{_WHITESPACE}+$', ''), '{_WHITESPACE}') END
      AS genres_token
  FROM dedup
)
"""

DROP_INCOMPLETE_ROWS_SQL = COMPLETE_LINES

def _cells(columns) -> str:
    return "[" + ", ".join(f"{{'column_name': '{c}', 'value': {c}}}" for c in columns) + "]"


NUMERIC_REJECTS_SQL = f"""
SELECT row_no, cell.column_name, cell.value FROM (
  SELECT row_no, unnest({_cells(_FEATURES)}) AS cell FROM track_rows
) WHERE cell.value IS NULL OR NOT {_valid("cell.value")}
"""

CAST_NUMERIC_COLUMNS_SQL = f"SELECT row_no, {', '.join(_as_float(c) for c in _NUMERIC)} FROM track_rows"

CLEAN_CATALOG_SQL = PREPARED_CTES + f"""
SELECT row_no, track_id, track_name, artists, track_genre, {", ".join(_NUMERIC)} FROM dedup
"""

TITLE_DUPLICATES_SQL = PREPARED_CTES + """
SELECT track_name, count(*) AS n_lines, count(DISTINCT track_id) AS n_track_ids,
       arg_min(row_no, (-popularity, row_no)) AS kept_row_no
FROM clean GROUP BY track_name HAVING count(*) >= 2
"""

TRACK_LISTING_CONFLICTS_SQL = """
SELECT track_id, count(*) AS n_lines,
  count(DISTINCT coalesce(track_genre, chr(0) || 'null')) AS n_genres,
  count(DISTINCT coalesce(popularity, chr(0) || 'null')) AS n_popularities,
  count(DISTINCT coalesce(track_name, chr(0) || 'null')) AS n_titles
FROM track_rows GROUP BY track_id
HAVING count(*) >= 2 AND (n_genres > 1 OR n_popularities > 1 OR n_titles > 1)
"""

CATALOG_VOCABULARY_SQL = PREPARED_CTES + """
SELECT token, term_count, (row_number() OVER (ORDER BY term_count DESC, token) - 1)::INTEGER AS position
FROM (SELECT token, count(*) AS term_count FROM (SELECT unnest(genres_token) AS token FROM prepared) GROUP BY token)
ORDER BY position LIMIT 262144
"""

POPULARITY_HISTOGRAM_SQL = PREPARED_CTES + """
SELECT (floor(popularity / 10) * 10)::INTEGER AS band, count(*) AS n_tracks FROM prepared GROUP BY band
"""

POPULARITY_CHART_SQL = PREPARED_CTES + """
SELECT (row_number() OVER (ORDER BY popularity DESC, row_no))::INTEGER AS rank, row_no,
       track_name AS title, artists AS artist, popularity
FROM prepared ORDER BY popularity DESC, row_no LIMIT 10
"""

GENRE_TOKEN_SUMMARY_SQL = PREPARED_CTES + """
SELECT token, count(*) AS n_tracks, avg(popularity::DOUBLE) AS avg_popularity,
       count(*) FILTER (WHERE explicit) AS n_explicit
FROM (SELECT DISTINCT row_no, unnest(genres_token) AS token, popularity, explicit FROM prepared)
GROUP BY token
"""

ARTIST_CATALOG_COUNTS_SQL = PREPARED_CTES + """
SELECT artists AS artist, count(*) AS n_tracks, max(popularity) AS max_popularity FROM prepared GROUP BY artists
"""

TRIMMED_TITLE_COLLISIONS_SQL = PREPARED_CTES + """
SELECT track_name AS title, count(*) AS n_rows, min(row_no) AS min_row_no
FROM prepared GROUP BY track_name HAVING count(*) >= 2
"""

SEARCH_TITLES_SQL = PREPARED_CTES + """
SELECT (row_number() OVER (ORDER BY popularity DESC, row_no))::INTEGER AS rank, row_no,
       track_name AS title, artists AS artist, popularity
FROM prepared WHERE contains(track_name, 'love')
ORDER BY popularity DESC, row_no LIMIT 10
"""

DEDUPE_REQUEST_LOG_SQL = "SELECT DISTINCT * FROM api_requests"

ROUTE_HOURLY_COUNTS_SQL = """
SELECT route, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       count(*) AS n_requests, count(DISTINCT client_id) AS n_clients
FROM (SELECT DISTINCT * FROM api_requests) GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
SELECT request_id, route, received_at,
       (epoch_us(logged_at) - epoch_us(received_at)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT * FROM api_requests)
WHERE (epoch_us(logged_at) - epoch_us(received_at)) / 1e6 > 60
"""

_WINNERS = """
WITH changes AS (SELECT DISTINCT * FROM track_changes),
winners AS (
  SELECT *, count(*) OVER (PARTITION BY track_id) AS n_changes FROM changes
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY changed_at DESC, change_id DESC) = 1
)
"""

LATEST_TRACK_VERSIONS_SQL = _WINNERS + """
SELECT track_id, change_id, changed_at, op, track_name, artists, popularity, track_genre, n_changes FROM winners
"""

DELETED_TRACKS_SQL = _WINNERS + """
SELECT w.track_id, w.changed_at AS deleted_at, coalesce(r.n, 0) AS n_catalog_lines
FROM winners w LEFT JOIN (SELECT track_id, count(*) AS n FROM track_rows GROUP BY track_id) r USING (track_id)
WHERE w.op = 'delete'
"""

NEW_TRACKS_FROM_CHANGES_SQL = _WINNERS + """
SELECT track_id, change_id, track_name, artists FROM winners
WHERE op = 'upsert' AND track_id NOT IN (SELECT track_id FROM track_rows)
"""

CHANGE_TIME_CONFLICTS_SQL = """
SELECT track_id, changed_at, count(*) AS n_changes, max(change_id) AS winner_change_id,
       list_sort(list(DISTINCT op)) AS ops
FROM (SELECT DISTINCT * FROM track_changes) GROUP BY track_id, changed_at HAVING count(*) >= 2
"""

CHANGE_REJECTS_SQL = f"""
SELECT change_id, cell.column_name, cell.value FROM (
  SELECT change_id, unnest({_cells(_FEATURES)}) AS cell
  FROM (SELECT DISTINCT * FROM track_changes) WHERE op = 'upsert'
) WHERE cell.value IS NULL OR NOT {_valid("cell.value")}
"""

APPLY_TRACK_CHANGES_SQL = _WINNERS + """
SELECT track_id, 'catalog' AS source, NULL::BIGINT AS change_id, track_name, artists, album_name, track_genre,
       popularity, explicit
FROM track_rows WHERE track_id NOT IN (SELECT track_id FROM winners)
UNION ALL
SELECT track_id, 'change', change_id, track_name, artists, album_name, track_genre, popularity, explicit
FROM winners WHERE op = 'upsert'
"""

CLIENT_DAILY_VOLUME_SQL = """
WITH per_client AS (
  SELECT client_id, received_at::DATE AS day, route, count(*) AS n_requests
  FROM (SELECT DISTINCT * FROM api_requests) GROUP BY ALL
)
SELECT client_id, day, route, n_requests,
       n_requests / sum(n_requests) OVER (PARTITION BY day, route) AS share
FROM per_client
"""

GENRE_CHARTS_SQL = PREPARED_CTES + """
SELECT token, rank, row_no, title, artist, popularity FROM (
  SELECT token, (row_number() OVER (PARTITION BY token ORDER BY popularity DESC, row_no))::INTEGER AS rank,
         row_no, track_name AS title, artists AS artist, popularity
  FROM (SELECT DISTINCT unnest(genres_token) AS token, row_no, track_name, artists, popularity FROM prepared)
  WHERE token <> ''
) WHERE rank <= 10
"""


def _numbers(columns) -> str:
    return "[" + ", ".join(f"{{'column_name': '{c}', 'v': {c}::DOUBLE}}" for c in columns) + "]"


FEATURE_STATISTICS_SQL = PREPARED_CTES + f"""
SELECT cell.column_name, count(cell.v) AS n, avg(cell.v) AS mean, stddev_pop(cell.v) AS stddev,
       min(cell.v) AS min, max(cell.v) AS max
FROM (SELECT unnest({_numbers(_NUMERIC)}) AS cell FROM prepared)
GROUP BY cell.column_name
"""

_RAW_COLUMNS = ["row_no", "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms",
                "explicit", "danceability", "energy", "key", "loudness", "mode", "speechiness",
                "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
                "track_genre"]


def _texts(columns) -> str:
    return "[" + ", ".join(f"{{'column_name': '{c}', 'value': {c}::VARCHAR}}" for c in columns) + "]"


CATALOG_QUALITY_REPORT_SQL = f"""
SELECT cell.column_name, count(*) AS n_lines, count(*) FILTER (WHERE cell.value IS NULL) AS n_null,
  count(*) FILTER (WHERE cell.value IS NOT NULL AND cell.column_name IN ({", ".join(repr(c) for c in _NUMERIC)})
                   AND NOT {_valid("cell.value")}) AS n_invalid,
  count(DISTINCT cell.value) AS n_distinct
FROM (SELECT unnest({_texts(_RAW_COLUMNS)}) AS cell FROM track_rows)
GROUP BY cell.column_name
"""

# Outer whitespace of request texts: the characters Python's str.strip() removes.
_REQUEST_SPACE = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# Search and playlist requests, one per id: the body's field as stripped text, or malformed.
PARSED_CTES = f"""
WITH logged AS (
  SELECT request_id, received_at, client_id, route, body,
         CASE route WHEN '/search_song' THEN '$.query' ELSE '$.song' END AS path
  FROM (SELECT DISTINCT * FROM api_requests) WHERE route IN ('/search_song', '/generate_playlist')
),
objects AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body::JSON END AS doc FROM logged
),
fields AS (
  SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS is_object, json_extract(doc, path) AS value FROM objects
),
parsed AS (
  SELECT request_id, received_at, client_id, route,
    CASE WHEN NOT is_object OR (value IS NOT NULL AND json_type(value) <> 'VARCHAR') THEN NULL
         WHEN value IS NULL THEN ''
         ELSE regexp_replace(json_extract_string(value, '$'), '\\A[{_REQUEST_SPACE}]+|[{_REQUEST_SPACE}]+\\z', '', 'g')
    END AS text,
    NOT is_object OR (value IS NOT NULL AND json_type(value) <> 'VARCHAR') AS malformed
  FROM fields
)
"""

PARSE_REQUEST_LOG_SQL = PARSED_CTES + """
SELECT request_id, received_at, client_id, route, text, malformed, coalesce(text = '', false) AS blank FROM parsed
"""

POPULAR_SEARCH_TEXTS_SQL = PARSED_CTES + """
SELECT day, rank, text, n_requests FROM (
  SELECT day, (row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, text))::INTEGER AS rank, text, n_requests
  FROM (SELECT received_at::DATE AS day, text, count(*) AS n_requests FROM parsed
        WHERE route = '/search_song' AND NOT malformed AND text <> '' GROUP BY ALL)
) WHERE rank <= 20
"""

# Title patterns as LIKE patterns with '\\' as escape: '%' and '_' stay wildcards, an escaped
# '%', '_' or backslash stays as written, and any other backslash is doubled to stand for itself.
_MATCHES = """
searches AS (
  SELECT request_id, client_id, received_at, text,
    '%' || array_to_string(list_transform(
      regexp_extract_all(text, '\\\\[%_\\\\]|\\\\|[^\\\\]'),
      lambda t: CASE WHEN t = '\\' THEN '\\\\' ELSE t END), '') || '%' AS pattern
  FROM parsed WHERE route = '/search_song' AND NOT malformed
),
match_counts AS (
  SELECT s.request_id, count(p.row_no) AS n_matches
  FROM searches s LEFT JOIN prepared p ON p.track_name LIKE s.pattern ESCAPE '\\'
  GROUP BY s.request_id
)
"""

SEARCH_MATCH_COUNTS_SQL = PREPARED_CTES.rstrip() + "," + PARSED_CTES.strip()[len("WITH"):] + "," + _MATCHES + """
SELECT request_id, n_matches FROM match_counts
"""

ZERO_RESULT_QUERIES_SQL = PREPARED_CTES.rstrip() + "," + PARSED_CTES.strip()[len("WITH"):] + "," + _MATCHES + """
SELECT text, count(*) AS n_requests, count(DISTINCT client_id) AS n_clients, min(received_at) AS first_seen
FROM searches JOIN match_counts USING (request_id)
WHERE n_matches = 0 AND text <> ''
GROUP BY text
"""

# Prepared catalog, parsed requests, search patterns and match counts in one WITH list.
_SERVING_CTES = PREPARED_CTES.rstrip() + "," + PARSED_CTES.strip()[len("WITH"):] + "," + _MATCHES + """,
matched AS (
  SELECT s.request_id, (row_number() OVER (PARTITION BY s.request_id ORDER BY p.popularity DESC, p.row_no))::INTEGER AS rank,
         p.row_no, p.track_name AS title, p.artists AS artist, p.popularity
  FROM searches s JOIN prepared p ON p.track_name LIKE s.pattern ESCAPE '\\'
),
playlists AS (
  SELECT request_id, text FROM parsed WHERE route = '/generate_playlist' AND NOT malformed AND text <> ''
),
seeds AS (
  SELECT l.request_id, arg_min(p.row_no, (-p.popularity, p.row_no)) AS seed_row_no, count(p.row_no) AS n_candidates
  FROM playlists l LEFT JOIN prepared p ON p.track_name = l.text GROUP BY l.request_id
)
"""

SEARCH_REQUEST_LOG_SQL = _SERVING_CTES + """
SELECT request_id, rank, row_no, title, artist, popularity FROM matched WHERE rank <= 10
"""

SEARCH_RESULT_LABELS_SQL = _SERVING_CTES + """
SELECT request_id, rank, title || ' - ' || artist AS label FROM matched WHERE rank <= 10
"""

SEARCH_TITLES_LITERAL_SQL = _SERVING_CTES + """
SELECT request_id, rank, row_no, title, artist, popularity FROM (
  SELECT s.request_id, (row_number() OVER (PARTITION BY s.request_id ORDER BY p.popularity DESC, p.row_no))::INTEGER AS rank,
         p.row_no, p.track_name AS title, p.artists AS artist, p.popularity
  FROM searches s JOIN prepared p ON contains(p.track_name, s.text)
) WHERE rank <= 10
"""

SEED_RESOLUTION_SQL = _SERVING_CTES + """
SELECT request_id, seed_row_no, n_candidates FROM seeds
"""

_RESOLVED = """
SELECT l.request_id,
       CASE WHEN EXISTS (SELECT 1 FROM prepared p WHERE p.track_name = l.text) THEN 'title' ELSE 'label' END AS matched_by,
       coalesce((SELECT any_value(p.track_name) FROM prepared p WHERE p.track_name = l.text),
                (SELECT arg_min(p.track_name, (-p.popularity, p.row_no)) FROM prepared p
                 WHERE p.track_name || ' - ' || p.artists = l.text)) AS title
FROM playlists l
WHERE EXISTS (SELECT 1 FROM prepared p WHERE p.track_name = l.text OR p.track_name || ' - ' || p.artists = l.text)
"""

RESOLVE_LABELS_SQL = _SERVING_CTES + _RESOLVED

# A playlist answer holds up to ten rows whose title differs from the seed's.
REQUEST_OUTCOMES_SQL = _SERVING_CTES + """
, answered AS (
  SELECT request_id, least(10, n_matches) AS n FROM match_counts
  UNION ALL
  SELECT request_id, CASE WHEN seed_row_no IS NULL THEN 0
                          ELSE least(10, (SELECT count(*) FROM prepared) - n_candidates) END FROM seeds
)
SELECT q.request_id, q.route,
  CASE WHEN q.malformed THEN 'malformed' WHEN q.text = '' THEN 'invalid'
       WHEN a.n > 0 THEN 'ok' ELSE 'not_found' END AS status,
  (CASE WHEN NOT q.malformed AND q.text <> '' AND a.n > 0 THEN a.n ELSE 0 END)::INTEGER AS n_results
FROM parsed q LEFT JOIN answered a USING (request_id)
"""

DAILY_OUTCOME_COUNTS_SQL = "WITH outcome AS (" + REQUEST_OUTCOMES_SQL + """)
SELECT q.received_at::DATE AS day, q.route, o.status, count(*) AS n_requests
FROM outcome o JOIN (SELECT DISTINCT request_id, route, received_at FROM api_requests) q USING (request_id, route)
GROUP BY ALL
"""

_NUMERIC_LIST = "[" + ", ".join(f"{c}::DOUBLE" for c in _FEATURES) + "]"

# Left-to-right sum of a list of doubles, as the feature vectors are added up.
_SUM = "list_reduce({xs}, lambda acc, x: acc + x)"

# Prepared rows with the vocabulary, feature vectors and their norms.
_FEATURED = """,
vocab AS (
  SELECT token, (row_number() OVER (ORDER BY term_count DESC, token) - 1)::INTEGER AS position
  FROM (SELECT token, count(*) AS term_count FROM (SELECT unnest(genres_token) AS token FROM prepared) GROUP BY token)
),
vocab_list AS (SELECT list(token ORDER BY position) AS tokens FROM vocab),
featured AS (
  SELECT p.*,
    list_transform(v.tokens, lambda t: len(list_filter(p.genres_token, lambda g: g = t))::DOUBLE) || """ + _NUMERIC_LIST + """
      AS features_list
  FROM prepared p, vocab_list v
),
normed AS (
  SELECT *, sqrt(""" + _SUM.format(xs="list_transform(features_list, lambda x: x * x)") + """) AS norm FROM featured
)
"""


def _cosine(a: str, b: str) -> str:
    dot = _SUM.format(xs=f"list_transform(list_zip({a}.features_list, {b}.features_list), lambda z: z[1] * z[2])")
    return f"CASE WHEN {a}.norm = 0 OR {b}.norm = 0 THEN 0.0 ELSE {dot} / ({a}.norm * {b}.norm) END"


TOKENIZE_GENRES_SQL = f"""
SELECT row_no,
  CASE WHEN regexp_replace(lower(track_genre), '{_WHITESPACE}+$', '') = '' AND length(track_genre) > 0
       THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(lower(track_genre), '{_WHITESPACE}+$', ''), '{_WHITESPACE}') END AS tokens
FROM track_rows WHERE track_genre IS NOT NULL
"""

GENRE_COUNT_VECTORS_SQL = PREPARED_CTES.rstrip() + _FEATURED + """
SELECT p.row_no, v.position, count(*)::DOUBLE AS count
FROM (SELECT row_no, unnest(genres_token) AS token FROM prepared) p JOIN vocab v USING (token)
GROUP BY ALL
"""

NUMERIC_FEATURE_VECTORS_SQL = PREPARED_CTES + f"""
SELECT row_no, {_NUMERIC_LIST} AS numeric_features FROM prepared
"""

# The default seed title of the single-title jobs.
_SEED_TITLE = "Velvet Lantern Parade"

_SEED = f""",
seed AS (
  SELECT * FROM normed WHERE track_name = '{_SEED_TITLE}'
  ORDER BY popularity DESC, row_no LIMIT 1
)
"""

SEED_SIMILARITY_SCORES_SQL = PREPARED_CTES.rstrip() + _FEATURED.rstrip() + _SEED + f"""
SELECT c.row_no, c.track_name AS title, {_cosine("s", "c")} AS similarity
FROM seed s JOIN normed c ON c.track_name <> s.track_name
"""

RECOMMEND_FOR_TITLE_SQL = PREPARED_CTES.rstrip() + _FEATURED.rstrip() + _SEED + f"""
SELECT rank, row_no, title, artist, similarity FROM (
  SELECT (row_number() OVER (ORDER BY similarity DESC, popularity DESC, row_no))::INTEGER AS rank, * FROM (
    SELECT c.row_no, c.track_name AS title, c.artists AS artist, c.popularity, {_cosine("s", "c")} AS similarity
    FROM seed s JOIN normed c ON c.track_name <> s.track_name
  )
) WHERE rank <= 10
"""

# Every distinct title's best row as a seed, scored against rows with another title.
_SEEDS_BY_TITLE = """,
title_seeds AS (
  SELECT * FROM normed {where} QUALIFY row_number() OVER (PARTITION BY track_name ORDER BY popularity DESC, row_no) = 1
),
seed_scores AS (
  SELECT s.track_name AS seed_title, c.row_no, c.track_name AS title, c.artists AS artist, c.popularity,
         """ + _cosine("s", "c") + """ AS similarity
  FROM title_seeds s JOIN normed c ON c.track_name <> s.track_name
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY seed_title ORDER BY similarity DESC, popularity DESC, row_no))::INTEGER AS rank
  FROM seed_scores
)
"""

ITEM_NEIGHBOURS_SQL = PREPARED_CTES.rstrip() + _FEATURED.rstrip() + _SEEDS_BY_TITLE.format(where="") + """
SELECT seed_title, rank, row_no, title, similarity FROM ranked WHERE rank <= 10
"""

RECOMMEND_REQUEST_LOG_SQL = _SERVING_CTES.rstrip() + _FEATURED.rstrip() + _SEEDS_BY_TITLE.format(
    where="WHERE track_name IN (SELECT text FROM playlists)") + """
SELECT l.request_id, r.rank, r.row_no, r.title, r.artist, r.similarity
FROM playlists l JOIN ranked r ON r.seed_title = l.text
WHERE r.rank <= 10
"""

SEARCH_THEN_RECOMMEND_SQL = _SERVING_CTES.rstrip() + _FEATURED.rstrip() + ",\nresolved AS (" + _RESOLVED + ")" + \
    _SEEDS_BY_TITLE.format(where="WHERE track_name IN (SELECT title FROM resolved)") + """
SELECT v.request_id, r.rank, r.row_no, r.title, r.artist, r.similarity
FROM resolved v JOIN ranked r ON r.seed_title = v.title
WHERE r.rank <= 10
"""

# Answers to every logged search and playlist request, as a stream of the log ends up with.
ANSWER_REQUEST_STREAM_SQL = _SERVING_CTES.rstrip() + _FEATURED.rstrip() + _SEEDS_BY_TITLE.format(
    where="WHERE track_name IN (SELECT text FROM playlists)") + """
SELECT request_id, 'search' AS kind, rank, row_no, title, artist FROM matched WHERE rank <= 10
UNION ALL
SELECT l.request_id, 'playlist', r.rank, r.row_no, r.title, r.artist
FROM playlists l JOIN ranked r ON r.seed_title = l.text
WHERE r.rank <= 10
"""

_REQUIRED = ["track_name", "artists", "track_genre"] + _NUMERIC

VALIDATE_CATALOG_SCHEMA_SQL = f"""
SELECT name AS column_name,
       name IN (SELECT column_name FROM information_schema.columns WHERE table_name = 'track_rows') AS present
FROM unnest([{", ".join(repr(c) for c in _REQUIRED)}]) AS t(name)
"""

_PREPARED_COLUMNS = ("row_no, track_id, track_name, artists, album_name, explicit, track_genre, "
                     + ", ".join(_FEATURES + ["instrumentalness", "tempo", "time_signature"])
                     + ", genres_token, features_list")

PREPARE_CATALOG_SQL = PREPARED_CTES.rstrip() + _FEATURED + f"""
SELECT {_PREPARED_COLUMNS} FROM featured
"""

_RAW_NON_KEY = [c for c in _RAW_COLUMNS if c != "row_no"]

# Catalog lines after the change feed: untouched lines, then each winning upsert as a line
# whose row_no is minus its change_id; preparation then runs over them as over track_rows.
_CHANGED_LINES = _WINNERS.rstrip() + f""",
lines AS (
  SELECT * FROM track_rows WHERE track_id NOT IN (SELECT track_id FROM winners)
  UNION ALL BY NAME
  SELECT -change_id AS row_no, {", ".join(_RAW_NON_KEY)} FROM winners WHERE op = 'upsert'
)"""

# Each state of the raw catalog with the time it held.
TRACK_HISTORY_SQL = """
WITH counting AS (
  SELECT DISTINCT * FROM track_changes
  QUALIFY row_number() OVER (PARTITION BY track_id, changed_at, change_id ORDER BY change_id) = 1
     AND change_id = max(change_id) OVER (PARTITION BY track_id, changed_at)
),
timed AS (SELECT *, lead(changed_at) OVER (PARTITION BY track_id ORDER BY changed_at) AS valid_to FROM counting),
firsts AS (SELECT track_id, min(changed_at) AS valid_to FROM counting GROUP BY track_id)
SELECT 'catalog' AS source, row_no AS line_no, track_id, NULL::TIMESTAMP AS valid_from, valid_to,
       track_name, artists, album_name, track_genre, popularity, explicit
FROM track_rows LEFT JOIN firsts USING (track_id)
UNION ALL
SELECT 'change', change_id, track_id, changed_at, valid_to, track_name, artists, album_name, track_genre, popularity, explicit
FROM timed WHERE op = 'upsert'
"""

CHANGED_LINES_SQL = _CHANGED_LINES + " SELECT * FROM lines"

REFRESH_CATALOG_SQL = _CHANGED_LINES + "," + PREPARED_CTES.strip()[len("WITH"):].replace("FROM track_rows", "FROM lines") + _FEATURED + f"""
SELECT {_PREPARED_COLUMNS} FROM featured
"""

CATALOG_TITLE_DIFF_SQL = f"""
WITH before_rows AS ({PREPARE_CATALOG_SQL}),
after_rows AS ({REFRESH_CATALOG_SQL}),
b AS (SELECT * FROM before_rows QUALIFY row_number() OVER (PARTITION BY track_name ORDER BY popularity DESC, row_no) = 1),
a AS (SELECT * FROM after_rows QUALIFY row_number() OVER (PARTITION BY track_name ORDER BY popularity DESC, row_no) = 1)
SELECT coalesce(a.track_name, b.track_name) AS title,
  CASE WHEN b.track_name IS NULL THEN 'added' WHEN a.track_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
  b.popularity AS popularity_before, a.popularity AS popularity_after
FROM b FULL JOIN a ON a.track_name = b.track_name
WHERE b.track_name IS NULL OR a.track_name IS NULL OR a.popularity <> b.popularity
   OR a.artists <> b.artists OR a.features_list <> b.features_list
"""

_GENRE_TOKENS = f"""CASE WHEN regexp_replace(lower(track_genre), '{_WHITESPACE}+$', '') = '' AND length(track_genre) > 0
         THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(lower(track_genre), '{_WHITESPACE}+$', ''), '{_WHITESPACE}') END"""

FEATURIZE_WITH_SAVED_VOCABULARY_SQL = PREPARED_CTES.rstrip() + _FEATURED.rstrip() + "," + \
    _WINNERS.strip()[len("WITH"):] + f""",
upserts AS (
  SELECT track_id, track_genre, {", ".join(_as_float(c) for c in _FEATURES)}
  FROM winners
  WHERE op = 'upsert' AND {" AND ".join(f"{c} IS NOT NULL" for c in _RAW_NON_KEY)}
    AND {" AND ".join(_valid(c) for c in _FEATURES)}
)
SELECT u.track_id,
  list_transform(v.tokens, lambda t: len(list_filter({_GENRE_TOKENS.replace("track_genre", "u.track_genre")}, lambda g: g = t))::DOUBLE)
    || {_NUMERIC_LIST.replace("::DOUBLE", "::FLOAT::DOUBLE")} AS features_list
FROM upserts u, vocab_list v
"""

# Playlists over standardized numeric positions: (x - mean) / population stddev over the
# prepared catalog, 0 where the stddev is 0; genre counts unchanged.
_STANDARDIZED = """,
numeric_cells AS (
  SELECT n.row_no, i AS pos, n.features_list[len(n.features_list) - 11 + i] AS x
  FROM normed n, (SELECT unnest(range(1, 12)) AS i)
),
position_stats AS (
  SELECT pos, avg(x) AS mean, stddev_pop(x) AS sd FROM numeric_cells GROUP BY pos
),
scaled AS (
  SELECT n.* REPLACE (
    n.features_list[1:len(n.features_list) - 11] || list_transform(range(1, 12),
      lambda i: CASE WHEN st.sds[i] = 0 THEN 0.0
                     ELSE (n.features_list[len(n.features_list) - 11 + i] - st.means[i]) / st.sds[i] END) AS features_list)
  FROM normed n, (SELECT list(mean ORDER BY pos) AS means, list(sd ORDER BY pos) AS sds FROM position_stats) st
),
rescaled AS (
  SELECT * REPLACE (sqrt(""" + _SUM.format(xs="list_transform(features_list, lambda x: x * x)") + """) AS norm) FROM scaled
)
"""

SCALED_RECOMMENDATIONS_SQL = _SERVING_CTES.rstrip() + _FEATURED.rstrip() + _STANDARDIZED.rstrip() + \
    _SEEDS_BY_TITLE.replace("normed", "rescaled").format(where="WHERE track_name IN (SELECT text FROM playlists)") + """
SELECT l.request_id, r.rank, r.row_no, r.title, r.artist, r.similarity
FROM playlists l JOIN ranked r ON r.seed_title = l.text
WHERE r.rank <= 10
"""

SESSION_FUNNELS_SQL = """
WITH requests AS (SELECT DISTINCT request_id, client_id, received_at, route FROM api_requests),
marked AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM requests WINDOW w AS (PARTITION BY client_id ORDER BY received_at, request_id)
),
numbered AS (
  SELECT *, sum((NOT goes_on)::INTEGER) OVER w AS session, row_number() OVER w AS place
  FROM marked WINDOW w AS (PARTITION BY client_id ORDER BY received_at, request_id)
)
SELECT client_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) FILTER (route = '/search_song') AS n_searches, count(*) FILTER (route = '/generate_playlist') AS n_playlists,
       coalesce(min(place) FILTER (route = '/search_song') < max(place) FILTER (route = '/generate_playlist'), false) AS playlist_after_search
FROM numbered GROUP BY client_id, session
"""

TITLES_REQUESTED_NEXT_SQL = f"""
WITH asked AS (
  SELECT l.title, r.client_id, r.received_at, r.request_id
  FROM ({RESOLVE_LABELS_SQL}) l JOIN (SELECT DISTINCT request_id, client_id, received_at FROM api_requests) r USING (request_id)
),
followed AS (
  SELECT *, lead(title) OVER w AS next_title, lead(received_at) OVER w - received_at AS pause
  FROM asked WINDOW w AS (PARTITION BY client_id ORDER BY received_at, request_id)
),
counted AS (
  SELECT title, next_title, count(DISTINCT client_id) AS n_clients FROM followed
  WHERE pause <= INTERVAL 30 MINUTE AND title <> next_title GROUP BY ALL
)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY n_clients DESC, next_title)::INTEGER AS rank, next_title, n_clients
FROM counted QUALIFY rank <= 10
"""

TRACK_EXPOSURE_SQL = f"""
WITH searched AS (SELECT row_no, count(*) AS n FROM ({SEARCH_REQUEST_LOG_SQL}) GROUP BY row_no),
listed AS (SELECT row_no, count(*) AS n FROM ({RECOMMEND_REQUEST_LOG_SQL}) GROUP BY row_no)
SELECT c.row_no, c.track_name AS title, coalesce(s.n, 0) AS n_in_searches, coalesce(l.n, 0) AS n_in_playlists
FROM ({PREPARE_CATALOG_SQL}) c LEFT JOIN searched s USING (row_no) LEFT JOIN listed l USING (row_no)
"""
