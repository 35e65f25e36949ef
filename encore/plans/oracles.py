"""SQL stating the expected result of the jobs in this package, written for DuckDB over the
landed line tables registered as views ``play_lines``, ``artist_lines`` and
``alias_lines``.  Each constant states what one job returns, independently of
Spark; the tests compare the jobs with them.

``PRELUDE`` parses the three families and resolves aliases with the same
rules as the loaders: integers are an optional sign and ASCII digits within
32 bits, names and alias targets lose every leading and trailing character at
or below U+0020, and the latest alias line per source wins before one extra
hop.
"""

from encore.plans.inputs import GUEST_USER

PRELUDE = r"""
WITH
play_fields AS (
  SELECT file_name, line_no, line, rtrim(line, ' ') AS body FROM play_lines
),
play_checked AS (
  SELECT file_name, line_no, line,
         regexp_full_match(body, '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+') AS shape_ok,
         TRY_CAST(split_part(body, ' ', 1) AS INTEGER) AS user_id,
         TRY_CAST(split_part(body, ' ', 2) AS INTEGER) AS artist_id,
         TRY_CAST(split_part(body, ' ', 3) AS INTEGER) AS play_count
  FROM play_fields
),
play_valid AS (
  SELECT *, COALESCE(shape_ok AND user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL, false) AS ok
  FROM play_checked
),
plays AS (
  SELECT file_name, line_no, user_id, artist_id, play_count FROM play_valid WHERE ok
),
artist_fields AS (
  SELECT file_name, line_no, line, instr(line, chr(9)) AS tab, split_part(line, chr(9), 1) AS id_text
  FROM artist_lines
),
artist_checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS artist_id,
         CASE WHEN tab = 0 THEN 'no_tab'
              WHEN NOT regexp_full_match(id_text, '[+-]?[0-9]+') OR TRY_CAST(id_text AS INTEGER) IS NULL THEN 'bad_id'
         END AS reason
  FROM artist_fields
),
artists AS (
  SELECT file_name, line_no, artist_id,
         regexp_replace(substr(line, tab + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
  FROM artist_checked WHERE reason IS NULL
),
alias_fields AS (
  SELECT file_name, line_no, line, instr(line, chr(9)) AS tab, split_part(line, chr(9), 1) AS bad_text
  FROM alias_lines
),
aliases AS (
  SELECT file_name, line_no,
         CAST(bad_text AS INTEGER) AS bad_id,
         CAST(regexp_replace(substr(line, tab + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) AS good_id
  FROM alias_fields WHERE bad_text <> ''
),
kept AS (
  SELECT bad_id, good_id FROM (
    SELECT bad_id, good_id,
           row_number() OVER (PARTITION BY bad_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM aliases WHERE bad_id <> good_id
  ) WHERE rn = 1
),
alias_map AS (
  SELECT k.bad_id, COALESCE(h.good_id, k.good_id) AS good_id, k.good_id AS next_id
  FROM kept k LEFT JOIN kept h ON k.good_id = h.bad_id
),
canonical AS (
  SELECT p.file_name, p.line_no, p.user_id, COALESCE(m.good_id, p.artist_id) AS artist_id, p.play_count
  FROM plays p LEFT JOIN alias_map m ON p.artist_id = m.bad_id
),
latest_names AS (
  SELECT artist_id, name, file_name, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_name DESC, line_no DESC) AS rn
    FROM artists
  ) WHERE rn = 1
)
"""

LOADED_PLAYS = PRELUDE + "SELECT user_id, artist_id, play_count FROM plays"

LOADED_ARTISTS = PRELUDE + "SELECT artist_id, name FROM artists"

LOADED_ALIASES = PRELUDE + "SELECT bad_id, good_id, file_name, line_no FROM aliases"

INVALID_PLAY_LINES = PRELUDE + "SELECT file_name, line_no, line FROM play_valid WHERE NOT ok"

REJECTED_ARTIST_LINES = PRELUDE + (
    "SELECT file_name, line_no, line, reason FROM artist_checked WHERE reason IS NOT NULL"
)

REJECTED_ALIAS_LINES = PRELUDE + "SELECT file_name, line_no, line FROM alias_fields WHERE bad_text = ''"

LOAD_AUDIT_BY_FILE = PRELUDE + """
SELECT family, file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS loaded,
       count(*) - count(*) FILTER (WHERE ok) AS dropped
FROM (
  SELECT 'plays' AS family, file_name, ok FROM play_valid
  UNION ALL SELECT 'artists', file_name, reason IS NULL FROM artist_checked
  UNION ALL SELECT 'aliases', file_name, bad_text <> '' FROM alias_fields
) GROUP BY family, file_name
"""

LOADED_ROW_COUNTS = PRELUDE + """
SELECT 'plays' AS "table", count(*) AS "rows" FROM plays
UNION ALL SELECT 'artists', count(*) FROM artists
UNION ALL SELECT 'aliases', count(*) FROM aliases
"""

ALIAS_MAP = PRELUDE + "SELECT bad_id, good_id FROM alias_map"

CANONICAL_PLAYS = PRELUDE + "SELECT user_id, artist_id, play_count FROM canonical"

ALIAS_CONFLICTS = PRELUDE + """
SELECT c.bad_id, c.n_targets, c.n_lines, k.good_id AS winner
FROM (
  SELECT bad_id, count(DISTINCT good_id) AS n_targets, count(*) AS n_lines
  FROM aliases WHERE bad_id <> good_id GROUP BY bad_id HAVING count(DISTINCT good_id) >= 2
) c JOIN kept k ON c.bad_id = k.bad_id
"""

ALIAS_CYCLES = PRELUDE + "SELECT bad_id, next_id FROM alias_map WHERE good_id = bad_id"

UNRESOLVED_ALIAS_CHAINS = PRELUDE + """
SELECT m.bad_id, m.good_id, k.good_id AS next_id
FROM alias_map m JOIN kept k ON m.good_id = k.bad_id
WHERE m.good_id <> m.bad_id
"""

ALIAS_CHAIN_LENGTHS = PRELUDE.replace("WITH\n", "WITH RECURSIVE\n", 1) + """,
walk(start, cur, hops, path) AS (
  SELECT bad_id, good_id, 1, [bad_id] FROM kept
  UNION ALL
  SELECT w.start, k.good_id, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN kept k ON w.cur = k.bad_id
  WHERE NOT list_contains(w.path, w.cur)
),
last_step AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start
)
SELECT l.start AS bad_id,
       CASE WHEN k.bad_id IS NULL THEN l.cur END AS final_id,
       CAST(CASE WHEN k.bad_id IS NULL THEN l.hops END AS INTEGER) AS hops
FROM last_step l LEFT JOIN kept k ON l.cur = k.bad_id
"""

PLAYED_ALIAS_SOURCES = PRELUDE + """
SELECT m.bad_id, m.good_id, count(*) AS play_rows, count(DISTINCT p.user_id) AS users
FROM plays p JOIN alias_map m ON p.artist_id = m.bad_id
GROUP BY m.bad_id, m.good_id
"""

ALIAS_TARGET_NAMES = PRELUDE + """
SELECT m.bad_id, m.good_id, b.name AS bad_name, g.name AS good_name
FROM alias_map m
LEFT JOIN latest_names b ON m.bad_id = b.artist_id
LEFT JOIN latest_names g ON m.good_id = g.artist_id
"""

DUPLICATE_ARTIST_IDS = PRELUDE + """
SELECT artist_id, count(*) AS n_rows, count(DISTINCT name) AS n_names
FROM artists GROUP BY artist_id HAVING count(*) >= 2
"""

LATEST_ARTIST_NAMES = PRELUDE + "SELECT artist_id, name, file_name, line_no FROM latest_names"

ARTIST_CATALOG = PRELUDE + "SELECT DISTINCT artist_id FROM canonical"

ARTIST_POPULARITY = PRELUDE + """
SELECT artist_id, CAST(sum(play_count) AS DOUBLE) AS popularity FROM canonical GROUP BY artist_id
"""

ARTIST_LISTENER_COUNTS = PRELUDE + """
SELECT artist_id, count(DISTINCT user_id) AS listeners, count(*) AS play_rows,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM canonical GROUP BY artist_id
"""

ARTIST_TOTALS = PRELUDE + """
SELECT artist_id, count(*) AS play_rows, CAST(sum(play_count) AS BIGINT) AS total_plays
FROM canonical GROUP BY artist_id
"""

USER_ACTIVITY_SUMMARY = PRELUDE + """
SELECT user_id, count(*) AS play_rows, count(DISTINCT artist_id) AS distinct_artists,
       CAST(sum(play_count) AS BIGINT) AS total_plays
FROM canonical GROUP BY user_id
"""

USER_TOTALS = PRELUDE + """
SELECT user_id, count(*) AS play_rows, CAST(sum(play_count) AS BIGINT) AS total_plays
FROM plays GROUP BY user_id
"""

CANONICAL_PAIR_TOTALS = PRELUDE + """
SELECT user_id, artist_id, count(*) AS "rows", CAST(sum(play_count) AS BIGINT) AS total_plays
FROM canonical GROUP BY user_id, artist_id
"""

UNNAMED_PLAYED_ARTISTS = PRELUDE + """
SELECT c.artist_id, count(*) AS play_rows, CAST(sum(c.play_count) AS BIGINT) AS total_plays
FROM canonical c
WHERE NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = c.artist_id)
GROUP BY c.artist_id
"""

PLAY_COUNT_DISTRIBUTION = PRELUDE + """
SELECT bucket_low, count(*) AS "rows", CAST(sum(play_count) AS BIGINT) AS total_plays
FROM (
  SELECT play_count,
         CASE WHEN play_count <= 0 THEN CAST(0 AS BIGINT)
              ELSE (SELECT max(CAST(1 AS BIGINT) << e) FROM range(0, 31) t(e)
                    WHERE (CAST(1 AS BIGINT) << e) <= p.play_count)
         END AS bucket_low
  FROM plays p
) GROUP BY bucket_low
"""

HEAVY_USERS = PRELUDE + """
SELECT u.user_id, u.play_rows, CAST(u.play_rows AS DOUBLE) / t.n AS share, u.total_plays
FROM (
  SELECT user_id, count(*) AS play_rows, CAST(sum(play_count) AS BIGINT) AS total_plays
  FROM plays GROUP BY user_id
) u, (SELECT count(*) AS n FROM plays) t
WHERE 100 * u.play_rows >= t.n
"""

REPEATED_PLAY_LINES = PRELUDE + """
SELECT user_id, artist_id, play_count, count(*) AS copies
FROM plays GROUP BY user_id, artist_id, play_count HAVING count(*) >= 2
"""

DATASET_SUMMARY = PRELUDE + """
SELECT (SELECT count(*) FROM plays) AS play_rows,
       (SELECT count(DISTINCT user_id) FROM plays) AS users,
       (SELECT count(DISTINCT artist_id) FROM plays) AS raw_artists,
       (SELECT count(DISTINCT artist_id) FROM canonical) AS canonical_artists,
       (SELECT CAST(COALESCE(sum(play_count), 0) AS BIGINT) FROM plays) AS total_plays,
       (SELECT count(*) FROM alias_map) AS alias_entries,
       (SELECT count(*) FROM artists) AS artist_rows,
       (SELECT count(DISTINCT artist_id) FROM artists) AS named_artists
"""

GUEST_HISTORY = PRELUDE + f"SELECT artist_id FROM canonical WHERE user_id = {GUEST_USER}"

GUEST_PLAYED_ARTIST_NAMES = PRELUDE + f"""
SELECT artist_id, name FROM artists
WHERE artist_id IN (SELECT artist_id FROM canonical WHERE user_id = {GUEST_USER})
"""

POSITIVE_PAIRS = PRELUDE + "SELECT user_id, artist_id FROM canonical"

USER_TOP_ARTISTS = PRELUDE + """
SELECT user_id, CAST(position AS INTEGER) AS position, artist_id, total_plays FROM (
  SELECT user_id, artist_id, total_plays,
         row_number() OVER (PARTITION BY user_id ORDER BY total_plays DESC, artist_id) AS position
  FROM (
    SELECT user_id, artist_id, CAST(sum(play_count) AS BIGINT) AS total_plays
    FROM canonical GROUP BY user_id, artist_id
  )
) WHERE position <= 3
"""
