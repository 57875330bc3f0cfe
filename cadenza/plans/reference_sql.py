"""Reference SQL of the named jobs, written for DuckDB over the raw feeds.

Each constant states what one job in :mod:`cadenza.plans.queries` returns,
in plain single-node SQL over views named after the five raw tables. The
test suite runs both and compares; the SQL is deliberately written from the
table rules rather than from the Spark plans (global ``row_number`` for the
keys, correlated ``EXISTS`` and range joins for the lookups).
"""

from __future__ import annotations

# -- shared building blocks (CTEs) ----------------------------------------------

DIM_ARTIST_CTE = """
dim_artist AS (
  SELECT CAST(row_number() OVER (ORDER BY artist_no) AS INTEGER) AS artist_sk,
         printf('ART-%04d', artist_no) AS artist_id,
         artist_name, country, genre, artist_no
  FROM artists
)"""

DIM_TRACK_CTE = """
dim_track AS (
  SELECT CAST(row_number() OVER (ORDER BY t.track_no) AS INTEGER) AS track_sk,
         printf('TRK-%04d', t.track_no) AS track_id,
         t.track_name, a.artist_sk, t.genre, t.duration_seconds, t.album, t.release_date, t.track_no
  FROM tracks t LEFT JOIN dim_artist a ON t.artist_no = a.artist_no
)"""

# Region changes judged against the listener's signup and region (horizon 2025-12-31).
_CHANGES_TEMPLATE = """
keyed_listeners AS (
  SELECT *, CAST(row_number() OVER (ORDER BY user_no) AS INTEGER) AS user_sk FROM listeners
),
change_base AS (
  SELECT c.change_seq, c.user_no, c.change_date, c.region,
         l.signup_date, l.region AS home_region, l.user_no IS NOT NULL AS known
  FROM {changes} c LEFT JOIN listeners l ON c.user_no = l.user_no
),
change_early AS (
  SELECT *,
         CASE WHEN user_no IS NULL OR change_date IS NULL OR region IS NULL THEN 'incomplete'
              WHEN NOT known THEN 'unknown_user'
              WHEN change_date <= signup_date THEN 'not_after_start'
              WHEN change_date > DATE '2025-12-31' THEN 'past_horizon' END AS early
  FROM change_base
),
change_top AS (
  SELECT * FROM change_early WHERE early IS NULL
  QUALIFY change_seq = max(change_seq) OVER (PARTITION BY user_no, change_date)
),
change_judged AS (
  SELECT change_seq, user_no, change_date, region,
         CASE WHEN region IS NOT DISTINCT FROM
                   coalesce(lag(region) OVER (PARTITION BY user_no ORDER BY change_date), home_region)
              THEN 'same_region' ELSE 'applied' END AS outcome
  FROM change_top
),
change_applied AS (
  SELECT change_seq, user_no, change_date, region,
         CAST((SELECT count(*) FROM listeners) + row_number() OVER (ORDER BY change_seq) AS INTEGER) AS new_user_sk
  FROM change_judged WHERE outcome = 'applied'
)"""

_DIM_USER_TEMPLATE = """,
user_versions AS (
  SELECT user_sk, user_no, name, country, region, age, gender, signup_date, signup_date AS valid_from
  FROM keyed_listeners
  UNION ALL
  SELECT a.new_user_sk, a.user_no, l.name, l.country, a.region, l.age, l.gender, l.signup_date, a.change_date
  FROM change_applied a JOIN listeners l ON a.user_no = l.user_no
),
dim_user AS (
  SELECT user_sk, printf('USR-%04d', user_no) AS user_id, name, country, region, age, gender, signup_date,
         valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY user_no ORDER BY valid_from), DATE '9999-12-31') AS valid_to,
         lead(valid_from) OVER (PARTITION BY user_no ORDER BY valid_from) IS NULL AS is_current,
         user_no
  FROM user_versions
)"""


def changes_ctes(changes: str = "region_changes") -> str:
    """CTEs judging the change feed ``changes`` (change_early, change_judged, change_applied)."""
    return _CHANGES_TEMPLATE.format(changes=changes)


def dim_user_ctes(changes: str = "region_changes") -> str:
    """CTEs ending in ``dim_user`` (with ``user_no``), built from the change feed ``changes``."""
    return changes_ctes(changes) + _DIM_USER_TEMPLATE


CHANGES_CTE = changes_ctes()
DIM_USER_CTE = dim_user_ctes()

# Distinct plays (earliest-ingested copy) judged against the dimensions.
_PLAYS_TEMPLATE = """
{p}first_copies AS (
  SELECT *, CAST(played_at AS DATE) AS play_date FROM {plays}
  QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY ingested_at) = 1
),
{p}play_flags AS (
  SELECT p.*,
         (SELECT t.track_sk FROM dim_track t WHERE t.track_no = p.track_no) AS track_sk,
         (SELECT u.user_sk FROM dim_user u
           WHERE u.user_no = p.user_no AND u.valid_from <= p.play_date AND p.play_date < u.valid_to) AS user_sk,
         NOT EXISTS (SELECT 1 FROM listeners l WHERE l.user_no = p.user_no) AS unknown_user,
         NOT EXISTS (SELECT 1 FROM tracks t WHERE t.track_no = p.track_no) AS unknown_track,
         p.play_date > DATE '2025-12-31' AS after_horizon
  FROM {p}first_copies p
),
{p}judged_plays AS (
  SELECT *,
         (NOT unknown_user AND user_sk IS NULL) AS no_version,
         (NOT unknown_track AND user_sk IS NOT NULL AND NOT after_horizon) AS is_fact
  FROM {p}play_flags
),
{p}fact_streams AS (
  SELECT CAST({first_key} + row_number() OVER (ORDER BY play_id) AS BIGINT) AS stream_sk, user_sk, track_sk,
         CAST(year(play_date) * 10000 + month(play_date) * 100 + day(play_date) AS INTEGER) AS date_sk,
         listened_seconds, 1 AS play_count, was_skipped, device_type, play_id
  FROM {p}judged_plays WHERE is_fact
)"""


def plays_ctes(plays: str = "plays", prefix: str = "", first_key: str = "0") -> str:
    """CTEs ``<prefix>judged_plays`` and ``<prefix>fact_streams`` over the plays relation ``plays``.

    Fact keys are ``first_key`` plus the rank of the play id.
    """
    return _PLAYS_TEMPLATE.format(plays=plays, p=prefix, first_key=first_key)


PLAYS_CTE = plays_ctes()

WAREHOUSE_CTES = [DIM_ARTIST_CTE, DIM_TRACK_CTE, DIM_USER_CTE, PLAYS_CTE]


def _with(ctes: list[str], body: str) -> str:
    """``WITH`` the given CTE fragments, then ``body``."""
    return "WITH " + ",".join(c.rstrip() for c in ctes).strip() + "\n" + body.strip() + "\n"


def _calendar(days: int) -> str:
    return f"""
calendar AS (
  SELECT d, CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_sk,
         CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week
  FROM (SELECT DATE '2022-01-01' + CAST(i AS INTEGER) AS d FROM range({days}) r(i))
)"""


# -- dimensions ----------------------------------------------------------------

BUILD_DIM_ARTIST = _with(
    [DIM_ARTIST_CTE], "SELECT artist_sk, artist_id, artist_name, country, genre FROM dim_artist"
)

BUILD_DIM_TRACK = _with(
    [DIM_ARTIST_CTE, DIM_TRACK_CTE],
    """SELECT track_sk, track_id, track_name, artist_sk, genre, duration_seconds, album, release_date
       FROM dim_track""",
)

BUILD_DIM_USER_INITIAL = """
SELECT CAST(row_number() OVER (ORDER BY user_no) AS INTEGER) AS user_sk, printf('USR-%04d', user_no) AS user_id,
       name, country, region, age, gender, signup_date,
       signup_date AS valid_from, DATE '9999-12-31' AS valid_to, TRUE AS is_current
FROM listeners
"""

BUILD_DIM_USER = _with(
    [DIM_USER_CTE],
    """SELECT user_sk, user_id, name, country, region, age, gender, signup_date, valid_from, valid_to, is_current
       FROM dim_user""",
)

REGION_CHANGE_OUTCOMES = _with(
    [CHANGES_CTE],
    """SELECT e.change_seq, e.user_no, coalesce(e.early, j.outcome, 'superseded') AS outcome, a.new_user_sk
       FROM change_early e
       LEFT JOIN change_judged j ON e.change_seq = j.change_seq
       LEFT JOIN change_applied a ON e.change_seq = a.change_seq""",
)

USERS_AS_OF = _with(
    [DIM_USER_CTE],
    """SELECT user_sk, user_id, region, is_current FROM dim_user
       WHERE valid_from <= DATE '2024-06-12' AND DATE '2024-06-12' < valid_to""",
)

ACTIVE_VALIDITY_WINDOWS = _with(
    [DIM_USER_CTE],
    """SELECT user_sk, valid_from, valid_to,
              least(valid_from, least(valid_to, DATE '2023-06-30')) AS active_from,
              least(valid_to, DATE '2023-06-30') AS active_to
       FROM dim_user""",
)

# -- facts ---------------------------------------------------------------------

BUILD_FACT_STREAMS = _with(
    WAREHOUSE_CTES,
    """SELECT stream_sk, user_sk, track_sk, date_sk, listened_seconds, play_count, was_skipped, device_type
       FROM fact_streams""",
)

REJECTED_PLAYS = _with(
    WAREHOUSE_CTES,
    """SELECT play_id, user_no, track_no, play_date, unknown_user, unknown_track, after_horizon, no_version
       FROM judged_plays WHERE NOT is_fact""",
)

PLAY_RECONCILIATION = _with(
    WAREHOUSE_CTES,
    """SELECT (SELECT count(*) FROM plays) AS input_rows,
              count(*) AS distinct_plays,
              count(*) FILTER (WHERE is_fact) AS facts,
              count(*) FILTER (WHERE NOT is_fact) AS rejected,
              count(*) FILTER (WHERE NOT is_fact AND unknown_user) AS unknown_user,
              count(*) FILTER (WHERE NOT is_fact AND unknown_track) AS unknown_track,
              count(*) FILTER (WHERE NOT is_fact AND after_horizon) AS after_horizon,
              count(*) FILTER (WHERE NOT is_fact AND no_version) AS no_version
       FROM judged_plays""",
)

LISTEN_TIME_VIOLATIONS = _with(
    WAREHOUSE_CTES,
    """SELECT f.stream_sk, f.track_sk, f.listened_seconds, t.duration_seconds,
              coalesce(f.listened_seconds < 30, FALSE) AS too_short,
              coalesce(f.listened_seconds > t.duration_seconds, FALSE) AS too_long
       FROM fact_streams f LEFT JOIN dim_track t ON f.track_sk = t.track_sk
       WHERE coalesce(f.listened_seconds < 30, FALSE) OR coalesce(f.listened_seconds > t.duration_seconds, FALSE)""",
)

FACT_DATES_OUTSIDE_CALENDAR = _with(
    [*WAREHOUSE_CTES, _calendar(1460)],
    """SELECT date_sk, count(*) AS facts FROM fact_streams
       WHERE date_sk NOT IN (SELECT date_sk FROM calendar)
       GROUP BY date_sk""",
)

# -- checks on the raw feeds -------------------------------------------------------

SOURCE_KEY_VIOLATIONS = """
SELECT 'artists' AS table_name, artist_no AS key_value, count(*) AS rows FROM artists
  GROUP BY artist_no HAVING artist_no IS NULL OR count(*) > 1
UNION ALL
SELECT 'tracks', track_no, count(*) FROM tracks GROUP BY track_no HAVING track_no IS NULL OR count(*) > 1
UNION ALL
SELECT 'listeners', user_no, count(*) FROM listeners GROUP BY user_no HAVING user_no IS NULL OR count(*) > 1
UNION ALL
SELECT 'region_changes', change_seq, count(*) FROM region_changes
  GROUP BY change_seq HAVING change_seq IS NULL OR count(*) > 1
UNION ALL
SELECT 'plays', play_id, count(*) FROM plays GROUP BY play_id HAVING play_id IS NULL OR count(*) > 1
"""

_GENRES = "'Pop', 'Rock', 'Hip-Hop', 'Electronic', 'Jazz', 'Classical', 'Reggaeton', 'R&B', 'Latin', 'Metal', 'Indie'"
_COUNTRIES = "'MX', 'US', 'CO', 'AR', 'BR', 'ES', 'UK', 'KR', 'NG', 'CA'"
_REGIONS = (
    "'CDMX', 'GDL', 'MTY', 'NYC', 'LAX', 'Miami', 'Bogotá', 'Lima', 'Madrid', 'Buenos Aires', "
    "'Liverpool', 'Manchester'"
)

DOMAIN_VIOLATIONS = f"""
SELECT 'artists' AS table_name, 'genre' AS column_name, genre AS value, count(*) AS rows FROM artists
  WHERE genre NOT IN ({_GENRES}) GROUP BY genre
UNION ALL
SELECT 'artists', 'country', country, count(*) FROM artists WHERE country NOT IN ({_COUNTRIES}) GROUP BY country
UNION ALL
SELECT 'tracks', 'genre', genre, count(*) FROM tracks WHERE genre NOT IN ({_GENRES}) GROUP BY genre
UNION ALL
SELECT 'listeners', 'country', country, count(*) FROM listeners WHERE country NOT IN ({_COUNTRIES}) GROUP BY country
UNION ALL
SELECT 'listeners', 'region', region, count(*) FROM listeners WHERE region NOT IN ({_REGIONS}) GROUP BY region
UNION ALL
SELECT 'listeners', 'gender', gender, count(*) FROM listeners WHERE gender NOT IN ('M', 'F', 'NB') GROUP BY gender
UNION ALL
SELECT 'listeners', 'age', CAST(age AS VARCHAR), count(*) FROM listeners WHERE age < 15 OR age > 55 GROUP BY age
UNION ALL
SELECT 'plays', 'device_type', device_type, count(*) FROM plays
  WHERE device_type NOT IN ('mobile', 'desktop', 'tablet', 'smart_tv') GROUP BY device_type
"""

ORPHAN_KEYS = """
SELECT 'tracks.artist_no' AS reference, artist_no AS key_value, count(*) AS rows FROM tracks
  WHERE artist_no IS NOT NULL AND artist_no NOT IN (SELECT artist_no FROM artists) GROUP BY artist_no
UNION ALL
SELECT 'region_changes.user_no', user_no, count(*) FROM region_changes
  WHERE user_no IS NOT NULL AND user_no NOT IN (SELECT user_no FROM listeners) GROUP BY user_no
UNION ALL
SELECT 'plays.user_no', user_no, count(*) FROM plays
  WHERE user_no IS NOT NULL AND user_no NOT IN (SELECT user_no FROM listeners) GROUP BY user_no
UNION ALL
SELECT 'plays.track_no', track_no, count(*) FROM plays
  WHERE track_no IS NOT NULL AND track_no NOT IN (SELECT track_no FROM tracks) GROUP BY track_no
"""

# -- reports -----------------------------------------------------------------------

_HOURS = "round(CAST(seconds AS DOUBLE) / 3600 * 100) / 100"


def _weekly_report(current_only: bool) -> str:
    user_filter = "AND u.is_current" if current_only else ""
    week_days = """
week_days AS (
  SELECT date_sk FROM calendar
  WHERE week = weekofyear(DATE '2024-06-12') AND year = year(DATE '2024-06-12')
)"""
    sums = f"""
sums AS (
  SELECT a.artist_name, u.region, sum(f.listened_seconds) AS seconds
  FROM fact_streams f
  JOIN dim_track t ON f.track_sk = t.track_sk
  JOIN dim_artist a ON t.artist_sk = a.artist_sk
  JOIN dim_user u ON f.user_sk = u.user_sk {user_filter}
  WHERE f.date_sk IN (SELECT date_sk FROM week_days)
  GROUP BY a.artist_name, u.region
)"""
    ranked = """
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY region ORDER BY seconds DESC NULLS LAST) AS ranking FROM sums
)"""
    return _with(
        [*WAREHOUSE_CTES, _calendar(1461), week_days, sums, ranked],
        f"""SELECT artist_name, region, {_HOURS} AS total_hours, CAST(ranking AS BIGINT) AS ranking
            FROM ranked WHERE ranking <= 10
            ORDER BY region, ranking""",
    )


TOP_ARTISTS_BY_HOURS = _weekly_report(current_only=True)
TOP_ARTISTS_BY_PLAY_REGION = _weekly_report(current_only=False)

TOP_ARTISTS_WEEKLY_HISTORY = _with(
    [
        *WAREHOUSE_CTES,
        _calendar(1461),
        """
sums AS (
  SELECT c.year, c.week, a.artist_name, u.region, sum(f.listened_seconds) AS seconds
  FROM fact_streams f
  JOIN calendar c ON f.date_sk = c.date_sk
  JOIN dim_track t ON f.track_sk = t.track_sk
  JOIN dim_artist a ON t.artist_sk = a.artist_sk
  JOIN dim_user u ON f.user_sk = u.user_sk AND u.is_current
  GROUP BY c.year, c.week, a.artist_name, u.region
)""",
        """
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY year, week, region ORDER BY seconds DESC NULLS LAST) AS ranking
  FROM sums
)""",
    ],
    f"""SELECT year, week, artist_name, region, {_HOURS} AS total_hours, CAST(ranking AS BIGINT) AS ranking
FROM ranked WHERE ranking <= 10
ORDER BY year, week, region, ranking""",
)


# Type-2 invariants of the dimension as built; overlaps by brute force (a self-join).
SCD2_INTEGRITY = _with(
    [DIM_USER_CTE],
    """
SELECT user_id, 'current_count' AS rule FROM dim_user GROUP BY user_id
  HAVING count(*) FILTER (WHERE is_current) <> 1
UNION ALL
SELECT DISTINCT a.user_id, 'overlap' FROM dim_user a JOIN dim_user b
  ON a.user_id = b.user_id AND a.user_sk < b.user_sk AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
UNION ALL
SELECT DISTINCT user_id, 'gap' FROM (
  SELECT user_id, valid_to,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, valid_to, user_sk) AS next_from
  FROM dim_user) WHERE next_from > valid_to
UNION ALL
SELECT DISTINCT user_id, 'bad_interval' FROM dim_user WHERE valid_from >= valid_to
""",
)

# -- stored warehouse and incremental loads ------------------------------------------

REFRESH_WAREHOUSE = _with(
    WAREHOUSE_CTES,
    """
SELECT 'dim_date' AS table_name, CAST(1461 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_artist', count(*) FROM dim_artist
UNION ALL SELECT 'dim_track', count(*) FROM dim_track
UNION ALL SELECT 'dim_user', count(*) FROM dim_user
UNION ALL SELECT 'fact_streams', count(*) FROM fact_streams
UNION ALL SELECT 'rejected_plays', count(*) FROM judged_plays WHERE NOT is_fact
UNION ALL SELECT 'dim_user_changes', count(*) - count(DISTINCT user_id) FROM dim_user
""",
)

# The dimension stored from changes recorded before 2025-01-01, merged with the later ones.
_MERGE_CTES = [
    "\nearly_changes AS (SELECT * FROM region_changes WHERE recorded_at < TIMESTAMP '2025-01-01 00:00:00')",
    "\nlate_changes AS (SELECT * FROM region_changes WHERE recorded_at >= TIMESTAMP '2025-01-01 00:00:00')",
    dim_user_ctes("early_changes"),
    """
stored_current AS (SELECT * FROM dim_user WHERE is_current),
batch_base AS (
  SELECT c.change_seq, c.user_no, c.change_date, c.region, s.valid_from AS anchor_from,
         s.region AS anchor_region, s.user_no IS NOT NULL AS known
  FROM late_changes c LEFT JOIN stored_current s ON c.user_no = s.user_no
),
batch_top AS (
  SELECT * FROM batch_base
  WHERE user_no IS NOT NULL AND change_date IS NOT NULL AND region IS NOT NULL AND known
    AND change_date > anchor_from AND change_date <= DATE '2025-12-31'
  QUALIFY change_seq = max(change_seq) OVER (PARTITION BY user_no, change_date)
),
batch_applied AS (
  SELECT *, CAST((SELECT max(user_sk) FROM dim_user) + row_number() OVER (ORDER BY change_seq) AS INTEGER) AS new_user_sk
  FROM batch_top
  QUALIFY NOT (region IS NOT DISTINCT FROM
               coalesce(lag(region) OVER (PARTITION BY user_no ORDER BY change_date), anchor_region))
),
first_change AS (SELECT user_no, min(change_date) AS closes_on FROM batch_applied GROUP BY user_no),
merged_dim_user AS (
  SELECT u.user_sk, u.user_id, u.name, u.country, u.region, u.age, u.gender, u.signup_date, u.valid_from,
         CASE WHEN u.is_current AND f.closes_on IS NOT NULL THEN f.closes_on ELSE u.valid_to END AS valid_to,
         CASE WHEN u.is_current AND f.closes_on IS NOT NULL THEN FALSE ELSE u.is_current END AS is_current,
         u.user_no
  FROM dim_user u LEFT JOIN first_change f ON u.user_no = f.user_no
  UNION ALL
  SELECT a.new_user_sk, s.user_id, s.name, s.country, a.region, s.age, s.gender, s.signup_date, a.change_date,
         coalesce(lead(a.change_date) OVER (PARTITION BY a.user_no ORDER BY a.change_date), DATE '9999-12-31'),
         lead(a.change_date) OVER (PARTITION BY a.user_no ORDER BY a.change_date) IS NULL,
         a.user_no
  FROM batch_applied a JOIN stored_current s ON a.user_no = s.user_no
)""",
]

APPLY_REGION_CHANGES = _with(
    _MERGE_CTES,
    """SELECT user_sk, user_id, name, country, region, age, gender, signup_date, valid_from, valid_to, is_current
       FROM merged_dim_user""",
)

# Facts built with the stored (older) dimension, re-keyed to the merged one.
REPOINT_FACTS_AFTER_CHANGES = _with(
    [*_MERGE_CTES, DIM_ARTIST_CTE, DIM_TRACK_CTE, PLAYS_CTE],
    """
SELECT f.stream_sk,
       coalesce((SELECT m.user_sk FROM merged_dim_user m
                  WHERE m.user_no = (SELECT o.user_no FROM dim_user o WHERE o.user_sk = f.user_sk)
                    AND m.valid_from <= f.fact_date AND f.fact_date < m.valid_to), f.user_sk) AS user_sk,
       f.track_sk, f.date_sk, f.listened_seconds, f.play_count, f.was_skipped, f.device_type
FROM (SELECT *, make_date(date_sk // 10000, (date_sk // 100) % 100, date_sk % 100) AS fact_date
      FROM fact_streams) f
""",
)

# Facts stored from plays ingested before 2025-07-01, then the later plays appended.
LOAD_NEW_PLAYS = _with(
    [
        DIM_ARTIST_CTE,
        DIM_TRACK_CTE,
        DIM_USER_CTE,
        "\nearly_plays AS (SELECT * FROM plays WHERE ingested_at < TIMESTAMP '2025-07-01 00:00:00')",
        plays_ctes("early_plays", "stored_"),
        """
batch_plays AS (
  SELECT * FROM plays
  WHERE ingested_at >= TIMESTAMP '2025-07-01 00:00:00'
    AND play_id NOT IN (SELECT play_id FROM stored_judged_plays)
)""",
        plays_ctes("batch_plays", "new_", "(SELECT coalesce(max(stream_sk), 0) FROM stored_fact_streams)"),
    ],
    """
SELECT stream_sk, user_sk, track_sk, date_sk, listened_seconds, play_count, was_skipped, device_type
FROM stored_fact_streams
UNION ALL
SELECT stream_sk, user_sk, track_sk, date_sk, listened_seconds, play_count, was_skipped, device_type
FROM new_fact_streams
""",
)


LISTENING_BY_QUARTER = _with(
    [*WAREHOUSE_CTES, _calendar(1461)],
    """
SELECT c.year, CAST(quarter(c.d) AS INTEGER) AS quarter, t.genre, u.country,
       CAST(count(*) AS BIGINT) AS plays, count(DISTINCT u.user_id) AS listeners,
       CAST(sum(f.listened_seconds) AS BIGINT) AS seconds,
       avg(CASE WHEN f.was_skipped THEN 1.0 WHEN NOT f.was_skipped THEN 0.0 END) AS skip_share
FROM fact_streams f JOIN calendar c USING (date_sk) JOIN dim_track t USING (track_sk) JOIN dim_user u USING (user_sk)
GROUP BY ALL
""",
)

# Every cohort with every month up to 2025-12; the active ones are looked up month by month.
SIGNUP_COHORT_RETENTION = _with(
    [
        *WAREHOUSE_CTES,
        """
cohorts AS (
  SELECT date_trunc('month', signup_date)::DATE AS cohort_month, count(*) AS listeners
  FROM listeners WHERE signup_date < DATE '2026-01-01' GROUP BY 1
),
active_months AS (
  SELECT DISTINCT date_trunc('month', u.signup_date)::DATE AS cohort_month, u.user_id,
         (f.date_sk // 10000) * 12 + (f.date_sk // 100) % 100 AS month_no
  FROM fact_streams f JOIN dim_user u USING (user_sk)
)""",
    ],
    """
SELECT c.cohort_month, CAST(m.i AS INTEGER) AS months_since_signup, c.listeners, count(a.user_id) AS active,
       count(a.user_id) / c.listeners AS retention
FROM cohorts c JOIN range(0, 2000) m(i) ON year(c.cohort_month) * 12 + month(c.cohort_month) + m.i <= 2025 * 12 + 12
LEFT JOIN active_months a
  ON a.cohort_month = c.cohort_month AND a.month_no = year(c.cohort_month) * 12 + month(c.cohort_month) + m.i
GROUP BY c.cohort_month, m.i, c.listeners
""",
)


# Listeners and tracks of 2025 arrive after the plays: what the first load could not make a fact.
RELEASE_REJECTED_PLAYS = _with(
    WAREHOUSE_CTES,
    """
SELECT j.play_id, j.is_fact AS released,
       CASE WHEN j.is_fact THEN u.user_id END AS user_id,
       CASE WHEN j.is_fact THEN u.valid_from END AS valid_from,
       CASE WHEN j.is_fact THEN t.track_id END AS track_id
FROM judged_plays j
LEFT JOIN dim_user u ON u.user_sk = j.user_sk
LEFT JOIN dim_track t ON t.track_sk = j.track_sk
WHERE NOT j.is_fact OR u.signup_date >= DATE '2025-01-01' OR coalesce(t.release_date >= DATE '2025-01-01', false)
""",
)


# However the feeds arrive, the facts are those of all tables together.
STREAM_WAREHOUSE = _with(
    WAREHOUSE_CTES,
    """
SELECT f.play_id, u.user_id, u.valid_from, u.region, t.track_id, a.artist_id, f.date_sk, f.listened_seconds, f.was_skipped, f.device_type
FROM fact_streams f JOIN dim_user u USING (user_sk) JOIN dim_track t USING (track_sk)
LEFT JOIN (SELECT artist_sk, printf('ART-%04d', artist_no) AS artist_id FROM dim_artist) a ON a.artist_sk = t.artist_sk
""",
)

# A play opens a session unless the listener's play before it started less than half an hour earlier.
LISTENING_SESSIONS = _with(
    [
        *WAREHOUSE_CTES,
        """
opened AS (
  SELECT *, coalesce(played_at - lag(played_at) OVER w >= INTERVAL 30 MINUTES, TRUE) AS opens
  FROM judged_plays WHERE is_fact
  WINDOW w AS (PARTITION BY user_no ORDER BY played_at, play_id)
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_no ORDER BY played_at, play_id) AS session FROM opened
)""",
    ],
    """
SELECT printf('USR-%04d', user_no) AS user_id, min(played_at) AS started_at, max(played_at) AS last_played_at,
       count(*) AS plays, count(*) FILTER (WHERE was_skipped) AS skipped, CAST(sum(listened_seconds) AS BIGINT) AS seconds
FROM numbered GROUP BY user_no, session
""",
)

_ARTIST_DAYS = """
artist_days AS (
  SELECT DISTINCT printf('ART-%04d', a.artist_no) AS artist_id, j.user_no, j.play_date
  FROM judged_plays j JOIN dim_track t USING (track_sk) JOIN dim_artist a ON a.artist_sk = t.artist_sk WHERE j.is_fact
)"""

# Every day looks back over its own 28 days.
ARTIST_MONTHLY_LISTENERS = _with(
    [*WAREHOUSE_CTES, _calendar(1461), _ARTIST_DAYS],
    """
SELECT p.artist_id, c.d AS day, count(DISTINCT p.user_no) AS listeners
FROM artist_days p JOIN calendar c ON c.d BETWEEN p.play_date AND p.play_date + 27
GROUP BY ALL
""",
)

# Exact, as the sketches are up to 4,096 listeners.
ARTIST_LISTENERS_BY_QUARTER = _with(
    [*WAREHOUSE_CTES, _calendar(1461), _ARTIST_DAYS],
    """
SELECT p.artist_id, c.year, CAST(quarter(c.d) AS INTEGER) AS quarter, count(DISTINCT p.user_no) AS listeners
FROM artist_days p JOIN calendar c ON c.d = p.play_date GROUP BY ALL
""",
)

# Table, its rows, and its columns in order with their types; a star marks the key, an exclamation mark what is required.
_DICTIONARY = [
    ("dim_date", "calendar", "date_sk* INT, full_date DATE, day INT, month INT, month_name STRING, quarter INT, year INT, week INT, day_of_week STRING, is_weekend BOOLEAN, is_holiday BOOLEAN"),
    ("dim_artist", "dim_artist", "artist_sk* INT, artist_id STRING, artist_name STRING, country STRING, genre STRING"),
    ("dim_track", "dim_track", "track_sk* INT, track_id STRING, track_name STRING, artist_sk INT, genre STRING, duration_seconds INT, album STRING, release_date DATE"),
    ("dim_user", "dim_user", "user_sk* INT, user_id STRING, name STRING, country STRING, region STRING, age INT, gender STRING, signup_date DATE, valid_from! DATE, valid_to! DATE, is_current! BOOLEAN"),
    ("fact_streams", "fact_streams", "stream_sk* BIGINT, user_sk INT, track_sk INT, date_sk INT, listened_seconds INT, play_count INT, was_skipped BOOLEAN, device_type STRING"),
]


def _described(table: str, rows: str, columns: str) -> str:
    parts = []
    for position, (column, kind) in enumerate((c.split() for c in columns.split(", ")), 1):
        name = column.rstrip("*!")
        default = {"valid_to": "'9999-12-31'", "is_current": "'true'"}.get(name, "NULL")
        nulls = "0" if rows == "calendar" else f"count(*) - count({name})"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{kind}' AS data_type, {'*' in column} AS is_key,"
            f" {column != name} AS required, {default} AS default_value, count(*) AS row_count, CAST({nulls} AS BIGINT) AS null_rows FROM {rows}"
        )
    return "\nUNION ALL ".join(parts)


CATALOG_WAREHOUSE = _with([*WAREHOUSE_CTES, _calendar(1461)], "\nUNION ALL ".join(_described(*t) for t in _DICTIONARY))


def _spelling(column: str) -> str:
    return f"lower(strip_accents(regexp_replace({column}, '[\\s\\p{{Z}}_-]', '', 'g')))"


def _mapping(table: str, column: str, codes: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
       (SELECT code FROM (SELECT unnest([{codes}]) AS code) WHERE {_spelling("code")} = {_spelling(column)}) AS standard_value,
       count(*) AS rows
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
"""


STANDARDIZE_CODES = "UNION ALL".join(
    [
        _mapping("artists", "genre", _GENRES),
        _mapping("artists", "country", _COUNTRIES),
        _mapping("tracks", "genre", _GENRES),
        _mapping("listeners", "country", _COUNTRIES),
        _mapping("listeners", "region", _REGIONS),
        _mapping("listeners", "gender", "'M', 'F', 'NB'"),
        _mapping("region_changes", "region", _REGIONS),
        _mapping("plays", "device_type", "'mobile', 'desktop', 'tablet', 'smart_tv'"),
    ]
)


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named artists, tracks, listeners, region_changes, plays."""
    return {
        "build_dim_artist": BUILD_DIM_ARTIST,
        "build_dim_track": BUILD_DIM_TRACK,
        "build_dim_user_initial": BUILD_DIM_USER_INITIAL,
        "build_dim_user": BUILD_DIM_USER,
        "region_change_outcomes": REGION_CHANGE_OUTCOMES,
        "users_as_of": USERS_AS_OF,
        "active_validity_windows": ACTIVE_VALIDITY_WINDOWS,
        "build_fact_streams": BUILD_FACT_STREAMS,
        "play_reconciliation": PLAY_RECONCILIATION,
        "listen_time_violations": LISTEN_TIME_VIOLATIONS,
        "fact_dates_outside_calendar": FACT_DATES_OUTSIDE_CALENDAR,
        "source_key_violations": SOURCE_KEY_VIOLATIONS,
        "domain_violations": DOMAIN_VIOLATIONS,
        "orphan_keys": ORPHAN_KEYS,
        "top_artists_by_hours": TOP_ARTISTS_BY_HOURS,
        "top_artists_by_play_region": TOP_ARTISTS_BY_PLAY_REGION,
        "top_artists_weekly_history": TOP_ARTISTS_WEEKLY_HISTORY,
        "signup_cohort_retention": SIGNUP_COHORT_RETENTION,
        "scd2_integrity": SCD2_INTEGRITY,
        "standardize_codes": STANDARDIZE_CODES,
        "listening_sessions": LISTENING_SESSIONS,
        "catalog_warehouse": CATALOG_WAREHOUSE,
    }
