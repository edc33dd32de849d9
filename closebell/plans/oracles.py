"""DuckDB SQL stating the results of some folder jobs, over views named after
the Parquet tables (``news_feed``, ``market_closures``, ``events``). Tests run
these in DuckDB and compare them with the Spark jobs of the same name.

The SQL is written to be independent of DuckDB's session time zone.
"""

# The feed as delivered.
FEED_SCAN_SQL = "SELECT date, text, extra_fields FROM news_feed"

# All feed rows; null for an empty feed.
FEED_ROW_COUNT_SQL = "SELECT CAST(NULLIF(count(*), 0) AS BIGINT) AS row_count FROM news_feed"

# Classifier-ready text: the 29 white-space characters collapsed to one space,
# ends trimmed, cut to 4,000 code points.
TEXT_NORMALIZE_SQL = r"""
SELECT text,
       substr(regexp_replace(regexp_replace(coalesce(text, ''),
                                            '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'),
                             '^ | $', '', 'g'), 1, 4000) AS clean_text
FROM news_feed
"""

_XNYS_CALENDAR = """
days AS (
  SELECT CAST(g.d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2009-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) AS g(d)),
closed AS (
  SELECT DISTINCT closure_date FROM market_closures
  WHERE exchange = 'XNYS' AND kind IN ('holiday', 'unscheduled')),
marked AS (
  SELECT date, (isodow(date) < 6 AND date NOT IN (SELECT closure_date FROM closed)) AS is_session
  FROM days),
calendar AS (
  SELECT date, is_session,
         min(CASE WHEN is_session THEN date END)
           OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_session
  FROM marked)
"""

# XNYS day calendar, 2009-2027, from the closure table.
TRADING_CALENDAR_SQL = f"""
WITH {_XNYS_CALENDAR}
SELECT date, is_session, next_session FROM calendar ORDER BY date
"""

# Daily features of the events table: ts as a UTC instant, event_type as the
# source, value as the score; 16:00 New York cutoff, next XNYS session,
# full-history z-score per source (0.0 for a null score or source, or a
# constant or single-row source), trimmed to 2010-2025.
EVENTS_DAILY_SENTIMENT_SQL = f"""
WITH {_XNYS_CALENDAR},
ev AS (
  SELECT CAST(timezone('America/New_York', timezone('UTC', ts)) + INTERVAL 8 HOUR AS DATE) AS cutoff_date,
         event_type AS source, CAST(value AS DOUBLE) AS score
  FROM events WHERE ts IS NOT NULL),
with_session AS (
  SELECT ev.source, ev.score, c.next_session AS session
  FROM ev LEFT JOIN calendar c ON c.date = ev.cutoff_date),
kept AS (SELECT * FROM with_session WHERE session IS NOT NULL),
stats AS (SELECT source, avg(score) AS m, stddev_samp(score) AS sd FROM kept GROUP BY source),
z AS (
  SELECT k.session,
         coalesce(CASE WHEN s.sd > 0 THEN (k.score - s.m) / s.sd END, 0.0) AS z
  FROM kept k LEFT JOIN stats s ON k.source = s.source)
SELECT session, CAST(count(*) AS BIGINT) AS news_count, avg(z) AS sent_mean,
       coalesce(stddev_samp(z), 0.0) AS sent_std, sum(z) AS sent_sum
FROM z
WHERE session BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
GROUP BY session
ORDER BY session
"""

# Event time of every feed row: a truthy date_trading (JSON string) alone is
# parsed, a truthy non-string gives null; otherwise date is parsed. Accepted
# forms as in the Spark job; the result is the UTC wall clock.
_FEED_EVENT_TIME = r"""
f AS (
  SELECT date, text, extra_fields,
         CASE WHEN json_valid(extra_fields) AND json_type(extra_fields) = 'OBJECT'
                   AND regexp_matches(extra_fields, '\}[ \t\n\r]*$') THEN extra_fields END AS j
  FROM news_feed),
t AS (
  SELECT date, text, extra_fields,
         json_type(j, '$.date_trading') AS dt_type,
         json_extract(j, '$.date_trading') AS dt_json,
         json_extract_string(j, '$.date_trading') AS dt_str
  FROM f),
c AS (
  SELECT date, text, extra_fields,
    CASE
      WHEN dt_type IS NULL OR dt_type = 'NULL' THEN date
      WHEN dt_type = 'VARCHAR' AND dt_str = '' THEN date
      WHEN dt_type = 'BOOLEAN' AND dt_str = 'false' THEN date
      WHEN dt_type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT') AND TRY_CAST(dt_str AS DOUBLE) = 0 THEN date
      WHEN dt_type = 'ARRAY' AND json_array_length(dt_json) = 0 THEN date
      WHEN dt_type = 'OBJECT' AND len(json_keys(dt_json)) = 0 THEN date
      WHEN dt_type = 'VARCHAR' THEN dt_str
    END AS s
  FROM t),
p AS (
  SELECT date, text, extra_fields, s,
         regexp_extract(s, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:?\d{2})?$',
                        ['day', 'clock', 'frac', 'zone']) AS m
  FROM c),
timed AS (
SELECT date, text, extra_fields,
  CASE
    WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN try_strptime(s, '%Y-%m-%d')
    WHEN regexp_full_match(s, '\d{4}/\d{2}/\d{2}') THEN try_strptime(s, '%Y/%m/%d')
    WHEN regexp_full_match(s, '[A-Za-z]{3} \d{1,2}, \d{4}') THEN try_strptime(s, '%b %-d, %Y')
    WHEN m.day <> '' THEN timezone('UTC', TRY_CAST(
      m.day || ' ' || m.clock || '.' || rpad(substr(m.frac, 1, 6), 6, '0') ||
      CASE WHEN m.zone IN ('', 'Z') THEN '+00:00'
           WHEN length(m.zone) = 5 THEN substr(m.zone, 1, 3) || ':' || substr(m.zone, 4, 2)
           ELSE m.zone END
      AS TIMESTAMPTZ))
  END AS event_time_utc
FROM p),
stored AS (
  SELECT * FROM timed
  WHERE event_time_utc BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59')
"""

EVENT_TIME_RESOLVE_SQL = f"""
WITH {_FEED_EVENT_TIME}
SELECT date, extra_fields, event_time_utc FROM timed
"""

# Feed rows whose event time resolves.
VALID_TIME_FILTER_SQL = f"""
WITH {_FEED_EVENT_TIME}
SELECT date, text, extra_fields, event_time_utc FROM timed WHERE event_time_utc IS NOT NULL
"""

# Feed rows whose event time lies in 2010-01-01 00:00:00 to 2025-12-31 23:59:59 UTC.
EVENT_RANGE_FILTER_SQL = f"""
WITH {_FEED_EVENT_TIME}
SELECT date, text, extra_fields, event_time_utc FROM stored
"""

# Stored rows with the New York date whose session they can still inform
# (16:00 close: adding 8 hours rolls 16:00 onwards to the next date).
SESSION_CUTOFF_SQL = f"""
WITH {_FEED_EVENT_TIME}
SELECT event_time_utc,
       CAST(timezone('America/New_York', timezone('UTC', event_time_utc)) + INTERVAL 8 HOUR AS DATE) AS cutoff_date
FROM stored
"""

# Row count and UTC date span of the stored rows.
TOTAL_SUMMARY_SQL = f"""
WITH {_FEED_EVENT_TIME}
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(min(event_time_utc) AS DATE) AS earliest_date,
       CAST(max(event_time_utc) AS DATE) AS latest_date
FROM stored
"""


def _last_json_string(key: str) -> str:
    """The decoded string of the last top-level `key` of the metadata object
    `j` (null when absent or not a JSON string). The metadata is flat, and a
    quoted key cannot match inside a JSON string, where quotes are escaped."""
    fragment = (
        f"""regexp_extract_all(j, '"{key}"\\s*:\\s*("(?:[^"\\\\]|\\\\.)*"|[^,}}\\]\\s]+)', 1)[-1]"""
    )
    return f"CASE WHEN starts_with({fragment}, '\"') THEN json_extract_string({fragment}, '$') END"


def _strip_blank(expr: str) -> str:
    ws = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
    return f"NULLIF(regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g'), '')"


_SOURCE_KEYS = ("publisher", "publication", "source", "source_norm", "outlet", "source_domain", "news_outlet", "dataset")

# news_raw rows without the key: stored rows with clean text, source and subset.
_RAW_ROWS = (
    _FEED_EVENT_TIME
    + r""",
raw AS (
  SELECT event_time_utc, text AS raw_text,
         substr(regexp_replace(regexp_replace(coalesce(text, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'),
                               '^ | $', '', 'g'), 1, 4000) AS text,
         coalesce("""
    + ", ".join(_strip_blank(_last_json_string(k)) for k in _SOURCE_KEYS)
    + r""", 'unknown') AS source,
         coalesce("""
    + _strip_blank(_last_json_string("dataset"))
    + r""", 'unknown') AS subset
  FROM (SELECT *, CASE WHEN json_valid(extra_fields) AND json_type(extra_fields) = 'OBJECT'
                            AND regexp_matches(extra_fields, '\}[ \t\n\r]*$') THEN extra_fields END AS j
        FROM stored))
"""
)

# Source and subset of every feed row.
SOURCE_RESOLVE_SQL = (
    r"""
WITH m AS (
  SELECT extra_fields, CASE WHEN json_valid(extra_fields) AND json_type(extra_fields) = 'OBJECT'
                             AND regexp_matches(extra_fields, '\}[ \t\n\r]*$') THEN extra_fields END AS j
  FROM news_feed)
SELECT extra_fields, coalesce("""
    + ", ".join(_strip_blank(_last_json_string(k)) for k in _SOURCE_KEYS)
    + """, 'unknown') AS source
FROM m
"""
)


_REGULAR_SESSION = """
with_session AS (
  SELECT s.source, s.score, c.next_session AS session
  FROM scored s JOIN calendar c
    ON c.date = CAST(timezone('America/New_York', timezone('UTC', s.event_time_utc)) + INTERVAL 8 HOUR AS DATE)
  WHERE c.next_session IS NOT NULL)"""

# Each local date closes at its early-close time if it has one, else 16:00.
_EARLY_CLOSE_SESSION = """
early AS (
  SELECT closure_date, min(CAST(local_close AS TIME)) AS close_t FROM market_closures
  WHERE exchange = 'XNYS' AND kind = 'early_close' AND local_close IS NOT NULL GROUP BY closure_date),
local AS (
  SELECT source, score, timezone('America/New_York', timezone('UTC', event_time_utc)) AS local_ts,
         CAST(timezone('America/New_York', timezone('UTC', event_time_utc)) AS DATE) AS local_day
  FROM scored),
with_session AS (
  SELECT l.source, l.score, c.next_session AS session
  FROM local l LEFT JOIN early e ON e.closure_date = l.local_day
  JOIN calendar c ON c.date = CASE WHEN l.local_ts >= l.local_day + coalesce(e.close_t, TIME '16:00')
                                   THEN l.local_day + 1 ELSE l.local_day END
  WHERE c.next_session IS NOT NULL)"""


def _scored_chain(early_close: bool = False) -> str:
    """CTEs down to `with_session` (source, score, session) and `z` (session, z)."""
    from closebell.functions.keywords import keyword_pattern

    pattern = keyword_pattern().replace("'", "''")
    return f"""{_XNYS_CALENDAR},
{_RAW_ROWS},
relevant AS (
  SELECT * FROM raw
  WHERE subset <> 'nyt_articles_2000_present' OR regexp_matches(lower(text), '{pattern}')),
counted AS (
  SELECT event_time_utc, source, string_split_regex(lower(text), '[^\\p{{L}}\\p{{N}}_]+') AS words
  FROM relevant),
labelled AS (
  SELECT event_time_utc, source,
         len(list_filter(words, lambda w: w IN ('gains', 'surge', 'beat'))) AS p,
         len(list_filter(words, lambda w: w IN ('losses', 'plunge', 'slump'))) AS n
  FROM counted),
scored AS (
  SELECT event_time_utc, source,
         CASE WHEN p > n THEN (greatest(p, n) + 1) / (p + n + 2)
              WHEN n > p THEN -((greatest(p, n) + 1) / (p + n + 2))
              ELSE 0.0 END AS score
  FROM labelled),{_EARLY_CLOSE_SESSION if early_close else _REGULAR_SESSION},
stats AS (SELECT source, avg(score) AS m, stddev_samp(score) AS sd FROM with_session GROUP BY source),
z AS (
  SELECT w.session, coalesce(CASE WHEN s.sd > 0 THEN (w.score - s.m) / s.sd END, 0.0) AS z
  FROM with_session w JOIN stats s ON w.source = s.source),
features AS (
  SELECT session, CAST(count(*) AS BIGINT) AS news_count, avg(z) AS sent_mean,
         coalesce(stddev_samp(z), 0.0) AS sent_std, sum(z) AS sent_sum
  FROM z GROUP BY session),
daily AS (SELECT * FROM features WHERE session BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'),
in_range AS (
  SELECT date AS session FROM calendar
  WHERE is_session AND date BETWEEN DATE '2010-01-01' AND DATE '2025-12-31')"""


def _daily_sentiment_sql() -> str:
    return f"""
WITH {_scored_chain()}
SELECT * FROM daily ORDER BY session
"""


# Daily features of the lexicon-scored relevant rows: sessions from the 16:00
# cutoff and the closure calendar, full-history z-score per source, trimmed.
DAILY_SENTIMENT_SQL = _daily_sentiment_sql()

# Subset of every feed row: the last top-level `dataset` string, trimmed.
SUBSET_RESOLVE_SQL = (
    r"""
WITH m AS (
  SELECT extra_fields, CASE WHEN json_valid(extra_fields) AND json_type(extra_fields) = 'OBJECT'
                             AND regexp_matches(extra_fields, '\}[ \t\n\r]*$') THEN extra_fields END AS j
  FROM news_feed)
SELECT extra_fields, coalesce("""
    + _strip_blank(_last_json_string("dataset"))
    + """, 'unknown') AS subset
FROM m
"""
)

# Per subset of the stored rows: count, UTC date span, distinct UTC years.
SUBSET_SUMMARY_SQL = f"""
WITH {_RAW_ROWS}
SELECT subset, CAST(count(*) AS BIGINT) AS row_count,
       CAST(min(event_time_utc) AS DATE) AS earliest_date,
       CAST(max(event_time_utc) AS DATE) AS latest_date,
       CAST(count(DISTINCT year(event_time_utc)) AS BIGINT) AS num_years
FROM raw GROUP BY subset ORDER BY subset
"""


def _relevant_rows_sql() -> str:
    from closebell.functions.keywords import keyword_pattern

    pattern = keyword_pattern().replace("'", "''")
    return f"""{_RAW_ROWS},
relevant AS (
  SELECT * FROM raw
  WHERE subset <> 'nyt_articles_2000_present' OR regexp_matches(lower(text), '{pattern}'))
"""


# Relevant stored rows per UTC day and subset.
DAILY_COVERAGE_SQL = f"""
WITH {_relevant_rows_sql()}
SELECT CAST(event_time_utc AS DATE) AS day, subset, CAST(count(*) AS BIGINT) AS n
FROM relevant GROUP BY day, subset ORDER BY day, subset
"""

# Weekly coverage, Monday-to-Sunday weeks labelled by their Sunday, gaps filled.
WEEKLY_COVERAGE_SQL = f"""
WITH {_relevant_rows_sql()},
daily AS (SELECT CAST(event_time_utc AS DATE) AS day, subset FROM relevant),
weekly AS (
  SELECT CAST(date_trunc('week', day) AS DATE) + 6 AS week,
         CAST(count(*) FILTER (WHERE subset = 'sp500_daily_headlines') AS BIGINT) AS sp500_daily_headlines,
         CAST(count(*) FILTER (WHERE subset = 'nyt_articles_2000_present') AS BIGINT) AS nyt_articles_2000_present,
         CAST(count(*) FILTER (WHERE subset = 'reddit_finance_sp500') AS BIGINT) AS reddit_finance_sp500
  FROM daily GROUP BY week),
spine AS (
  SELECT CAST(g.w AS DATE) AS week
  FROM (SELECT min(week) AS lo, max(week) AS hi FROM weekly) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 7 DAY) AS g(w))
SELECT s.week,
       coalesce(w.sp500_daily_headlines, 0) AS sp500_daily_headlines,
       coalesce(w.nyt_articles_2000_present, 0) AS nyt_articles_2000_present,
       coalesce(w.reddit_finance_sp500, 0) AS reddit_finance_sp500
FROM spine s LEFT JOIN weekly w ON s.week = w.week
ORDER BY s.week
"""


# Per-session features before the date trim.
SESSION_FEATURES_SQL = f"""
WITH {_scored_chain()}
SELECT * FROM features ORDER BY session
"""

# Per source: rows, non-null scores, mean and sample std of the scores.
SOURCE_SCORE_STATS_SQL = f"""
WITH {_scored_chain()}
SELECT source, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(score) AS BIGINT) AS n_scores,
       avg(score) AS score_mean, stddev_samp(score) AS score_std
FROM with_session GROUP BY source
"""

# Every session of 2010-2025 with the daily values, zeros where no news.
DENSE_SESSION_FEATURES_SQL = f"""
WITH {_scored_chain()}
SELECT r.session, coalesce(d.news_count, 0) AS news_count, coalesce(d.sent_mean, 0.0) AS sent_mean,
       coalesce(d.sent_std, 0.0) AS sent_std, coalesce(d.sent_sum, 0.0) AS sent_sum
FROM in_range r LEFT JOIN daily d ON r.session = d.session
ORDER BY r.session
"""

# Sessions of 2010-2025 without news and the latest earlier session with news.
SESSION_NEWS_GAPS_SQL = f"""
WITH {_scored_chain()},
flagged AS (
  SELECT r.session, d.session IS NOT NULL AS has_news
  FROM in_range r LEFT JOIN daily d ON r.session = d.session),
prev AS (
  SELECT session, has_news,
         max(CASE WHEN has_news THEN session END)
           OVER (ORDER BY session ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_news_session
  FROM flagged)
SELECT session, prev_news_session FROM prev WHERE NOT has_news ORDER BY session
"""

# Feed rows that ingest drops, verbatim, with the reason.
INGEST_REJECTS_SQL = f"""
WITH {_FEED_EVENT_TIME}
SELECT date, text, extra_fields,
       CASE WHEN event_time_utc IS NULL THEN 'bad_time' ELSE 'out_of_range' END AS reason
FROM timed
WHERE event_time_utc IS NULL
   OR event_time_utc NOT BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
"""

# Counters of an ingest run from empty.
INGEST_AUDIT_SQL = f"""
WITH {_FEED_EVENT_TIME},
tagged AS (
  SELECT CASE WHEN event_time_utc IS NULL THEN 'bad_time'
              WHEN event_time_utc NOT BETWEEN TIMESTAMP '2010-01-01 00:00:00'
                                         AND TIMESTAMP '2025-12-31 23:59:59' THEN 'out_of_range' END AS reason
  FROM timed)
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE reason = 'bad_time') AS BIGINT) AS rows_bad_time,
       CAST(count(*) FILTER (WHERE reason = 'out_of_range') AS BIGINT) AS rows_out_of_range,
       CAST(count(reason) AS BIGINT) AS rows_skipped,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS rows_stored
FROM tagged
"""

# Per-subset summary plus the total row (subset null, num_years null).
INGEST_SUMMARY_SQL = f"""
WITH {_RAW_ROWS}
SELECT subset, CAST(count(*) AS BIGINT) AS row_count,
       CAST(min(event_time_utc) AS DATE) AS earliest_date, CAST(max(event_time_utc) AS DATE) AS latest_date,
       CAST(count(DISTINCT year(event_time_utc)) AS BIGINT) AS num_years
FROM raw GROUP BY subset
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), CAST(min(event_time_utc) AS DATE), CAST(max(event_time_utc) AS DATE), NULL
FROM raw
"""

# Keyword filter counters right after ingest, nothing scored yet.
RELEVANCE_REPORT_SQL = f"""
WITH {_relevant_rows_sql()}
SELECT CAST((SELECT count(*) FROM raw) AS BIGINT) AS raw_total,
       CAST((SELECT count(*) FROM raw WHERE subset = 'nyt_articles_2000_present') AS BIGINT) AS nyt_total,
       CAST((SELECT count(*) FROM relevant WHERE subset = 'nyt_articles_2000_present') AS BIGINT) AS nyt_kept,
       100.0 * (SELECT count(*) FROM relevant WHERE subset = 'nyt_articles_2000_present')
         / NULLIF((SELECT count(*) FROM raw WHERE subset = 'nyt_articles_2000_present'), 0) AS nyt_kept_pct,
       CAST((SELECT count(*) FROM relevant) AS BIGINT) AS pending_total,
       CAST((SELECT count(*) FROM relevant WHERE subset = 'nyt_articles_2000_present') AS BIGINT) AS pending_nyt
"""

# One row per day with a count column per known subset.
COVERAGE_PIVOT_SQL = f"""
WITH {_relevant_rows_sql()}
SELECT CAST(event_time_utc AS DATE) AS day,
       CAST(count(*) FILTER (WHERE subset = 'sp500_daily_headlines') AS BIGINT) AS sp500_daily_headlines,
       CAST(count(*) FILTER (WHERE subset = 'nyt_articles_2000_present') AS BIGINT) AS nyt_articles_2000_present,
       CAST(count(*) FILTER (WHERE subset = 'reddit_finance_sp500') AS BIGINT) AS reddit_finance_sp500
FROM relevant GROUP BY day ORDER BY day
"""

# Long form of weekly coverage with running totals across subsets.
COVERAGE_STACK_SQL = (
    "WITH w AS (" + WEEKLY_COVERAGE_SQL.strip().removesuffix("ORDER BY s.week") + """),
long AS (
  SELECT week, 'sp500_daily_headlines' AS subset, 1 AS rank, 'S&P 500 Daily Headlines' AS label,
         sp500_daily_headlines AS n FROM w
  UNION ALL SELECT week, 'nyt_articles_2000_present', 2, 'New York Times Articles', nyt_articles_2000_present FROM w
  UNION ALL SELECT week, 'reddit_finance_sp500', 3, 'Reddit Finance SP500', reddit_finance_sp500 FROM w)
SELECT week, subset, CAST(rank AS INTEGER) AS rank, label, CAST(n AS BIGINT) AS n,
       CAST(coalesce(sum(n) OVER (PARTITION BY week ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bottom,
       CAST(coalesce(sum(n) OVER (PARTITION BY week ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS top
FROM long ORDER BY week, rank
"""
)

# Daily features with sessions from each date's own close (13:00 early closes).
EARLY_CLOSE_DAILY_FEATURES_SQL = f"""
WITH {_scored_chain(early_close=True)}
SELECT * FROM daily ORDER BY session
"""

# Daily features from point-in-time z-scores: each (source, session) is
# scored against all rows of the source with session up to its own, computed
# here by joining every session to its whole history.
POINT_IN_TIME_DAILY_FEATURES_SQL = f"""
WITH {_scored_chain()},
pit_keys AS (SELECT DISTINCT source, session FROM with_session),
pit_hist AS (
  SELECT k.source, k.session, avg(w.score) AS m, stddev_samp(w.score) AS sd,
         min(w.score) AS lo, max(w.score) AS hi
  FROM pit_keys k JOIN with_session w ON w.source = k.source AND w.session <= k.session
  GROUP BY k.source, k.session),
pit_z AS (
  SELECT w.session, coalesce(CASE WHEN h.sd > 0 AND h.hi > h.lo THEN (w.score - h.m) / h.sd END, 0.0) AS z
  FROM with_session w JOIN pit_hist h ON h.source = w.source AND h.session = w.session)
SELECT session, CAST(count(*) AS BIGINT) AS news_count, avg(z) AS sent_mean,
       coalesce(stddev_samp(z), 0.0) AS sent_std, sum(z) AS sent_sum
FROM pit_z
WHERE session BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
GROUP BY session ORDER BY session
"""
