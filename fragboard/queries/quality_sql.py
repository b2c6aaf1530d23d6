"""DuckDB reference SQL for the queries in `quality`."""

from fragboard.queries.common_sql import (
    HAS_VALID_KILL_COUNT,
    HAS_VALID_MATCH_ID,
    HAS_VALID_PLAYER_ID,
    HAS_NULL,
    IS_VALID,
    HAS_KNOWN_OPERATOR,
    LOG_ROW_COLUMNS,
    VALID_ROWS,
    match_scores,
    parsed_lines,
    valid_lines,
)

DAILY_QUALITY_REPORT = f"""
SELECT log_date, count(*) AS nb_rows,
       count(*) FILTER ({IS_VALID}) AS nb_valid,
       count(*) FILTER ({HAS_NULL}) AS nb_null,
       count(*) FILTER (NOT {HAS_VALID_PLAYER_ID} OR NOT {HAS_VALID_MATCH_ID}) AS nb_bad_id,
       count(operator_id) FILTER (NOT {HAS_KNOWN_OPERATOR}) AS nb_unknown_operator,
       count(*) FILTER (NOT {HAS_VALID_KILL_COUNT}) AS nb_bad_kills,
       count(DISTINCT match_id) FILTER ({HAS_VALID_MATCH_ID} AND NOT {IS_VALID}) AS nb_damaged_matches
FROM match_log GROUP BY log_date
"""

UNKNOWN_OPERATOR_REPORT = f"""
SELECT operator_id, count(*) AS nb_rows, min(log_date) AS first_date, max(log_date) AS last_date,
       count(*) FILTER (recoverable) AS nb_recoverable,
       count(DISTINCT player_id) FILTER (recoverable) AS nb_players
FROM (SELECT *, {HAS_VALID_PLAYER_ID} AND {HAS_VALID_MATCH_ID} AND {HAS_VALID_KILL_COUNT} AS recoverable FROM match_log)
WHERE operator_id IS NOT NULL AND NOT {HAS_KNOWN_OPERATOR} GROUP BY operator_id
"""

REPEATED_ROW_AUDIT = f"""
WITH valid AS {VALID_ROWS},
copies AS (SELECT *, count(*) AS nb_copies FROM valid GROUP BY ALL),
repeats AS (
    SELECT log_date, match_id, sum(nb_copies)::BIGINT AS nb_rows, count(*) AS nb_distinct,
           bool_and(nb_copies >= 2) AS looks_doubled
    FROM copies GROUP BY ALL HAVING max(nb_copies) >= 2
)
SELECT log_date, match_id, nb_rows, nb_distinct, as_sent.nb_kills AS best_total,
       once.nb_kills AS best_total_distinct, looks_doubled
FROM repeats
JOIN {match_scores("valid", "log_date,")} AS as_sent USING (log_date, match_id)
JOIN {match_scores("copies", "log_date,")} AS once USING (log_date, match_id)
"""

LATE_ROW_REPORT = f"""
WITH delays AS (
    SELECT first_date, (log_date - first_date)::INT AS days_late, count(*) AS nb_rows,
           count(DISTINCT match_id) AS nb_matches
    FROM (SELECT *, min(log_date) OVER (PARTITION BY match_id) AS first_date FROM {VALID_ROWS})
    GROUP BY ALL
)
SELECT *, sum(nb_rows) OVER (PARTITION BY first_date ORDER BY days_late)
          / sum(nb_rows) OVER (PARTITION BY first_date) AS arrived_share
FROM delays
"""

RESENT_LOG_DIFF = f"""
WITH earlier AS (
    SELECT *, count(*) AS nb_first FROM {valid_lines()}
    WHERE log_date IN (SELECT log_date FROM resent_lines) GROUP BY ALL
),
later AS (SELECT *, count(*) AS nb_resent FROM {valid_lines("resent_lines")} GROUP BY ALL)
SELECT {LOG_ROW_COLUMNS}, coalesce(nb_first, 0) AS nb_first, coalesce(nb_resent, 0) AS nb_resent,
       CASE WHEN earlier.nb_first IS NULL THEN 'added'
            WHEN later.nb_resent IS NULL THEN 'removed' ELSE 'recounted' END AS difference
FROM earlier FULL JOIN later USING ({LOG_ROW_COLUMNS})
WHERE earlier.nb_first IS DISTINCT FROM later.nb_resent
"""

SNAPSHOT_COVERAGE = f"""
WITH items AS (
    SELECT log_date, if({IS_VALID}, 'valid', 'invalid') AS kind FROM {parsed_lines("log_lines")}
    UNION ALL SELECT log_date, 'operator' FROM operator_snapshots
    UNION ALL SELECT log_date, 'match' FROM match_snapshots
),
calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM items
)
SELECT log_date,
       count(*) FILTER (kind IN ('valid', 'invalid')) AS nb_lines,
       count(*) FILTER (kind = 'valid') AS nb_valid,
       count(*) FILTER (kind = 'operator') AS nb_operator_entries,
       count(*) FILTER (kind = 'match') AS nb_match_entries,
       CASE WHEN nb_operator_entries > 0 AND nb_match_entries > 0 THEN 'stored'
            WHEN nb_operator_entries > 0 OR nb_match_entries > 0 THEN 'half_stored'
            WHEN nb_valid > 0 THEN 'pending'
            WHEN nb_lines > 0 THEN 'rejected' ELSE 'no_log' END AS status
FROM calendar LEFT JOIN items USING (log_date) GROUP BY log_date
"""
