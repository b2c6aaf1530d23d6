"""DuckDB reference SQL for the exact queries in `profiles`."""

from fragboard.game import LOG_COLUMNS
from fragboard.queries.common_sql import (
    VALID_ROWS,
    match_scores,
    operator_means,
    player_totals,
    valid_lines,
)

_MATCH_SIZES = f"(SELECT count(*) AS match_size FROM {VALID_ROWS} GROUP BY match_id)"

PROFILE_LOG = f"""
WITH valid AS {valid_lines()},
sizes AS (SELECT count(*) AS size FROM valid GROUP BY match_id)
SELECT 'rows' AS measure, 'all' AS item, count(*)::DOUBLE AS value FROM valid
UNION ALL SELECT 'columns', 'all', 4
UNION ALL SELECT 'matches', 'all', count(*) FROM sizes
UNION ALL SELECT 'players', 'all', count(DISTINCT player_id) FROM valid
UNION ALL SELECT 'match_size_mean', 'all', avg(size) FROM sizes
UNION ALL SELECT 'match_size_stddev', 'all', stddev_samp(size) FROM sizes
UNION ALL SELECT 'nulls', unnest({list(LOG_COLUMNS)}), 0
UNION ALL SELECT 'operator_rows', operator_id::TEXT, count(*) FROM valid GROUP BY ALL
UNION ALL SELECT 'operator_mean_kills', operator_id::TEXT, avg(nb_kills) FROM valid GROUP BY ALL
UNION ALL SELECT 'kill_rows', nb_kills::TEXT, count(*) FROM valid GROUP BY ALL
UNION ALL SELECT 'matches_of_size', size::TEXT, count(*) FROM sizes GROUP BY ALL
"""

PREVIEW_LOG = f"""
SELECT row_number() OVER (ORDER BY player_id, match_id, operator_id, nb_kills, log_date)::INT
           AS place,
       player_id, match_id, operator_id, nb_kills, log_date
FROM {VALID_ROWS} QUALIFY place <= 5
"""

PROFILE_SHAPE = f"SELECT count(*) AS nb_rows, 4 AS nb_columns FROM {VALID_ROWS}"

PROFILE_NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS nb_rows, count(*) - count({name}) AS nb_nulls,
               count(DISTINCT {name}) AS nb_distinct FROM match_log"""
    for name in LOG_COLUMNS
)

PROFILE_OPERATORS = f"SELECT DISTINCT operator_id FROM {VALID_ROWS}"
PROFILE_OPERATOR_COUNTS = (
    f"SELECT operator_id, count(*) AS nb_rows FROM {VALID_ROWS} GROUP BY ALL"
)
PROFILE_OPERATOR_MEANS = (
    f"SELECT operator_id, avg(nb_kills) AS mean_kills FROM {VALID_ROWS} GROUP BY 1"
)
PROFILE_KILL_HISTOGRAM = (
    f"SELECT nb_kills, count(*) AS nb_rows FROM {VALID_ROWS} GROUP BY ALL"
)

PROFILE_DISTINCT_IDS = f"""
SELECT count(DISTINCT match_id) AS nb_matches, count(DISTINCT player_id) AS nb_players FROM {VALID_ROWS}
"""

PROFILE_MATCH_SIZES = f"""
SELECT match_id, count(*) AS nb_rows, count(DISTINCT player_id) AS nb_players,
       count(DISTINCT operator_id) AS nb_operators, count(DISTINCT log_date) AS nb_days,
       nb_rows BETWEEN 25 AND 82 AND nb_players <= 10 AS is_usual
FROM {VALID_ROWS} GROUP BY match_id
"""

PROFILE_MATCH_SIZE_HISTOGRAM = f"""
SELECT match_size, count(*) AS nb_matches FROM {_MATCH_SIZES} GROUP BY ALL
"""

PROFILE_MATCH_SIZE_STATS = f"""
SELECT avg(match_size) AS size_mean, stddev_samp(match_size) AS size_stddev FROM {_MATCH_SIZES}
"""

PROFILE_KILL_CUBE = f"""
SELECT log_date, operator_id, nb_kills, count(*) AS nb_rows, avg(nb_kills) AS mean_kills,
       count(DISTINCT match_id) AS nb_matches, count(DISTINCT player_id) AS nb_players
FROM {VALID_ROWS} GROUP BY CUBE (log_date, operator_id, nb_kills) HAVING nb_rows > 0
"""

FIT_LOG_MODEL = f"""
WITH valid AS {VALID_ROWS},
operators AS (
    SELECT count(nb_kills) AS observed, avg(count(nb_kills)) OVER () AS expected
    FROM operator_roster LEFT JOIN valid USING (operator_id) GROUP BY operator_id
),
kills AS (
    SELECT count(nb_kills) AS observed, avg(count(nb_kills)) OVER () AS expected
    FROM range(5) AS counts(kills) LEFT JOIN valid ON nb_kills = kills GROUP BY kills
)
SELECT avg(match_size) AS size_mean, stddev_samp(match_size) AS size_stddev,
       min(match_size) AS size_min, max(match_size) AS size_max, median(match_size) AS size_median,
       (SELECT count(DISTINCT player_id) FROM valid) / count(*) AS player_ratio,
       (SELECT sum((observed - expected) ^ 2 / expected) FROM operators) AS operator_chi2,
       (SELECT sum((observed - expected) ^ 2 / expected) FROM kills) AS kills_chi2
FROM {_MATCH_SIZES} HAVING count(*) > 0
"""

APPROX_SCORE_QUANTILES = f"""
WITH lists AS (
    SELECT log_date, 'match_size' AS measure, count(*)::DOUBLE AS score
    FROM {VALID_ROWS} GROUP BY log_date, match_id
    UNION ALL SELECT log_date, 'player_total', nb_kills FROM {player_totals(VALID_ROWS, "log_date,")}
    UNION ALL SELECT log_date, 'match_best', nb_kills FROM {match_scores(VALID_ROWS, "log_date,")}
    UNION ALL SELECT log_date, 'operator_mean', nb_kills FROM {operator_means(VALID_ROWS, "log_date,")}
),
sorted AS (
    SELECT log_date, measure, list(score ORDER BY score) AS scores,
           unnest([25, 50, 75, 90, 99]) AS pct
    FROM lists GROUP BY log_date, measure
)
SELECT log_date, measure, pct, len(scores) AS nb_values,
       scores[(len(scores) * pct + 99) // 100] AS value
FROM sorted
"""
