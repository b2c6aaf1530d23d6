"""DuckDB reference SQL for the queries in `game_stats`, except the squad and pool queries."""

from fragboard.queries.common_sql import (
    LOGGED_DAYS,
    VALID_ROWS,
    LATEST_WEEK_ROWS,
    player_totals,
)

_TRAILING_WEEK = "ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING"

OPERATOR_DAILY_TREND = f"""
SELECT log_date, operator_id, count(*) AS nb_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS pick_share,
       avg(nb_kills) AS mean_kills,
       rank() OVER (PARTITION BY log_date ORDER BY avg(nb_kills) DESC)::INT AS strength_place,
       sum(sum(nb_kills)) OVER week / sum(count(*)) OVER week AS week_mean_kills
FROM {VALID_ROWS} GROUP BY log_date, operator_id
WINDOW week AS (PARTITION BY operator_id {_TRAILING_WEEK})
"""

OPERATOR_WEEK_DRIFT = f"""
WITH weeks AS (
    SELECT operator_id, if(age > 7, nb_kills, NULL) AS before, if(age <= 7, nb_kills, NULL) AS now
    FROM {VALID_ROWS} JOIN {LOGGED_DAYS} USING (log_date) WHERE age <= 14
)
SELECT operator_id, count(before) AS old_rows, count(now) AS new_rows,
       count(before) / nullif(sum(count(before)) OVER (), 0) AS old_share,
       count(now) / nullif(sum(count(now)) OVER (), 0) AS new_share,
       avg(before) AS old_mean, avg(now) AS new_mean,
       (new_mean - old_mean)
           / nullif(sqrt(var_samp(now) / new_rows + var_samp(before) / old_rows), 0) AS t_score
FROM weeks GROUP BY operator_id
"""

OPERATOR_PAIR_LIFT = f"""
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY operator_id) AS nb_uses
    FROM (SELECT DISTINCT match_id, player_id, operator_id FROM {VALID_ROWS})
)
SELECT a.operator_id AS operator_a, b.operator_id AS operator_b, count(*) AS nb_both,
       a.nb_uses AS nb_a, b.nb_uses AS nb_b,
       nb_both * (SELECT count(DISTINCT (match_id, player_id)) FROM used) / (nb_a * nb_b) AS lift
FROM used AS a JOIN used AS b USING (match_id, player_id)
WHERE a.operator_id < b.operator_id GROUP BY 1, 2, 4, 5
"""

OPERATOR_TOP_PLAYERS = f"""
SELECT operator_id,
       row_number() OVER (PARTITION BY operator_id ORDER BY sum(nb_kills) DESC, player_id)::INT
           AS place,
       player_id, sum(nb_kills)::BIGINT AS total_kills, count(*) AS nb_rows,
       count(DISTINCT match_id) AS nb_matches
FROM {LATEST_WEEK_ROWS} GROUP BY operator_id, player_id QUALIFY place <= 100
"""

PLAYER_WEEK_RANKING = f"""
SELECT player_id, sum(nb_kills)::BIGINT AS total_kills, count(DISTINCT match_id) AS nb_matches,
       rank() OVER (ORDER BY sum(nb_kills) DESC) AS place,
       (rank() OVER (ORDER BY sum(nb_kills)) - 1) / count(*) OVER () AS beaten_share
FROM {LATEST_WEEK_ROWS} GROUP BY player_id
"""

PLAYER_CAREER_MERGE = f"""
WITH matches AS (
    SELECT player_id, log_date, match_id, count(*) AS nb_rows, sum(nb_kills)::BIGINT AS total
    FROM {VALID_ROWS} GROUP BY ALL
)
SELECT player_id, min(log_date) AS first_date, max(log_date) AS last_date,
       count(DISTINCT log_date) AS nb_days, sum(nb_rows)::BIGINT AS nb_rows,
       sum(total)::BIGINT AS total_kills, max(total) AS best_total,
       first(match_id ORDER BY total DESC, match_id) AS best_match_id
FROM matches GROUP BY player_id
"""

PLAYER_ROLLING_FORM = f"""
WITH days AS (
    SELECT player_id, log_date, count(*) AS nb_rows, sum(nb_kills)::BIGINT AS day_kills,
           log_date - row_number() OVER (PARTITION BY player_id ORDER BY log_date)::INT AS streak
    FROM {VALID_ROWS} GROUP BY player_id, log_date
)
SELECT player_id, log_date, nb_rows, day_kills,
       sum(day_kills) OVER week / sum(nb_rows) OVER week AS week_mean_kills,
       row_number() OVER (PARTITION BY player_id, streak ORDER BY log_date)::INT AS streak_days
FROM days WINDOW week AS (PARTITION BY player_id {_TRAILING_WEEK})
"""

PLAYER_RETENTION = f"""
WITH visits AS (SELECT DISTINCT player_id, log_date FROM {VALID_ROWS}),
cohorts AS (SELECT player_id, min(log_date) AS cohort_date FROM visits GROUP BY player_id),
chances AS (FROM cohorts JOIN (SELECT DISTINCT log_date FROM visits) ON log_date >= cohort_date)
SELECT cohort_date, (log_date - cohort_date)::INT AS days_later, count(*) AS cohort_size,
       count(visits.player_id) AS nb_active, nb_active / cohort_size AS retention
FROM chances LEFT JOIN visits USING (player_id, log_date) GROUP BY cohort_date, log_date
"""

OUTLIER_PLAYERS = f"""
WITH players AS (
    SELECT player_id, count(*) AS nb_rows, avg(nb_kills) AS mean_kills, avg(norm) AS expected_kills
    FROM (SELECT *, avg(nb_kills) OVER (PARTITION BY operator_id) AS norm FROM {VALID_ROWS})
    GROUP BY player_id HAVING nb_rows >= 25
)
SELECT *, (mean_kills - expected_kills - avg(mean_kills - expected_kills) OVER ())
          / nullif(stddev_samp(mean_kills - expected_kills) OVER (), 0) AS z_score,
       coalesce(z_score > 3, false) AS flagged
FROM players
"""

FREQUENT_PLAYER_PAIRS = f"""
WITH seats AS (FROM {player_totals(VALID_ROWS)} QUALIFY count(*) OVER (PARTITION BY match_id) <= 10)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS nb_matches,
       count(*) FILTER (a.nb_kills > b.nb_kills) AS a_wins,
       count(*) FILTER (a.nb_kills < b.nb_kills) AS b_wins,
       count(*) FILTER (a.nb_kills = b.nb_kills) AS nb_draws
FROM seats AS a JOIN seats AS b USING (match_id)
WHERE a.player_id < b.player_id GROUP BY ALL HAVING nb_matches >= 3
"""
