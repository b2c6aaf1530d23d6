"""DuckDB reference SQL for the queries in `streams`."""

from fragboard.queries.common_sql import (
    IS_VALID,
    VALID_ROWS,
    latest_week,
    parsed_lines,
    run_day_reports,
    upserted_snapshots,
    valid_lines,
)
from fragboard.queries.stored_boards_sql import DAILY_MATCH_BOARD, DAILY_OPERATOR_BOARD

STREAM_INGEST_LINES = f"""
WITH cells AS {parsed_lines("log_lines")}
SELECT log_date, line_no, 'clean' AS sink, player_id, match_id, operator_id, nb_kills
FROM cells WHERE {IS_VALID}
UNION ALL
SELECT log_date, line_no, 'quarantine', NULL, NULL, NULL, NULL FROM cells WHERE NOT {IS_VALID}
"""

STREAM_QUALITY_ALERTS = f"""
SELECT *, nb_invalid / nb_rows AS invalid_share, 50 * nb_invalid > nb_rows AS alert
FROM (SELECT log_date, count(*) AS nb_rows, count(*) FILTER (NOT {IS_VALID}) AS nb_invalid
      FROM match_log GROUP BY log_date)
"""

STREAM_ACTIVE_PLAYERS = f"""
SELECT log_date, count(DISTINCT player_id) AS nb_players,
       count(DISTINCT player_id) FILTER (log_date = first_date) AS nb_new_players
FROM (SELECT *, min(log_date) OVER (PARTITION BY player_id) AS first_date FROM {VALID_ROWS})
GROUP BY log_date
"""

STREAM_MATCH_SUMMARIES = f"""
WITH seats AS (
    SELECT match_id, player_id, min(log_date) AS first_date, max(log_date) AS last_date,
           count(*) AS nb_rows, sum(nb_kills)::BIGINT AS total
    FROM {VALID_ROWS} GROUP BY ALL
)
SELECT match_id, min(first_date) AS first_date, max(last_date) AS last_date,
       sum(nb_rows)::BIGINT AS nb_rows, count(*) AS nb_players, sum(total)::BIGINT AS total_kills,
       max(total) AS best_total, first(player_id ORDER BY total DESC, player_id) AS best_player_id
FROM seats GROUP BY match_id
"""

STREAM_OPERATOR_BOARD = DAILY_OPERATOR_BOARD
STREAM_MATCH_BOARD = DAILY_MATCH_BOARD

STREAM_ROLLING_REPORTS = f"""
SELECT board, line_no, line FROM {run_day_reports(latest_week(upserted_snapshots(valid_lines())))}
"""
