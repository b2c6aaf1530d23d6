"""DuckDB reference SQL for the queries in `daily_runs`."""

from fragboard.queries.common_sql import (
    RUN_DAY_LITERAL,
    IS_VALID,
    HAS_KNOWN_OPERATOR,
    SNAPSHOTS,
    daily_boards,
    latest_week,
    parsed_lines,
    top_n_per_group,
    report_lines,
    run_day_reports,
    upserted_snapshots,
    valid_lines,
)

_RUN_DAY_VALID_ROWS = f"(FROM {valid_lines()} WHERE log_date = {RUN_DAY_LITERAL})"

PROCESS_DAY = f"""
SELECT board, log_date, operator_id, place, match_id, nb_kills
FROM {top_n_per_group(upserted_snapshots(_RUN_DAY_VALID_ROWS), "board, log_date, operator_id")}
"""

PROCESS_AND_REPORT = f"""
SELECT file_name, line_no, line FROM {run_day_reports(latest_week(upserted_snapshots(_RUN_DAY_VALID_ROWS)))}
WHERE EXISTS {_RUN_DAY_VALID_ROWS}
"""

UPDATE_ROLLING_REPORTS = f"""
SELECT file_name, line_no, line FROM {run_day_reports(latest_week(SNAPSHOTS))}
"""

CATCH_UP_DAYS = f"""
WITH valid AS {valid_lines()},
weeks AS (
    FROM (SELECT DISTINCT log_date AS as_of FROM valid) JOIN {upserted_snapshots("valid")}
        ON log_date <= as_of
    QUALIFY dense_rank() OVER (PARTITION BY as_of, board ORDER BY log_date DESC) <= 7
)
SELECT file_name, line_no, line FROM {report_lines("weeks")}
"""

REPROCESS_RESENT_DAYS = f"""
WITH resent AS {daily_boards(valid_lines("resent_lines"))}
SELECT board, log_date, operator_id, place, match_id, nb_kills, 'resent_lines' AS source FROM resent
UNION ALL
SELECT board, log_date, operator_id, place, match_id, nb_kills, 'log_lines'
FROM {daily_boards(valid_lines())} WHERE log_date NOT IN (SELECT log_date FROM resent)
"""

_IS_VALID_WITH_UPDATED_ROSTER = IS_VALID.replace(
    HAS_KNOWN_OPERATOR, f"({HAS_KNOWN_OPERATOR} OR operator_id = 254)"
)

REPLAY_QUARANTINE = f"""
WITH judged AS (SELECT *, {IS_VALID} AS was_valid, {_IS_VALID_WITH_UPDATED_ROSTER} AS is_valid
                FROM {parsed_lines("log_lines")}),
counts AS (
    SELECT log_date, count(*) FILTER (is_valid AND NOT was_valid) AS nb_recovered,
           count(*) FILTER (NOT is_valid) AS nb_quarantined
    FROM judged GROUP BY log_date
)
SELECT board, log_date, operator_id, place, match_id, nb_kills, nb_recovered, nb_quarantined
FROM {daily_boards("(FROM judged WHERE is_valid)")} JOIN counts USING (log_date)
"""
