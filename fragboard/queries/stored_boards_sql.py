"""DuckDB reference SQL for the queries in `stored_boards`."""

from fragboard.queries.common_sql import (
    RUN_DAY_LITERAL,
    SNAPSHOTS,
    VALID_ROWS,
    board_candidates,
    daily_boards,
    latest_week,
    top_n_per_group,
    ranked_boards,
    run_day_reports,
    upserted_snapshots,
)

_UPDATED_STORE = top_n_per_group(
    upserted_snapshots(f"(FROM {VALID_ROWS} WHERE log_date = {RUN_DAY_LITERAL})"),
    "board, log_date, operator_id",
)
_OPERATOR_ENTRY_COLUMNS = "log_date, operator_id, place, match_id, nb_kills"
_MATCH_ENTRY_COLUMNS = "log_date, place, match_id, nb_kills::BIGINT AS nb_kills"

DAILY_OPERATOR_BOARD = f"""
SELECT {_OPERATOR_ENTRY_COLUMNS} FROM {daily_boards(VALID_ROWS)} WHERE board = 'operator'
"""

DAILY_MATCH_BOARD = f"SELECT {_MATCH_ENTRY_COLUMNS} FROM {daily_boards(VALID_ROWS)} WHERE board = 'match'"
WRITE_OPERATOR_SNAPSHOT = (
    f"SELECT {_OPERATOR_ENTRY_COLUMNS} FROM {_UPDATED_STORE} WHERE board = 'operator'"
)
WRITE_MATCH_SNAPSHOT = (
    f"SELECT {_MATCH_ENTRY_COLUMNS} FROM {_UPDATED_STORE} WHERE board = 'match'"
)
SCAN_SNAPSHOTS = (
    f"SELECT board, {_OPERATOR_ENTRY_COLUMNS} FROM {daily_boards(VALID_ROWS)}"
)
LATEST_SNAPSHOTS = (
    f"SELECT * EXCLUDE (place) FROM {latest_week(daily_boards(VALID_ROWS))}"
)

WRITE_OPERATOR_REPORT = f"""
SELECT file_name, line_no, line FROM {run_day_reports(board_candidates(VALID_ROWS))} WHERE board = 'operator'
"""

WRITE_MATCH_REPORT = f"""
SELECT file_name, line_no, line FROM {run_day_reports(board_candidates(VALID_ROWS))} WHERE board = 'match'
"""

MERGE_ALL_TIME_BOARDS = f"""
WITH entries AS (
    SELECT *, 'snapshot' AS source FROM {SNAPSHOTS}
    UNION ALL
    SELECT *, 'log' FROM {board_candidates(VALID_ROWS, "log_date,")}
)
SELECT board, operator_id, place, match_id, log_date, nb_kills, source
FROM {ranked_boards("entries", ties=", log_date, source")}
"""

RESTATE_LATE_MATCHES = f"""
WITH whole AS (
    SELECT * REPLACE (min(log_date) OVER (PARTITION BY match_id) AS log_date) FROM {VALID_ROWS}
)
SELECT board, {_OPERATOR_ENTRY_COLUMNS} FROM {daily_boards("whole")}
"""

EXPORT_SNAPSHOT_FILES = f"""
WITH entries AS (
    SELECT *, if(board = 'match', 'match_top_10/', 'operator_top_100/')
              || strftime(log_date, '%Y%m%d.csv') AS file_name,
           if(match_id = '' OR regexp_matches(match_id, '[,"\\r\\n]'),
              '"' || replace(match_id, '"', '""') || '"', match_id) AS field
    FROM {SNAPSHOTS}
)
SELECT DISTINCT file_name, 1 AS line_no,
       if(board = 'match', '', 'operator_id,') || 'match_id,nb_kills' AS line
FROM entries
UNION ALL
SELECT file_name,
       1 + row_number() OVER (
           PARTITION BY file_name ORDER BY operator_id, nb_kills DESC, match_id)::INT,
       concat_ws(',', operator_id, field,
                 if(board = 'match', nb_kills::BIGINT::TEXT, nb_kills::TEXT))
FROM entries
"""
