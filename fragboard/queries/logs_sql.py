"""DuckDB reference SQL for the queries in `logs`."""

from fragboard.queries.common_sql import (
    HAS_VALID_KILL_COUNT,
    HAS_VALID_MATCH_ID,
    HAS_VALID_PLAYER_ID,
    HAS_NULL,
    IS_VALID,
    HAS_KNOWN_OPERATOR,
    LOG_ROW_COLUMNS,
    VALID_ROWS,
    LATEST_WEEK_ROWS,
    daily_boards,
    parsed_lines,
    valid_lines,
)

SCAN_LOG = f"SELECT * FROM {valid_lines()}"

SCAN_LOG_MALFORMED = f"""
SELECT log_date, line_no, player_id, match_id,
       CASE WHEN operator_id BETWEEN 0 AND 255 THEN operator_id END AS operator_id,
       CASE WHEN nb_kills BETWEEN 0 AND 255 THEN nb_kills END AS nb_kills
FROM {parsed_lines("log_lines")}
"""

VALIDATE_LOG = f"SELECT * FROM {VALID_ROWS}"
FILTER_NOT_NULL = f"SELECT {LOG_ROW_COLUMNS} FROM match_log WHERE NOT {HAS_NULL}"
FILTER_UUID_V4 = f"SELECT {LOG_ROW_COLUMNS} FROM match_log WHERE {HAS_VALID_PLAYER_ID} AND {HAS_VALID_MATCH_ID}"
FILTER_KNOWN_OPERATOR = (
    f"SELECT {LOG_ROW_COLUMNS} FROM match_log WHERE {HAS_KNOWN_OPERATOR}"
)
FILTER_KILL_RANGE = (
    f"SELECT {LOG_ROW_COLUMNS} FROM match_log WHERE {HAS_VALID_KILL_COUNT}"
)

QUARANTINE_LOG_LINES = f"""
SELECT log_date, line_no, line,
       CASE WHEN {HAS_NULL} OR operator_id NOT BETWEEN 0 AND 255 OR nb_kills NOT BETWEEN 0 AND 255
                THEN 'missing_value'
            WHEN NOT {HAS_VALID_PLAYER_ID} THEN 'bad_player_id'
            WHEN NOT {HAS_VALID_MATCH_ID} THEN 'bad_match_id'
            WHEN NOT {HAS_KNOWN_OPERATOR} THEN 'unknown_operator'
            ELSE 'kills_out_of_range' END AS reason
FROM {parsed_lines("log_lines")} WHERE NOT {IS_VALID}
"""

WRITE_LOG = """
SELECT log_date, nullif(player_id, '') AS player_id, nullif(match_id, '') AS match_id,
       operator_id, nb_kills
FROM match_log
"""

UNION_TABLES = f"SELECT * FROM {VALID_ROWS} UNION ALL SELECT * FROM {valid_lines()}"

LOAD_LOG_ARCHIVE = f"""
SELECT log_date, count(*) AS nb_rows, count(*) FILTER (appended) AS nb_appended,
       sum(nb_kills)::BIGINT AS total_kills,
       count(DISTINCT match_id) AS nb_matches, count(DISTINCT player_id) AS nb_players
FROM (SELECT *, false AS appended FROM {VALID_ROWS} UNION ALL SELECT *, true FROM {valid_lines()})
GROUP BY log_date
"""

EXPIRE_LOG_ARCHIVE = f"""
SELECT board AS kind, log_date, operator_id, place, match_id, NULL::TEXT AS player_id, nb_kills
FROM {daily_boards(VALID_ROWS)} WHERE log_date NOT IN (SELECT log_date FROM {LATEST_WEEK_ROWS})
UNION ALL
SELECT 'row', log_date, operator_id, NULL, match_id, player_id, nb_kills FROM {LATEST_WEEK_ROWS}
"""

MATCH_PREFIX = f"SELECT *, left(match_id, 3) AS match_prefix FROM {VALID_ROWS}"

MATCH_BUCKETS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY log_date, match_prefix
                                 ORDER BY match_id, player_id, operator_id, nb_kills) AS row_no
    FROM ({MATCH_PREFIX})
)
SELECT log_date, match_prefix, ((row_no - 1) // 500000 + 1)::INT AS slice_no, count(*) AS nb_rows,
       list(struct_pack(player_id, match_id, operator_id, nb_kills) ORDER BY row_no) AS log_rows
FROM numbered GROUP BY ALL
"""
