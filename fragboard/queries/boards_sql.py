"""DuckDB reference SQL for the queries in `boards`."""

from fragboard.queries.common_sql import (
    RUN_DAY_LITERAL,
    LOGGED_DAYS,
    VALID_ROWS,
    LATEST_WEEK_ROWS,
    board_candidates,
    match_scores,
    operator_means,
    top_n_per_group,
    player_totals,
    ranked_boards,
    report_lines,
    valid_lines,
)

_BY_DAY = "log_date,"
_DAILY_CANDIDATES = board_candidates(VALID_ROWS, _BY_DAY)
_DAILY_MATCH_BOARDS = top_n_per_group(match_scores(VALID_ROWS, _BY_DAY), "log_date", 10)
_DAILY_REPORTS = report_lines(f"(SELECT *, log_date AS as_of FROM {_DAILY_CANDIDATES})")

OPERATOR_MATCH_MEAN = f"SELECT * FROM {operator_means(VALID_ROWS)}"
PLAYER_MATCH_TOTAL = f"SELECT * FROM {player_totals(VALID_ROWS)}"
MATCH_BEST_TOTAL = f"SELECT * FROM {match_scores(VALID_ROWS)}"

OPERATOR_TOP_MATCHES = f"""
SELECT operator_id, place, match_id, nb_kills
FROM {top_n_per_group(operator_means(VALID_ROWS), "operator_id", 100)}
"""

TOP_MATCHES = f"SELECT place, match_id, nb_kills FROM {top_n_per_group(match_scores(VALID_ROWS), 'true', 10)}"

QUALIFIED_OPERATOR_BOARD = f"""
WITH qualified AS (FROM {operator_means(VALID_ROWS, _BY_DAY)} WHERE nb_rows >= 3)
SELECT log_date, operator_id, place, match_id, nb_rows, nb_kills
FROM {top_n_per_group("qualified", "log_date, operator_id", 100)}
"""

ROLLING_OPERATOR_BOARD = f"""
SELECT operator_id, place, match_id, log_date, nb_kills
FROM {top_n_per_group(operator_means(LATEST_WEEK_ROWS, _BY_DAY), "operator_id", 100, ", log_date")}
"""

ROLLING_MATCH_BOARD = f"""
SELECT place, match_id, log_date, nb_kills
FROM {top_n_per_group(match_scores(LATEST_WEEK_ROWS, _BY_DAY), "true", 10, ", log_date")}
"""

CALENDAR_WEEK_BOARDS = f"""
WITH week AS (FROM {VALID_ROWS} WHERE log_date BETWEEN {RUN_DAY_LITERAL} - 6 AND {RUN_DAY_LITERAL})
SELECT board, operator_id, place, match_id, nb_kills FROM {ranked_boards(board_candidates("week"))}
"""

MERGE_OPERATOR_BOARDS = f"""
WITH entries AS (FROM {operator_means(VALID_ROWS)} UNION ALL FROM {operator_means(valid_lines())})
SELECT operator_id, place, match_id, nb_kills FROM {top_n_per_group("entries", "operator_id", 100)}
"""

MERGE_MATCH_BOARDS = f"""
WITH entries AS (FROM {match_scores(VALID_ROWS)} UNION ALL FROM {match_scores(valid_lines())})
SELECT place, match_id, nb_kills FROM {top_n_per_group("entries", "true", 10)}
"""

FORMAT_OPERATOR_REPORT = f"""
SELECT as_of AS log_date, line_no, line FROM {_DAILY_REPORTS} WHERE board = 'operator'
"""

FORMAT_MATCH_REPORT = f"""
SELECT as_of AS log_date, line_no, line FROM {_DAILY_REPORTS} WHERE board = 'match'
"""

ROLLING_BOARD_HISTORY = f"""
WITH days AS {LOGGED_DAYS},
weeks AS (
    SELECT newest.log_date AS as_of, entries.*
    FROM days AS newest
    JOIN days AS member ON member.age - newest.age BETWEEN 0 AND 6
    JOIN {_DAILY_CANDIDATES} AS entries ON entries.log_date = member.log_date
)
SELECT as_of, board, operator_id, place, match_id, log_date, nb_kills
FROM {ranked_boards("weeks", "as_of,", ", log_date")}
"""

ROLLING_BOARD_CHANGES = f"""
WITH ages AS {LOGGED_DAYS},
places AS (
    SELECT board, operator_id, match_id, history.log_date, nb_kills,
           max(place) FILTER (age = 2) AS old_place, max(place) FILTER (age = 1) AS new_place
    FROM ({ROLLING_BOARD_HISTORY}) AS history JOIN ages ON as_of = ages.log_date
    WHERE age <= 2 GROUP BY ALL
)
SELECT places.*,
       CASE WHEN old_place IS NULL THEN 'entered'
            WHEN new_place IS NULL THEN if(age > 7, 'expired', 'displaced')
            WHEN new_place < old_place THEN 'up'
            WHEN new_place > old_place THEN 'down' ELSE 'same' END AS movement
FROM places JOIN ages USING (log_date)
"""

BOARD_CUT_TIES = f"""
WITH entries AS {_DAILY_CANDIDATES},
cuts AS (
    SELECT log_date AS day, operator_id AS operator, min(nb_kills) AS cut_score, count(*) AS nb_kept
    FROM {ranked_boards("entries", _BY_DAY)} GROUP BY ALL
)
SELECT board, log_date, operator_id, count(*) AS nb_candidates, cut_score,
       count(*) FILTER (nb_kills > cut_score) AS nb_above,
       nb_kept - nb_above AS nb_tied_in,
       count(*) FILTER (nb_kills >= cut_score) - nb_kept AS nb_tied_out
FROM entries JOIN cuts ON log_date = day AND operator_id IS NOT DISTINCT FROM operator
GROUP BY board, log_date, operator_id, cut_score, nb_kept
"""

TOP_MATCHES_WITH_PLAYER = f"""
SELECT log_date, place, match_id, nb_kills, min(player_id) AS player_id, count(*) AS nb_best_players
FROM {_DAILY_MATCH_BOARDS} JOIN {player_totals(VALID_ROWS, _BY_DAY)} USING (log_date, match_id, nb_kills)
GROUP BY ALL
"""

TOP_MATCH_SCOREBOARDS = f"""
WITH picks AS (
    SELECT log_date, match_id, player_id, place, operator_id,
           count(*) AS nb_rows, sum(valid.nb_kills) AS kills
    FROM {VALID_ROWS} AS valid JOIN {_DAILY_MATCH_BOARDS} USING (log_date, match_id) GROUP BY ALL
)
SELECT log_date, match_id, player_id, place AS match_place,
       rank() OVER (PARTITION BY log_date, match_id ORDER BY sum(kills) DESC)::INT AS player_place,
       sum(nb_rows)::BIGINT AS nb_rows, sum(kills)::BIGINT AS nb_kills,
       first(operator_id ORDER BY kills DESC, operator_id) AS best_operator_id
FROM picks GROUP BY log_date, match_id, player_id, place
"""
