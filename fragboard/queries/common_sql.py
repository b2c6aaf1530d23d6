"""DuckDB SQL fragments shared by the reference queries."""

from fragboard.queries.dataset import RUN_DAY

RUN_DAY_LITERAL = f"DATE '{RUN_DAY}'"
LOG_ROW_COLUMNS = "log_date, player_id, match_id, operator_id, nb_kills"

# Matches a lowercase version 4 UUID. Defined separately to stay independent of the code under test.
UUID_V4 = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"

HAS_VALID_PLAYER_ID = f"regexp_full_match(player_id, '{UUID_V4}')"
HAS_VALID_MATCH_ID = f"regexp_full_match(match_id, '{UUID_V4}')"
HAS_KNOWN_OPERATOR = "operator_id IN (SELECT operator_id FROM operator_roster)"
HAS_VALID_KILL_COUNT = "nb_kills BETWEEN 0 AND 4"
HAS_NULL = (
    "(player_id IS NULL OR match_id IS NULL OR operator_id IS NULL OR nb_kills IS NULL)"
)
IS_VALID = f"coalesce({HAS_VALID_PLAYER_ID} AND {HAS_VALID_MATCH_ID} AND {HAS_KNOWN_OPERATOR} AND {HAS_VALID_KILL_COUNT}, false)"

VALID_ROWS = f"(SELECT {LOG_ROW_COLUMNS} FROM match_log WHERE {IS_VALID})"
LOGGED_DAYS = f"""(
    SELECT log_date, row_number() OVER (ORDER BY log_date DESC) AS age
    FROM {VALID_ROWS} GROUP BY log_date
)"""
LATEST_WEEK_ROWS = f"(FROM {VALID_ROWS} WHERE log_date IN (SELECT log_date FROM {LOGGED_DAYS} WHERE age <= 7))"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*),'


def parsed_lines(lines: str) -> str:
    """Return SQL that parses each line of the ``lines`` table into its four CSV fields."""

    def extract_field(position: int) -> str:
        field = (
            f"regexp_extract(line || ',,,,', '^{_CSV_FIELD_PATTERN * 4}', {position})"
        )
        return f"""nullif(CASE WHEN regexp_full_match({field}, '"([^"]|"")*"')
                          THEN replace({field}[2:-2], '""', '"') ELSE {field} END, '')"""

    def parse_integer(column: str, data_type: str) -> str:
        return f"TRY_CAST(nullif(regexp_extract({column}, '^[+-]?[0-9]+$'), '') AS {data_type})"

    return f"""(
        SELECT log_date, line_no, line, player_id, match_id,
               {parse_integer("operator_text", "BIGINT")} AS operator_id,
               {parse_integer("kills_text", "SMALLINT")} AS nb_kills
        FROM (SELECT *, {extract_field(1)} AS player_id, {extract_field(2)} AS match_id,
                     {extract_field(3)} AS operator_text, {extract_field(4)} AS kills_text FROM {lines})
    )"""


def valid_lines(lines: str = "log_lines") -> str:
    """Return SQL that parses ``lines`` and keeps only the valid rows."""
    return f"(SELECT {LOG_ROW_COLUMNS} FROM {parsed_lines(lines)} WHERE {IS_VALID})"


def operator_means(rows: str, by: str = "") -> str:
    """Return SQL for the mean kills per operator and match (the operator leaderboard candidates).

    ``by`` is either empty or a list of grouping columns with a trailing comma.
    """
    return f"""(
        SELECT {by} match_id, operator_id, count(*) AS nb_rows,
               sum(nb_kills)::DOUBLE / count(*) AS nb_kills
        FROM {rows} GROUP BY ALL
    )"""


def player_totals(rows: str, by: str = "") -> str:
    """Return SQL for the total kills per player and match."""
    return f"""(
        SELECT {by} match_id, player_id, sum(nb_kills)::BIGINT AS nb_kills FROM {rows} GROUP BY ALL
    )"""


def match_scores(rows: str, by: str = "") -> str:
    """Return SQL for the highest player total per match (the match leaderboard candidates)."""
    return f"""(
        SELECT {by} match_id, max(nb_kills) AS nb_kills FROM {player_totals(rows, by)} GROUP BY ALL
    )"""


def union_boards(operator_entries: str, match_entries: str, by: str = "") -> str:
    """Return SQL for the union of the operator and match leaderboard entries."""
    return f"""(
        SELECT 'operator' AS board, {by} operator_id, match_id, nb_kills FROM {operator_entries}
        UNION ALL
        SELECT 'match', {by} NULL, match_id, nb_kills::DOUBLE FROM {match_entries}
    )"""


def board_candidates(rows: str, by: str = "") -> str:
    """Return SQL for the unranked candidates of both leaderboards."""
    return union_boards(operator_means(rows, by), match_scores(rows, by), by)


def top_n_per_group(
    entries: str, partition_by: str, limit: int | str | None = None, ties: str = ""
) -> str:
    """Return SQL that ranks ``entries`` per partition and keeps the top ``limit``, if given."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY {partition_by} ORDER BY nb_kills DESC, match_id {ties})::INT AS place
        FROM {entries} QUALIFY place <= {limit or "place"}
    )"""


def ranked_boards(entries: str, by: str = "", ties: str = "") -> str:
    """Return SQL for the top 100 entries per operator and the top 10 matches."""
    return top_n_per_group(
        entries, f"{by} board, operator_id", "if(board = 'match', 10, 100)", ties
    )


def daily_boards(rows: str) -> str:
    """Return SQL for both leaderboards of each day."""
    return ranked_boards(board_candidates(rows, "log_date,"), "log_date,")


SNAPSHOTS = union_boards("operator_snapshots", "match_snapshots", "log_date,")


def upserted_snapshots(rows: str) -> str:
    """Return SQL that upserts the leaderboards of ``rows`` into the existing snapshots by day."""
    return f"""(
        WITH fresh AS (SELECT * EXCLUDE (place) FROM {daily_boards(rows)})
        FROM fresh
        UNION ALL
        FROM {SNAPSHOTS} WHERE log_date NOT IN (SELECT log_date FROM fresh)
    )"""


def latest_week(snapshots: str) -> str:
    """Return SQL for the entries from each leaderboard's latest seven stored days."""
    return f"""(
        FROM {snapshots} QUALIFY dense_rank() OVER (PARTITION BY board ORDER BY log_date DESC) <= 7
    )"""


def report_lines(entries: str) -> str:
    """Return SQL for the lines of both reports for each ``as_of`` date in ``entries``."""
    return f"""(
        WITH kept AS {ranked_boards(entries, "as_of,")}
        SELECT board, as_of, 'operator_top100_' || strftime(as_of, '%Y%m%d.txt') AS file_name,
               row_number() OVER (PARTITION BY as_of ORDER BY operator_id)::INT AS line_no,
               operator_id || '|' || string_agg(match_id || ':' || nb_kills, ',' ORDER BY place)
                   AS line
        FROM kept WHERE board = 'operator' GROUP BY board, as_of, operator_id
        UNION ALL
        SELECT board, as_of, 'match_top10_' || strftime(as_of, '%Y%m%d.txt'), place,
               match_id || ':' || nb_kills::BIGINT
        FROM kept WHERE board = 'match'
    )"""


def run_day_reports(entries: str) -> str:
    """Return SQL for the lines of both reports of ``entries``, with the run date in file names."""
    return report_lines(f"(SELECT *, {RUN_DAY_LITERAL} AS as_of FROM {entries})")
