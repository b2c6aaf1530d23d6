"""Game and leaderboard constants."""

# The operators (playable characters) released so far, used when no roster table is given.
OPERATOR_IDS = (
    14,
    24,
    30,
    46,
    64,
    72,
    73,
    84,
    100,
    107,
    109,
    112,
    130,
    132,
    173,
    193,
    194,
    211,
    230,
    233,
    237,
    241,
    245,
    253,
)

# Valid range of the kill count in a single log row.
MIN_KILLS = 0
MAX_KILLS = 4
KILL_COUNTS = range(MIN_KILLS, MAX_KILLS + 1)

# Player count of a typical match, and the distribution and bounds of log rows per match.
PLAYERS_PER_MATCH = 10
MATCH_SIZE_MEAN = 55.833
MATCH_SIZE_STDDEV = 9.333
MIN_MATCH_SIZE = 25
MAX_MATCH_SIZE = 82

# Entries per operator on the operator leaderboard, entries on the match leaderboard, days per week.
OPERATOR_BOARD_SIZE = 100
MATCH_BOARD_SIZE = 10
WEEK_DAYS = 7

# Values of the ``board`` column in tables that contain both leaderboards.
OPERATOR_BOARD = "operator"
MATCH_BOARD = "match"

# The fields of a log line, in order.
LOG_COLUMNS = ("player_id", "match_id", "operator_id", "nb_kills")
