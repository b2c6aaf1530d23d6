"""Small test datasets. All rows, including the corrupt ones, are synthetic."""

import random
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fragboard.game import OPERATOR_IDS
from tests.support import line, match, october, player

_DAY = pa.date32()
_TEXT = pa.string()
_LONG = pa.int64()
_LOG_LINE_COLUMNS = {"log_date": _DAY, "line_no": _LONG, "line": _TEXT}
SCHEMAS = {
    "match_log": {
        "log_date": _DAY,
        "player_id": _TEXT,
        "match_id": _TEXT,
        "operator_id": _LONG,
        "nb_kills": pa.int16(),
    },
    "log_lines": _LOG_LINE_COLUMNS,
    "resent_lines": _LOG_LINE_COLUMNS,
    "operator_snapshots": {
        "log_date": _DAY,
        "operator_id": _LONG,
        "match_id": _TEXT,
        "nb_kills": pa.float64(),
    },
    "match_snapshots": {"log_date": _DAY, "match_id": _TEXT, "nb_kills": _LONG},
    "operator_roster": {"operator_id": _LONG},
}

INVALID_IDS = [
    None,
    "",
    " ",
    "not-a-uuid",
    match(1).upper(),
    f" {match(1)}",
    f"{match(1)}\n",
    match(1)[:-1],
    f"{match(1)[:-1]}\n",
    f"{match(1)}0",
    f"a{match(1)[:-1]}",
    match(1).replace("-4", "-1"),
    match(1).replace("-8", "-c"),
    match(1).replace("4", "４"),
    match(1).replace("-4", "-5"),
    match(1).replace("-8", "-7"),
    *[
        f"{match(1)[:pos]}{bad_char}{match(1)[pos + 1 :]}"
        for pos in (0, 8, 9, 15, 20, 35)
        for bad_char in "gA"
    ],
    'comma, "quote" and\r\nbreak',
    "back\\slash\\",
    "x" * 30_000,
]

EDGE_CASE_VALID_LINES = [
    line(1, 1, "+14", "02"),
    line(1, 1, "0" * 22 + "14", "-0"),
    f"{line(1, 1)},",
    f"{line(1, 1)},retry,3",
    f'{line(1, 1)},"lag, réseau"',
    f'{line(1, 1)},"never closed',
    line(1, 1) + "," * 200_000,
    f'"{player(1)}","{match(1)}","14","2"',
]

INVALID_LINES = [
    f"\ufeff{line(1, 1)}",
    "",
    "   ",
    ",,,",
    "# log rotated",
    "player_id,match_id,operator_id,nb_kills",
    line(1, 1).replace(",", ";"),
    line(1, 1).replace(",", "\t"),
    line(1, 1)[:-2],
    line(1, 1) * 2,
    f" {line(1, 1)}",
    f"\0{player(1)}\0,{match(1)},14,1",
    f'"{player(1)},{match(1)}",14,1',
    f'"{player(1)}","","14","2"',
    f'"{player(1)}","{match(1)}","14","2',
    f'"a ""quoted"" name",{match(1)},14,1',
    f"{player(1)},{match(1).upper()},14,1",
    *[
        line(1, 1, operator=text)
        for text in ("", "abc", "0", "270", "-3", "0x0e", "9" * 22)
    ],
    *[
        line(1, 1, kills=text)
        for text in ("", "2.0", " 2", "2 ", "２", "+", "-1", "5", "65538")
    ],
]


def write_table(path: Path, table_name: str, rows) -> None:
    columns = SCHEMAS[table_name]
    records = [dict(zip(columns, values, strict=True)) for values in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write(folder: Path, **tables) -> str:
    """Write a dataset as Parquet. Omitted tables are empty, but the roster has a default."""
    tables.setdefault("operator_roster", [(operator,) for operator in OPERATOR_IDS])
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_random_rows(
    seed: int, days, nb_matches: int, operators=(14, 24, 253)
) -> list[tuple]:
    """Generate valid log rows with ties, duplicates, late arrivals and skewed keys.

    The hot keys are a bot player and a single match that holds a third of the rows.
    """
    rng = random.Random(seed)
    days = [october(day) for day in days]
    rows = []
    for _ in range(nb_matches):
        match_id = str(uuid.UUID(int=rng.getrandbits(128), version=4))
        first_player = rng.randrange(1, 40, 4)
        start_index = rng.randrange(len(days))
        player_numbers = [
            0,
            *range(first_player, first_player + rng.choice([0, 1, 3, 9, 10])),
        ]
        for _ in range(rng.choice([1, 2, 5, 25, 40])):
            day = (
                days[start_index]
                if rng.random() < 0.9
                else rng.choice(days[start_index:])
            )
            values = (
                player(rng.choice(player_numbers)),
                match_id,
                rng.choice(operators),
                rng.randrange(5),
            )
            rows += [(day, *values)] * rng.choice([1, 1, 1, 2])
    rows += [
        (
            rng.choice(days),
            player(rng.randrange(60)),
            match(0),
            operators[0],
            rng.randrange(2),
        )
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return rows


def rows_to_log_lines(rows) -> list[tuple]:
    """Serialize log rows to (log_date, line_no, line) tuples."""
    return [
        (day, 3 * n, ",".join(map(str, fields)))
        for n, (day, *fields) in enumerate(rows)
    ]


def write_edge_case_dataset(folder: Path) -> str:
    """Write a dataset with a custom roster, date gaps, days after the run date and invalid data."""
    operators = (7, 14, 253, 300)
    log_rows = generate_random_rows(
        1, [3, 4, 9, 20, 21, 22, 24, 25, 26, 27, 30], 260, operators
    )
    log_rows += [(october(26), bad_id, match(2), 14, 1) for bad_id in INVALID_IDS]
    log_rows += [(october(31), player(2), bad_id, 14, 1) for bad_id in INVALID_IDS]
    log_rows += [
        (october(23), player(2), match(2), bad_operator, 1)
        for bad_operator in (None, 0, -3, 24, 2**40)
    ]
    log_rows += [
        (october(27), player(2), match(2), 14, bad_kills)
        for bad_kills in (None, -1, 5, 258)
    ]
    log_rows += [
        (october(27), None, None, None, None),
        (october(27), None, match(3), 24, 9),
    ] * 2

    def number_lines(day: int, texts) -> list[tuple]:
        return [(october(day), 3 * n + 1, text) for n, text in enumerate(texts)]

    lines = rows_to_log_lines(generate_random_rows(2, [23, 25, 27, 28], 60, operators))
    lines += number_lines(27, EDGE_CASE_VALID_LINES + INVALID_LINES) + number_lines(
        24, INVALID_LINES
    )
    resent_lines = [
        (day, -n - 1, text) for day, n, text in lines if day == october(25) and n % 7
    ]
    resent_lines += rows_to_log_lines(
        generate_random_rows(3, [22, 25], 10, operators)
    ) + number_lines(27, INVALID_LINES)

    snapshot_match_ids = [match(5), match(6), "", " padded ", 'a,"b"', "café"]
    return write(
        folder,
        match_log=log_rows,
        log_lines=lines,
        resent_lines=resent_lines,
        operator_snapshots=[
            (october(day), operator, match_id, (day + position) % 13 / 3)
            for day in (2, 10, 11, 12, 20, 21, 24, 27, 29)
            for operator in (14, 99)
            for position, match_id in enumerate(snapshot_match_ids)
        ],
        match_snapshots=[
            (october(day), match_id, day * position % 50)
            for day in (1, 10, 24, 26)
            for position, match_id in enumerate(snapshot_match_ids)
        ],
        operator_roster=[(operator,) for operator in (*operators, 1, 2, 3)],
    )
