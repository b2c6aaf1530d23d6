"""Streaming jobs that update the daily leaderboards and the rolling reports."""

import json
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from fragboard.functions.packing import pack_ids, unpack_ids
from fragboard.game import MATCH_BOARD_SIZE
from fragboard.operators.boards import select_top_entries
from fragboard.operators.scores import compute_player_match_totals, aggregate_kills
from fragboard.operators.validation import valid_rows
from fragboard.plans.reporting import publish_reports
from fragboard.sources.files import Location
from fragboard.sources.logs import parse_lines
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import MATCH_SNAPSHOT_SCHEMA, SnapshotStore
from fragboard.streaming.feeds import create_batch_table, with_batch_id, start
from fragboard.streaming.reserves import IncrementalBoards

_DAY_KEY = ["log_date"]
_SUM_COLUMNS = ("nb_rows", "total_kills")

# With two aggregates per slot, this stays below Spark's 100-column limit for whole-stage codegen.
_MAX_SLOTS = 32
_SLOTS_FILE = "slots.json"


class StreamingOperatorBoards:
    """Refreshes the operator leaderboard for each day present in a micro-batch of log rows.

    The state store holds running sums per match and operator. Only the sums updated by a batch are
    ranked, against the candidates retained by `IncrementalBoards`.

    State store overhead grows with the number of keys, so operators are pivoted into column slots
    under one key per day and match. Slots are assigned on the first start. Operators without a
    slot get their own state keys.
    """

    def __init__(self, store: SnapshotStore, roster: Roster = DEFAULT_ROSTER):
        self._store, self._roster = store, roster
        self._root = f"{store.root}/live_operator_boards"
        self._boards = IncrementalBoards(store.spark, self._root)

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of log rows; see `feeds.start` for ``every``."""
        slots = self._slots()
        operator = col("operator_id")
        overflow_key = when(~operator.isin(slots), operator).alias("own_key")
        grouped = pack_ids(valid_rows(log_df, self._roster)).groupBy(
            *_DAY_KEY, overflow_key, "match_id"
        )
        slot_filters = [
            *[operator == operator_id for operator_id in slots],
            ~operator.isin(slots),
        ]
        sums_df = grouped.agg(
            *[
                agg
                for slot, cond in enumerate(slot_filters)
                for agg in _build_slot_aggregates(slot, cond)
            ]
        )
        return start(
            sums_df, partial(self._refresh, slots), self._root, every, large_state=True
        )

    def _slots(self) -> list[int]:
        """Return each slot's operator id, persisted so it matches the state if the roster changes."""
        root = Location(self._store.spark, self._root)
        if not (root / _SLOTS_FILE).exists():
            slots = (
                [] if (root / "progress").exists() else self._roster.lowest(_MAX_SLOTS)
            )
            root.write_note(_SLOTS_FILE, json.dumps(list(dict.fromkeys(slots))))
        return json.loads((root / _SLOTS_FILE).read_note())

    def _refresh(
        self, slots: list[int], updated_sums_df: DataFrame, batch_id: int
    ) -> None:
        slot_structs = [
            struct(
                operator.alias("operator_id"),
                *[col(f"{c}_{slot}").alias(c) for c in _SUM_COLUMNS],
            )
            for slot, operator in enumerate([*map(lit, slots), col("own_key")])
        ]
        sums_df = updated_sums_df.select(
            *_DAY_KEY, "match_id", inline(array(*slot_structs))
        )
        if (
            boards_df := self._boards.update(sums_df.filter("nb_rows > 0"), batch_id)
        ) is not None:
            self._store.replace_operator_boards(boards_df)


def _build_slot_aggregates(slot: int, slot_filter: Column) -> list[Column]:
    kills = when(slot_filter, col("nb_kills"))
    return [
        count(kills).alias(f"nb_rows_{slot}"),
        F.sum(kills).alias(f"total_kills_{slot}"),
    ]


class StreamingMatchBoards:
    """Refreshes the match leaderboard for each day present in a micro-batch of log rows.

    The state store holds running totals per player. Totals never decrease, so a match on the final
    leaderboard was among the top updated matches of the batch that set its score. Storing only the
    top matches of each batch is therefore enough, and earlier rows are never reprocessed.
    """

    def __init__(self, store: SnapshotStore, roster: Roster = DEFAULT_ROSTER):
        self._store, self._roster = store, roster
        self._root = f"{store.root}/live_match_boards"
        self._leaders = create_batch_table(
            store.spark, f"{self._root}/leaders", MATCH_SNAPSHOT_SCHEMA
        )

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of log rows; see `feeds.start` for ``every``."""
        totals_df = compute_player_match_totals(
            pack_ids(valid_rows(log_df, self._roster)), _DAY_KEY
        )
        return start(totals_df, self._refresh, self._root, every, large_state=True)

    def _refresh(self, updated_totals_df: DataFrame, batch_id: int) -> None:
        top_matches_df = unpack_ids(self._best(updated_totals_df))
        days = self._leaders.replace_and_list(with_batch_id(top_matches_df, batch_id))
        self._store.replace_match_boards(self._best(self._leaders.read(days)))

    @staticmethod
    def _best(totals_df: DataFrame) -> DataFrame:
        scores_df = totals_df.groupBy("log_date", "match_id").agg(
            F.max("nb_kills").alias("nb_kills")
        )
        return select_top_entries(scores_df, _DAY_KEY, MATCH_BOARD_SIZE).drop("place")


class StreamingReports:
    """Streaming version of the daily job: each batch refreshes the affected days and both reports.

    The state store holds running kill aggregates, and `IncrementalBoards` ranks those updated by a
    batch. The reports are named after the latest stored day.
    """

    def __init__(self, store: SnapshotStore, roster: Roster = DEFAULT_ROSTER):
        self._store, self._roster = store, roster
        self._root = f"{store.root}/live_reports"
        self._boards = IncrementalBoards(store.spark, self._root)

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of raw log lines; see `feeds.start` for ``every``."""
        aggregates_df = aggregate_kills(
            pack_ids(valid_rows(parse_lines(lines_df), self._roster)), _DAY_KEY
        )
        return start(aggregates_df, self._refresh, self._root, every, large_state=True)

    def report_day(self) -> date | None:
        """Return the date of the current reports, or None if the store is empty."""
        days = self._store.operator_boards.days() + self._store.match_boards.days()
        return max(days, default=None)

    def _refresh(self, updated_aggregates_df: DataFrame, batch_id: int) -> None:
        if (
            boards_df := self._boards.update(updated_aggregates_df, batch_id)
        ) is not None:
            self._store.replace(boards_df)
        if day := self.report_day():
            publish_reports(self._store, day)
