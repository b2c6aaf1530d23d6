"""Tests that the streaming operator leaderboards keep few keys in the state store."""

from fragboard.sources.logs import DATED_LOG_SCHEMA
from fragboard.sources.roster import Roster
from fragboard.streaming.boards import StreamingOperatorBoards
from fragboard.streaming.feeds import read_parquet_stream
from tests import datasets
from tests.support import collect_row_counts, row


def test_operators_share_state_key_and_keep_aggregates_when_roster_grows(
    spark, store, tmp_path
):
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def run_and_count_updated_keys(operator_ids: list[int], kills: int) -> int:
        rows = [
            row(1, 1, operator_id, kills if operator_id != 24 else 1)
            for operator_id in operator_ids
        ]
        datasets.write_table(source_dir / f"{kills}.parquet", "match_log", rows)
        job = StreamingOperatorBoards(store, Roster(operator_ids))
        query = job.start(read_parquet_stream(spark, source_dir, DATED_LOG_SCHEMA, 1))
        query.awaitTermination()
        return query.recentProgress[0].stateOperators[0].numRowsUpdated

    assert run_and_count_updated_keys([14, 24, 30], kills=4) == 1
    assert run_and_count_updated_keys([7, 14, 24], kills=2) == 2
    scores = collect_row_counts(store.read_operator_boards(), "operator_id", "nb_kills")
    assert scores == {(7, 2.0): 1, (14, 3.0): 1, (24, 1.0): 1, (30, 4.0): 1}
