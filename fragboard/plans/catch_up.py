"""Process a backlog of daily logs."""

from datetime import date

from fragboard.plans.daily import process_delivery
from fragboard.plans.reporting import publish_reports_as_of
from fragboard.sources.files import Location
from fragboard.sources.logs import find_log_files
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import SnapshotStore

DONE = "done"
FAILED = "failed"

DAYS_PER_STEP = 7


def read_journal(store: SnapshotStore) -> dict[date, str]:
    """Return the status, `DONE` or `FAILED`, of every day that `catch_up` has processed."""
    return {
        date.fromisoformat(entry.name): entry.read_note()
        for entry in _get_journal_location(store).children()
    }


def catch_up(
    store: SnapshotStore,
    log_folder: str,
    roster: Roster = DEFAULT_ROSTER,
    days_per_step: int = DAYS_PER_STEP,
) -> dict[date, str]:
    """Store leaderboards and publish reports for each pending day, and return the statuses.

    Days are processed oldest first, ``days_per_step`` per scan. A day is journaled only after its
    reports are published, so a partially written day is reprocessed on restart. A day without valid
    rows is marked as failed, keeps its snapshots, gets no report and is retried on the next run.
    """
    journal = read_journal(store)
    pending_files = [
        f for f in find_log_files(store.spark, log_folder) if journal.get(f.day) != DONE
    ]
    pending_days = sorted({file.day for file in pending_files})
    statuses = {}
    for start in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[start : start + days_per_step]
        stored_days = process_delivery(
            store, [file for file in pending_files if file.day in batch_days], roster
        )
        if stored_days:
            publish_reports_as_of(store, stored_days)
        for day in batch_days:
            statuses[day] = DONE if day in stored_days else FAILED
            _get_journal_location(store).write_note(day.isoformat(), statuses[day])
    return statuses


def _get_journal_location(store: SnapshotStore) -> Location:
    return Location(store.spark, store.root) / "journal"
