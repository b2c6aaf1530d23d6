"""Command-line interface with one subcommand per job."""

import argparse
import secrets
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from fragboard.functions.ids import UUID_LENGTH
from fragboard.game import WEEK_DAYS
from fragboard.operators.profiling import profile
from fragboard.operators.sampling import SAMPLE_MATCHES
from fragboard.operators.synthetic import BATCH_MATCHES
from fragboard.operators.validation import valid_rows
from fragboard.plans import backfill, catch_up, daily, exports, generate, reporting
from fragboard.plans.archive import LogArchive
from fragboard.plans.quarantine import SortedLines
from fragboard.plans.snapshot_files import export_snapshots
from fragboard.queries.catalog import get_all_queries
from fragboard.session import get_session
from fragboard.sources.logs import find_log_files, read_daily_logs, read_log
from fragboard.sources.roster import DEFAULT_ROSTER, Roster
from fragboard.sources.snapshots import SnapshotStore

_OPTIONS = {
    "log": {
        "required": True,
        "help": "a log file, or a folder whose files form one log",
    },
    "logs": {
        "required": True,
        "help": "a folder of daily logs, each with its day in its name",
    },
    "day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the run day, as YYYY-MM-DD",
    },
    "root": {"required": True, "help": "the folder of the snapshots and reports"},
    "output": {"required": True, "help": "the folder to write to"},
    "roster": {
        "help": "a Parquet table of operator_id values to use instead of the built-in ones"
    },
    "seed": {"type": int, "help": "makes the random values repeatable"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(
            get_session(settings={"spark.driver.memory": options.memory}), options
        )
    except (AnalysisException, OSError, ValueError) as error:
        print(f"fragboard: {error}", file=sys.stderr)
        return 1
    return 0


def _process(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store one day's leaderboards and publish the rolling reports."""
    store = SnapshotStore(spark, options.root)
    daily.process_and_report(store, options.log, options.day, _roster(spark, options))
    print(f"The reports are in {store.report_folder}")


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the rolling reports from the stored leaderboards."""
    store = SnapshotStore(spark, options.root)
    reporting.publish_reports(store, options.day, options.days, options.until)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process all pending daily logs and publish their reports."""
    store = SnapshotStore(spark, options.root)
    for day, outcome in catch_up.catch_up(
        store, options.logs, _roster(spark, options)
    ).items():
        print(day, outcome)


def _reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the leaderboards for days whose logs were redelivered."""
    store = SnapshotStore(spark, options.root)
    files = find_log_files(spark, options.logs)
    accepted_days = daily.process_delivery(store, files, _roster(spark, options))
    for day in sorted({file.day for file in files}):
        print(day, "replaced" if day in accepted_days else "refused")


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill placeholder leaderboards for the days before the run day."""
    store = SnapshotStore(spark, options.root)
    days = backfill.get_preceding_days(options.day, options.days)
    backfill_df = backfill.backfill(
        store, options.log, days, _roster(spark, options), options.force
    )
    print(f"Stored {backfill_df.count()} placeholder entries")


def _import_snapshots(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import leaderboards stored as one CSV file per day."""
    store = SnapshotStore(spark, options.root)
    backfill.import_snapshots(store, options.operator_boards, options.match_boards)


def _export_snapshots(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export each stored leaderboard as a CSV file named by date."""
    export_snapshots(SnapshotStore(spark, options.root), options.output)


def _replay_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay quarantined lines that now pass roster validation and update their leaderboards."""
    tables = SortedLines(spark, options.lines, _roster(spark, options))
    for day in tables.replay(SnapshotStore(spark, options.root)):
        print(day, "corrected")


def _expire_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the latest days to a new archive, retaining only leaderboards for older days."""
    archive = LogArchive(spark, options.archive)
    new_archive = LogArchive(spark, options.output)
    expired_days = archive.expire_into(
        new_archive, SnapshotStore(spark, options.root), options.days
    )
    print(f"Retired {len(expired_days)} days; {options.archive} is no longer needed")


def _generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a synthetic log."""
    kwargs = {
        "seed": _resolve_seed(options),
        "corruption_ratio": options.corruption_ratio,
        "roster": _roster(spark, options),
    }
    if options.millions is None:
        generate.generate_log(spark, options.output, options.matches, **kwargs)
    else:
        generate.generate_bulk_log(
            spark,
            options.output,
            options.millions,
            batch_size=options.batch_size,
            **kwargs,
        )


def _rehearse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run an end-to-end load test in an empty root, from backfill to reports."""
    store = SnapshotStore(spark, options.root)
    roster = _roster(spark, options)
    seed = _resolve_seed(options)
    timings = generate.rehearse(
        store, options.log, options.day, options.matches, seed, roster
    )
    for step, seconds in timings.items():
        print(f"{step} took {seconds:.1f} s")


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the valid rows of new log files to an archive."""
    files = LogArchive(spark, options.output).load_files(
        options.logs, _roster(spark, options)
    )
    print(f"Loaded {len(files)} new files")


def _anonymize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the valid rows of daily logs with anonymized match ids."""
    valid_df = valid_rows(read_daily_logs(spark, options.logs), _roster(spark, options))
    exports.export_anonymized(valid_df, options.output)


def _sample(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a sample of complete matches from a log."""
    valid_df = valid_rows(read_log(spark, options.log), _roster(spark, options))
    exports.export_sample(
        valid_df, options.output, _resolve_seed(options), options.matches
    )


def _profile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the profile of a log's valid rows."""
    metrics_df = profile(
        valid_rows(read_log(spark, options.log), _roster(spark, options))
    )
    for row in metrics_df.orderBy(
        "measure", metrics_df.item.try_cast("bigint")
    ).toLocalIterator():
        print(*row, sep="\t")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a directory of Parquet tables."""
    result_df = get_all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=UUID_LENGTH)


def _roster(spark: SparkSession, options: argparse.Namespace) -> Roster:
    return (
        Roster(spark.read.parquet(options.roster)) if options.roster else DEFAULT_ROSTER
    )


def _resolve_seed(options: argparse.Namespace) -> int:
    return secrets.randbits(63) if options.seed is None else options.seed


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fragboard", description="Leaderboards from match logs."
    )
    parser.add_argument(
        "--memory", default="4g", help="Spark's heap, unless spark-submit set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(f"--{option}", **_OPTIONS[option])
        return command

    add_command("process", _process, "log", "day", "root", "roster")
    add_command("catch-up", _catch_up, "logs", "root", "roster")
    add_command("reprocess", _reprocess, "logs", "root", "roster")
    add_command("archive", _archive, "logs", "output", "roster")
    add_command("anonymize", _anonymize, "logs", "output", "roster")
    add_command("profile", _profile, "log", "roster")
    add_command("export-snapshots", _export_snapshots, "root", "output")

    command = add_command("replay-quarantine", _replay_quarantine, "root", "roster")
    command.add_argument(
        "--lines", required=True, help="the folder of the sorted lines"
    )

    command = add_command("expire-archive", _expire_archive, "root", "output")
    command.add_argument("--archive", required=True, help="the folder of the archive")
    command.add_argument(
        "--days", type=int, default=WEEK_DAYS, help="days that keep their rows"
    )

    command = add_command("report", _report, "day", "root")
    command.add_argument(
        "--days", type=int, default=WEEK_DAYS, help="stored days to merge"
    )
    command.add_argument(
        "--until",
        type=date.fromisoformat,
        default=date.max,
        help="leave out later snapshots",
    )

    command = add_command("sample", _sample, "log", "output", "seed", "roster")
    command.add_argument(
        "--matches", type=int, default=SAMPLE_MATCHES, help="matches to keep"
    )

    command = add_command("backfill", _backfill, "log", "day", "root", "roster")
    command.add_argument(
        "--days", type=int, default=backfill.BACKFILL_DAYS, help="days to fill"
    )
    command.add_argument("--force", action="store_true", help="replace real boards too")

    command = add_command("import-snapshots", _import_snapshots, "root")
    command.add_argument(
        "--operator-boards", required=True, help="a folder of YYYYMMDD.csv files"
    )
    command.add_argument(
        "--match-boards", required=True, help="a folder of YYYYMMDD.csv files"
    )

    command = add_command("generate", _generate, "output", "seed", "roster")
    size_group = command.add_mutually_exclusive_group(required=True)
    size_group.add_argument(
        "--matches", type=int, help="matches that share one pool of players"
    )
    size_group.add_argument(
        "--millions", type=float, help="millions of matches, in separate batches"
    )
    command.add_argument(
        "--batch-size", type=int, default=BATCH_MATCHES, help="matches per batch"
    )
    command.add_argument(
        "--corruption-ratio", type=float, default=0, help="share of damaged rows"
    )

    command = add_command("rehearse", _rehearse, "log", "day", "root", "seed", "roster")
    command.add_argument(
        "--matches", type=int, required=True, help="matches in the test log"
    )

    queries = get_all_queries()
    command = add_command("query", _query)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in queries.items()
    )
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument("--data", required=True, help="the folder of the tables")
    command.add_argument(
        "--output", help="a new folder for the result; else its head is printed"
    )
    return parser
