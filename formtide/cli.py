"""Run a batch job on stored tables, stream incoming files, or compact a table."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formtide.registry import JOBS, STREAMS
from formtide.session import local_session
from formtide.sources.compaction import TARGET_BYTES, compact_table, list_replaced_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    arguments = vars(build_parser().parse_args(argv))
    handler = arguments.pop("run")
    cores = arguments.pop("local")
    handler(
        local_session(cores) if cores else SparkSession.builder.getOrCreate(),
        **arguments,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser for ``follow``, ``compact`` and each job, with job parameters as options."""
    parser = argparse.ArgumentParser(prog="formtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0]
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        command.set_defaults(run=handler)
        return command

    _add_follow_arguments(
        add_command("follow", inspect.getdoc(_run_stream), _run_stream)
    )
    _add_compact_arguments(add_command("compact", inspect.getdoc(_compact), _compact))
    for name, job in JOBS.items():
        _add_job_arguments(
            add_command(name, inspect.getdoc(job), partial(_run_job, job)), job
        )
    return parser


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    result: str | None,
    **parameters: object,
) -> None:
    result_df = job(spark, **parameters)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(truncate=40)


def _run_stream(
    spark: SparkSession,
    stream: str,
    inbox_dir: str,
    out_dir: str,
    every: str | None,
    max_files: int | None,
    disorder_seconds: int,
) -> None:
    """Run a streaming job on new files in its input directories, resuming from its checkpoint."""
    options = {
        "max_files_per_batch": max_files,
        "disorder": timedelta(seconds=disorder_seconds),
    }
    job = STREAMS[stream].build(
        *STREAMS[stream].inboxes(spark, inbox_dir, **options), out_dir
    )
    if every:
        job.start(every).awaitTermination()
    else:
        job.drain()


def _compact(spark: SparkSession, table_dir: str, target_bytes: int) -> None:
    """Compact the small files in a Parquet table and print the paths of the replaced files."""
    compact_table(spark, table_dir, target_bytes)
    for path in list_replaced_files(spark, table_dir):
        print(path)


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    command.add_argument("data_dir", help="folder that holds the raw tables")
    command.add_argument(
        "--result", help="new folder for the result; default: show some rows"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        add_option = partial(command.add_argument, f"--{name.replace('_', '-')}")
        default = parameter.default
        if name == "out_dir":
            add_option(help="folder for the job's stores, models and checkpoints")
        elif parameter.annotation == datetime | None:
            add_option(
                type=_parse_timestamp,
                help="ISO date or time; UTC unless it names an offset",
            )
        elif parameter.annotation == date | None:
            add_option(type=date.fromisoformat, help="ISO date of a UTC day")
        elif isinstance(default, int | float | str):
            add_option(type=type(default), default=default, help=f"default: {default}")


def _add_follow_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("stream", choices=STREAMS)
    command.add_argument("inbox_dir", help="folder with a subfolder per log")
    command.add_argument(
        "out_dir", help="folder for the stream's tables and checkpoint"
    )
    command.add_argument(
        "--every", help="interval such as '1 minute'; default: catch up and stop"
    )
    command.add_argument(
        "--max-files", type=int, help="most files to take into one batch"
    )
    command.add_argument(
        "--disorder-seconds",
        type=int,
        default=0,
        help="how far files may be out of arrival order",
    )


def _add_compact_arguments(command: argparse.ArgumentParser) -> None:
    command.add_argument("table_dir", help="folder of the table")
    command.add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="size of a file"
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
