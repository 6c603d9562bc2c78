"""Command-line interface to list and run jobs, run configured streams and load captures."""

import argparse
import inspect
import logging
import signal
from collections.abc import Sequence
from itertools import groupby

from advertide.catalog import get_all_jobs
from advertide.session import build_session
from advertide.settings import SettingsError, read_settings
from advertide.streaming.captures import count_daily_line_outcomes, load_captures


def _list_jobs(_: argparse.Namespace) -> None:
    for module, jobs in groupby(
        get_all_jobs().values(), key=lambda job_fn: job_fn.__module__
    ):
        print(module)
        for job_fn in jobs:
            print(f"  {job_fn.__name__:30} {inspect.getdoc(job_fn).splitlines()[0]}")


def _parse_option_value(parameter: inspect.Parameter, text: str) -> str | int:
    if parameter.annotation is not int:
        return text
    if not text.isdecimal():
        raise SettingsError(f"{parameter.name} takes a whole number, not {text!r}")
    return int(text)


def _run_job(args: argparse.Namespace) -> None:
    job_fn = get_all_jobs().get(args.job)
    if job_fn is None:
        raise SettingsError(
            f"there is no job named {args.job!r}; 'advertide list' shows them all"
        )
    options = dict(args.option) | ({"out_dir": args.out} if args.out else {})
    parameters = inspect.signature(job_fn).parameters
    if unknown := options.keys() - list(parameters)[2:]:
        raise SettingsError(f"{args.job} does not take {', '.join(sorted(unknown))}")
    options = {
        name: _parse_option_value(parameters[name], text)
        for name, text in options.items()
    }

    result = job_fn(build_session(dict(args.conf)), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _run_stream(args: argparse.Namespace) -> None:
    deployment = read_settings(args.settings)
    spark = build_session(dict(args.conf))
    # Handle SIGTERM like Ctrl-C: all queries stop, and incomplete batches are replayed on restart.
    previous_handler = signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        deployment.run(spark, live=not args.backlog)
    except KeyboardInterrupt:
        print("stopped; the next start resumes from the checkpoints")
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _load_captures(args: argparse.Namespace) -> None:
    spark = build_session(dict(args.conf))
    daily_counts = count_daily_line_outcomes(
        spark, load_captures(spark, args.captures, args.out)
    )
    daily_counts.orderBy("capture_date", ascending=False).show()


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    conf_parser = argparse.ArgumentParser(add_help=False)
    conf_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    parser = argparse.ArgumentParser(
        prog="advertide", description="Job-advert analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="show every job").set_defaults(action=_list_jobs)

    run = commands.add_parser(
        "run", parents=[conf_parser], help="run a job on a folder of tables"
    )
    run.add_argument("job", help="the name of the job")
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run.add_argument("--out", help="where the job keeps its own tables and checkpoints")
    run.add_argument(
        "--option", help="a further argument of the job", **key_value_kwargs
    )
    run.add_argument("--save", help="write the result to this new Parquet folder")
    run.add_argument(
        "--rows", type=int, default=20, help="rows to show of an unsaved result"
    )
    run.set_defaults(action=_run_job)

    stream = commands.add_parser(
        "stream", parents=[conf_parser], help="run a configured stream"
    )
    stream.add_argument("settings", help="a TOML file; see the examples folder")
    stream.add_argument(
        "--backlog", action="store_true", help="end when no input is waiting"
    )
    stream.set_defaults(action=_run_stream)

    load = commands.add_parser(
        "load-captures", parents=[conf_parser], help="load feed capture files"
    )
    load.add_argument("captures", help="a folder of capture_date=YYYY-MM-DD folders")
    load.add_argument(
        "--out", required=True, help="where the tables and the checkpoint go"
    )
    load.set_defaults(action=_load_captures)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("advertide").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.action(args)
    except SettingsError as error:
        parser.error(str(error))
