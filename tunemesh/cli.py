"""Command-line interface with one subcommand per job and an option for each keyword-only job parameter."""

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Sequence

from tunemesh.jobs import JOBS
from tunemesh.session import build_session
from tunemesh.sources.stored import publish_table
from tunemesh.workspace import temporary_tables

COMMON_OPTIONS = {
    "output": "the folder for the job's tables, models and checkpoints; use it again to resume",
    "audio_root": "read audio from this folder tree instead of the audio_files table",
    "csv_root": "read exports from this folder tree instead of the metadata_files table",
    "index_path": "use the index that build_knn_index saved here instead of the feature store",
    "decoder": "a function from bytes to (samples, rate) for files that are not integer PCM",
}


def _get_keyword_params(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser, name: str, annotation, default) -> None:
    if typing.get_origin(annotation) in (types.UnionType, typing.Union):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(annotation) is tuple:
        kwargs = {"nargs": "+", "type": typing.get_args(annotation)[0]}
    elif typing.get_origin(annotation) is Callable:
        kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    else:
        kwargs = {"type": annotation}
    help_text = (
        COMMON_OPTIONS.get(name)
        if default is None
        else f"default: {getattr(default, '__name__', default)}"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tunemesh", description="Audio features, track similarity and recommendation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", default=".", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            help="replace the table at this path with the result instead of showing it",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to show"
        )
        for param in _get_keyword_params(job):
            if dataclasses.is_dataclass(param.annotation):
                group = subparser.add_argument_group(
                    param.name, inspect.getdoc(param.annotation)
                )
                for field in dataclasses.fields(param.annotation):
                    _add_option(
                        group,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def job_settings(args: argparse.Namespace) -> dict:
    """Build the selected job's keyword arguments from the parsed CLI arguments."""

    def get_arg(name: str):
        value = getattr(args, name)
        return tuple(value) if isinstance(value, list) else value

    def resolve_param(param: inspect.Parameter):
        if dataclasses.is_dataclass(param.annotation):
            return param.annotation(
                *(get_arg(field.name) for field in dataclasses.fields(param.annotation))
            )
        return get_arg(param.name)

    return {param.name: resolve_param(param) for param in _get_keyword_params(args.job)}


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tunemesh").setLevel(logging.INFO)
    spark = build_session(f"tunemesh {args.job.__name__}")
    with temporary_tables(spark):
        result_df = args.job(spark, args.data, **job_settings(args))
        if args.result:
            publish_table(result_df, args.result)
        else:
            result_df.show(args.show, truncate=80)
