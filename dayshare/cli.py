"""Command-line interface: one subcommand per query, with an option for each query parameter."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

import dayshare
from dayshare.model.settings import ModelSettings
from dayshare.operators.postprocess import Corrections
from dayshare.queries.catalog import QUERIES
from dayshare.session import build_session


def from_json(kind: type, text: str):
    """Parse JSON settings such as '{"num_leaves": 50}' into ``kind``. Omitted fields keep their defaults."""
    try:
        return kind(**json.loads(text))
    except (TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def setting(text: str) -> tuple[str, str]:
    """Parse a KEY=VALUE argument."""
    key, value = text.split("=", 1)
    return key, value


_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    ModelSettings: partial(from_json, ModelSettings),
    Corrections: partial(from_json, Corrections),
}


def build_parser(
    queries: Mapping[str, Callable] = QUERIES, purpose: str = dayshare.__doc__
) -> argparse.ArgumentParser:
    """Build the argument parser, deriving each subcommand from its query's signature and docstring."""
    parser = argparse.ArgumentParser(prog="dayshare", description=purpose)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in queries.items():
        description = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for param in _get_optional_parameters(query):
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_argument_kwargs(param)
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new path",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="else print this many of its rows",
        )
        subparser.add_argument(
            "--master", help="such as local[8]; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _get_optional_parameters(query: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(query).parameters.values()
        if param.default is not param.empty
    ]


def _build_argument_kwargs(param: inspect.Parameter) -> dict:
    arg_type = param.annotation
    kwargs = {"default": param.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return kwargs | {"action": "store_true"}
    if typing.get_origin(arg_type) is Sequence:
        kwargs["nargs"] = "+"
    if typing.get_origin(arg_type) in (Sequence, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    return kwargs | {"type": _ARGUMENT_PARSERS.get(arg_type, arg_type)}


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, Callable] = QUERIES,
    purpose: str = dayshare.__doc__,
) -> None:
    """Run one query, and print or save its result."""
    args = build_parser(queries, purpose).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dayshare").setLevel(logging.INFO)

    query = queries[args.query]
    query_kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_optional_parameters(query)
    }
    result_df = query(
        build_session(args.master, dict(args.conf or [])), args.data_dir, **query_kwargs
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=40)
