"""Command-line interface: `python -m tablevec <job> --source <tables> [job options]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import tablevec
from tablevec.operators.embedding import Embedder, Model, ModelEmbedder
from tablevec.plans.index import (
    history,
    maintenance,
    reconciliation,
    reports,
    transfer,
    uploads,
)
from tablevec.plans.products import (
    backlog,
    embeddings,
    hosted,
    models,
    recommendations,
    search,
    text_search,
)
from tablevec.plans.refresh import (
    any_table,
    audits,
    cycle,
    incremental,
    ingest,
    jobs,
    runs,
)
from tablevec.plans.salesreps import performance, reach
from tablevec.plans.stages import encoding, fetching, loading
from tablevec.plans.stores import forecast, profiles, purchases, segments, similarity
from tablevec.session import build_session
from tablevec.sources.jdbc import JdbcWarehouse
from tablevec.sources.warehouse import CatalogWarehouse, Source
from tablevec.streaming import transactions, vectors
from tablevec.streaming.runner import Pace

Job = Callable[..., DataFrame]

_OPTION_HELP = {
    "source": "a folder of Parquet tables, a jdbc: URL, extracts:<folder> or 'catalog'",
    "index": "the folder of the vector table",
    "output": "the folder for the models, reports or tables that the job stores",
    "only": "the namespaces to refresh; default: all five",
    "embedder": "an embedder, or a function from texts to vectors; default: word hashing",
    "connect": "what opens a client of the external store",
    "model": "a function from a list of texts to their vectors",
    "on_error": "continue, stop or raise: what to do when the store refuses a call",
}

_JOB_MODULES = (
    *(jobs, runs, cycle, incremental, any_table, audits, ingest),
    *(uploads, transfer, reconciliation, maintenance, reports, history),
    *(embeddings, backlog, hosted, search, text_search, recommendations, models),
    *(segments, similarity, profiles, forecast, purchases, performance, reach),
    *(transactions, vectors),
    *(fetching, encoding, loading),
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions whose first parameters are `spark` and `source`, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each job parameter."""
    parser = argparse.ArgumentParser(prog="tablevec", description=tablevec.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--source", required=True, help=_OPTION_HELP["source"])
        subparser.add_argument(
            "--source-settings", help="JSON file: names, connection, slices"
        )
        subparser.add_argument(
            "--result", help="a new folder for the result; else it is shown"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job. Any failure exits the process with an error."""
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tablevec").setLevel(logging.INFO)
    name = options.pop("job")
    result_path = options.pop("result")
    spark = build_session(f"tablevec {name}")
    source = _open_source(spark, options.pop("source"), options.pop("source_settings"))
    kwargs = {key: value for key, value in options.items() if value is not None}
    if trigger := {
        key: kwargs.pop(key) for key in ("files_per_batch", "interval") if key in kwargs
    }:
        kwargs["pace"] = Pace(**trigger)
    result_df = offered[name](spark, source, **kwargs)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=32)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    """Add a command-line option for a job parameter, based on its type hint."""
    flag = "--" + parameter.name.replace("_", "-")
    is_required = parameter.default is parameter.empty
    default_help = (
        None
        if is_required or parameter.default is None
        else f"default: {parameter.default}"
    )
    kwargs = {
        "required": is_required,
        "help": _OPTION_HELP.get(parameter.name, default_help),
    }
    if parameter.default is None:
        hint = typing.get_args(hint)[0]
    if hint is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="the most new files in one batch"
        )
        parser.add_argument(
            "--interval", help="keep running, with a batch every so often"
        )
    elif hint is Embedder:
        parser.add_argument(flag, type=_embedder, metavar="MODULE:NAME", **kwargs)
    elif typing.get_origin(hint) is Callable:
        parser.add_argument(
            flag, type=pkgutil.resolve_name, metavar="MODULE:NAME", **kwargs
        )
    elif typing.get_origin(hint) is Sequence:
        parser.add_argument(flag, nargs="*", type=typing.get_args(hint)[0], **kwargs)
    elif hint is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    else:
        parser.add_argument(flag, type=hint, **kwargs)


def _embedder(name: str) -> Embedder:
    resolved: Embedder | Model = pkgutil.resolve_name(name)
    return resolved if hasattr(resolved, "embed") else ModelEmbedder(resolved)


def _open_source(spark: SparkSession, source: str, settings_file: str | None) -> Source:
    """Resolve `--source` to a data source.

    Credentials are read from a file to keep them out of shell history and process listings.
    """
    settings = json.loads(Path(settings_file).read_text()) if settings_file else {}
    if source.startswith("jdbc:"):
        return JdbcWarehouse(
            spark, {"url": source, **settings.pop("connection", {})}, **settings
        )
    if source.startswith("extracts:"):
        return ingest.LoadedExtracts(spark, source.removeprefix("extracts:"))
    return CatalogWarehouse(spark, **settings) if source == "catalog" else source
