"""Run a job from the command line."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from demandtide.catalog import get_jobs
from demandtide.runtime import build_session
from demandtide.sources.warehouse import Warehouse


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run a job and print the first rows of its result. Save the result if an output directory is given."""
    options = vars(build_parser(available).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    n_preview_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("demandtide").setLevel(logging.INFO)

    spark = build_session(options.pop("master"))
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result = job(spark, **options)
    if output_dir:
        result = (
            Warehouse(spark, output_dir).table(f"{job.__name__}_result").replace(result)
        )
    result.show(n_preview_rows, truncate=60)


def build_parser(
    available: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only job parameter."""
    parser = argparse.ArgumentParser(prog="demandtide", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((available or get_jobs()).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "output_dir", nargs="?", help="folder for the result and all other outputs"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless set by spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    **_infer_argument_options(parameter.default),
                )
    return parser


def _infer_argument_options(default: Any) -> dict[str, Any]:
    """Infer the ``add_argument`` options from the type of ``default``."""
    base_options: dict[str, Any] = {"help": "default: %(default)s"}
    if isinstance(default, bool):
        return base_options | {"action": argparse.BooleanOptionalAction}
    if isinstance(default, date):
        return base_options | {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    if isinstance(default, tuple):
        return base_options | {"type": type(default[0]), "nargs": "+"}
    if dataclasses.is_dataclass(default):
        return base_options | {
            "type": _make_override_parser(default),
            "metavar": "JSON",
        }
    return base_options | {"type": type(default)}


def _make_override_parser(default: Any) -> Callable[[str], Any]:
    def fields(overrides_json: str) -> Any:
        return dataclasses.replace(default, **json.loads(overrides_json))

    return fields
