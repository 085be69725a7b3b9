"""CLI argument parser. Each command's arguments are derived from its function signature."""

import inspect
import os
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from typing import Any

from ritornel.cli import jobs, reading
from ritornel.plans.dedupe.stages import STAGES
from ritornel.plans.fetching.work_lists import WORK_LISTS

COMMANDS = (*jobs.COMMANDS, *reading.COMMANDS)

# Each location can also be set through an environment variable, such as RITORNEL_CATALOG.
LOCATIONS = {
    "catalog": "the catalog's store; commands that only read it also take a folder of tables",
    "landing": "the folder in which service responses land",
    "output": "the store that results are published to",
    "source": "a folder of Parquet tables",
    "store": "any store",
}

POSITIONALS: dict[str, dict[str, Any]] = {
    "report": {
        "choices": reading.REPORTS,
        "metavar": "REPORT",
        "help": "see the list below",
    },
    "statement": {"help": "a Spark SQL statement"},
    "stream": {"choices": jobs.STREAMS},
    "table": {"help": "the name of a published table"},
    "work_list": {"choices": WORK_LISTS},
}

OPTIONS: dict[str, dict[str, Any]] = {
    "compare_contents": {
        "action": "store_true",
        "help": "verify the new files by a checksum too",
    },
    "file_megabytes": {"type": int, "help": "the size that the new files should have"},
    "genre": {"help": "a word in the names of the playlists to crawl"},
    "interval": {
        "help": "keep running and look for new files this often, like '5 minutes'"
    },
    "keep": {"type": int, "help": "how many of the newest versions must stay readable"},
    "limit": {"type": int, "help": "places per measure"},
    "loads": {"type": int, "help": "publish a backlog in this many steps"},
    "max_files": {"type": int, "help": "the most files in one batch"},
    "measure": {"type": int, "help": "a measure's id"},
    "measure_name": {"help": "a measure's name"},
    "minimum": {"type": int, "help": "list only those with more works than this"},
    "name": {"help": "a composer's name"},
    "page_size": {
        "type": int,
        "help": "cut each song into pages of this many recordings",
    },
    "performer_pairs": {
        "help": "Parquet or a .csv with a header; its first two columns hold ids"
    },
    "preview": {"action": "store_true", "help": "show the counts and publish nothing"},
    "recording_pairs": {"help": "the same for recordings"},
    "rows": {"type": int, "help": "how many rows to print"},
    "save_to": {
        "help": "write all rows to this new Parquet folder instead of printing some"
    },
    "service": {"choices": jobs.SERVICE_IDS},
    "service_name": {"help": "a service's name in the catalog"},
    "since": {"type": int, "help": "the number of the version to compare with"},
    "stages": {"nargs": "+", "choices": STAGES},
    "tables": {"nargs": "+", "help": "only these tables"},
    "titles": {"nargs": "+", "help": "whole titles"},
    "version": {"type": int, "help": "a version number instead of the latest"},
}


def _add_parameter(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    name = parameter.name
    required = parameter.default is parameter.empty
    flag = f"--{name.replace('_', '-')}"
    default = None if required else parameter.default
    if name in POSITIONALS:
        parser.add_argument(name, **POSITIONALS[name])
    elif name in LOCATIONS:
        env_var = f"RITORNEL_{name.upper()}"
        default = os.environ.get(env_var) or default
        help_text = f"{LOCATIONS[name]} (or set {env_var})"
        flag_required = required and not default
        parser.add_argument(
            flag, default=default, required=flag_required, help=help_text
        )
    else:
        parser.add_argument(flag, default=default, required=required, **OPTIONS[name])


def _format_report_list() -> str:
    summaries = {
        name: plan.__doc__.splitlines()[0]
        for name, (plan, _) in reading.REPORTS.items()
    }
    return "reports:" + "".join(
        f"\n  {name}\n      {text}" for name, text in summaries.items()
    )


def build_parser() -> ArgumentParser:
    """Build a parser whose namespace holds the ``command`` to call and its keyword arguments."""
    parser = ArgumentParser(
        "ritornel", description="Build a music catalog and report on it."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.removeprefix("run_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if command is reading.run_report:
            subparser.formatter_class = RawDescriptionHelpFormatter
            subparser.epilog = _format_report_list()
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser
