"""Command-line argument parsing and command dispatch."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from gaugeloom.cli import batch, login, streams
from gaugeloom.operators.forest import Forest
from gaugeloom.plans.catalogue import QUERIES
from gaugeloom.session import build_session
from gaugeloom.sources.topics import open_topic
from gaugeloom.streaming.runner import StreamSettings


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)


# Option definitions shared by all commands. Defaults come from each command's signature.
OPTIONS = {
    "archive": {"help": "folder of the raw archive"},
    "audit": {
        "help": "folder for the accepted and the refused requests and the audit trail"
    },
    "bridge_progress": {
        "help": "durable folder for the bridge's position; by default inside --output"
    },
    "changes": {"help": "log of configuration requests"},
    "console_rows": {"help": "messages of each batch to print", "type": int},
    "data": {"help": "plant data folder"},
    "database": {
        "help": f"JDBC address; the login comes from ${', $'.join(login.DATABASE_ENV_VARS.values())}"
    },
    "depth": {"help": "greatest depth of a tree", "type": int},
    "interval": {"help": "time between two batches"},
    "jdbc_class": {
        "help": "Java class that connects to the database, unless that is PostgreSQL"
    },
    "keep_days": {"help": "age up to which readings are kept in full", "type": int},
    "keep_older": {
        "help": "leave older sets in place, as suits an object store",
        "action": "store_true",
    },
    "kind": {"help": "what the table holds", "choices": batch.TABLE_SCHEMAS},
    "kpi": {"help": "KPI table"},
    "labelled": {"help": "folder of the labelled JSON Lines set"},
    "lateness": {
        "help": "seconds of event time to wait for late readings",
        "type": int,
    },
    "least_auc": {
        "help": "hold-out AUC below which the saved model is kept",
        "type": float,
    },
    "look_back": {"help": "seconds before now that count", "type": int},
    "look_back_days": {"help": "days before now that count", "type": int},
    "m": {"help": "high scores that raise the alarm", "type": int},
    "max_per_batch": {
        "help": "most messages (Kafka) or files (folder) per batch; not for KPIs or lags",
        "type": int,
    },
    "minutes": {"help": "table of the one-minute means of old readings"},
    "model": {"help": "folder of the saved model"},
    "n": {"help": "latest scores among which they are counted", "type": int},
    "name": {
        "help": "one of the names that the command 'queries' lists",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "now": {
        "help": "the present, in ISO 8601; by default the time of the newest row",
        "type": instant,
    },
    "output": {"help": "folder to write to"},
    "parquet": {"help": "Parquet file or folder to read"},
    "partitions": {
        "help": "shares of the training rows; by default one per 500,000 rows, at least 8",
        "type": int,
    },
    "predictions": {"help": "predictions table"},
    "progress": {
        "help": "durable folder for the stream's position and state; give it again to resume"
    },
    "publishes": {"help": "folder in which the device publishes arrive"},
    "quiet_hours": {
        "help": "hours without an append after which a day is closed",
        "type": float,
    },
    "readings": {"help": "table of clean readings"},
    "register": {"help": "machine register"},
    "remember": {
        "help": "how long after a reading's arrival its copies are recognised"
    },
    "reports": {"help": "table of fault reports"},
    "root": {"help": "first level of the device topics"},
    "rules": {"help": "table of alert rules"},
    "seed": {"help": "seed of the forest's random draws", "type": int},
    "since": {
        "help": "first minute to repair, in ISO 8601; by default all are",
        "type": instant,
    },
    "slide": {
        "help": "seconds between the starts of two windows; by default they do not overlap",
        "type": int,
    },
    "store": {
        "help": f"object store address; the login comes from ${', $'.join(login.OBJECT_STORE_ENV_VARS.values())}"
    },
    "table": {"help": "folder of the table"},
    "threshold": {"help": "score from which a sensor is in alert", "type": float},
    "ticks": {"help": "table of test-bench schedules"},
    "topic": {
        "help": "kafka://<servers>/<name>, or a folder of Parquet files that stands in for the topic"
    },
    "trees": {"help": "number of trees", "type": int},
    "until_caught_up": {
        "help": "work off what is there now, then stop",
        "action": "store_true",
    },
    "within_batch": {
        "help": "let lags see only their own batch",
        "action": "store_true",
    },
}

# Factories for parameters that are built from multiple options.
_BUILDERS: dict[str, Callable] = {
    "source": open_topic,
    "settings": StreamSettings,
    "forest": Forest,
    "tables": batch.configuration_tables,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "gaugeloom", description="Predictive maintenance for sensor streams, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gaugeloom").setLevel(logging.INFO)
    _call_with_options(options["command"], options)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name in _BUILDERS:
            _add_options(parser, _BUILDERS[name])
        elif name != "spark":
            required = parameter.default is parameter.empty
            option = parser.add_argument(
                f"--{_to_kebab_case(name)}", required=required, **OPTIONS[name]
            )
            if not required and parameter.default:
                option.default = parameter.default
                option.help += " (default: %(default)s)"


def _call_with_options(function: Callable, options: dict) -> object:
    def resolve_argument(name: str) -> object:
        if name == "spark":
            return build_session(
                f"gaugeloom {_to_kebab_case(options['command'].__name__)}"
            )
        return (
            _call_with_options(_BUILDERS[name], options)
            if name in _BUILDERS
            else options[name]
        )

    return function(
        **{
            name: resolve_argument(name)
            for name in inspect.signature(function).parameters
        }
    )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
