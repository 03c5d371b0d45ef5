"""Command-line interface: ``app=NAME [mode=cluster|local] [config=FILE] key=value ...``.

``mode`` defaults to cluster, where the Spark master comes from ``spark-submit``; local mode runs on
this machine. The remaining keys are app arguments. A TOML file can supply them in a table named
after the app, along with Spark settings in a ``[spark]`` table; CLI arguments take precedence.
Without ``config``, the file named by ``CONFIG_FILE`` is read if it exists, falling back to
``assentry.toml`` in the working directory. The main locations have defaults.
"""

import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from pathlib import PurePath

from pyspark.sql import SparkSession

from assentry.apps import APPS, ARGUMENT_CHOICES
from assentry.config import Configuration
from assentry.jobs.events import MODES

logger = logging.getLogger(__name__)

# Local runs disable the Spark UI unless the configuration enables it.
_LOCAL_SETTINGS = {"spark.master": "local[*]", "spark.ui.enabled": "false"}


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid."""


@dataclass(frozen=True)
class Command:
    """A parsed and validated command line."""

    app: str
    mode: str
    arguments: Mapping[str, str]
    spark_settings: Mapping[str, str]


def parse_args(argv: Sequence[str]) -> Command:
    """Parse and validate the arguments without starting Spark."""
    for arg in argv:
        if "=" not in arg:
            raise UsageError(f"Expected key=value, got {arg!r}")
    cli_args = dict(arg.split("=", 1) for arg in argv)
    app = _validate_choice("app", cli_args.pop("app", None), APPS)
    config = _read_config(cli_args.pop("config", None))
    mode = _validate_choice(
        "mode", {**config.keys(app), **cli_args}.get("mode", "cluster"), MODES
    )

    signature = inspect.signature(APPS[app])
    raw_table_config = (
        config.keys("raw_table", mode) if "table" in signature.parameters else {}
    )
    arguments = {**raw_table_config, **config.keys(app, mode), **cli_args}
    arguments.pop("mode", None)
    if "mode" in signature.parameters:
        arguments["mode"] = mode
    try:
        signature.bind(None, **arguments)
    except TypeError as error:
        param_names = ", ".join(list(signature.parameters)[1:])
        raise UsageError(f"App {app}: {error}. It takes {param_names}") from None
    for key, choices in ARGUMENT_CHOICES.get(app, {}).items():
        if key in arguments:
            _validate_choice(key, arguments[key], choices)
    _require_inputs_outside_output(arguments)
    return Command(app, mode, arguments, config.spark_settings())


def format_usage() -> str:
    """Build help text listing each app's arguments and describing each report and stream."""
    lines = [__doc__, "Apps:"]
    for name, app in APPS.items():
        _, *params = inspect.signature(app).parameters.values()
        arg_specs = [
            f"{p.name}=" if p.default is p.empty else f"[{p.name}=]" for p in params
        ]
        lines += [
            f"  app={name} {' '.join(arg_specs)}",
            f"      {_get_docstring_summary(app)}",
        ]
    for app in ("stream", "report"):
        lines += ["", f"Names for app={app}:"]
        lines += [
            f"  {name}: {_get_docstring_summary(item)}"
            for name, item in ARGUMENT_CHOICES[app]["name"].items()
        ]
    return "\n".join(lines).replace("``", "")


def start_session(command: Command) -> SparkSession:
    defaults = _LOCAL_SETTINGS if command.mode == "local" else {}
    builder = SparkSession.builder.appName(f"assentry-{command.app}")
    return builder.config(map={**defaults, **command.spark_settings}).getOrCreate()


def main(
    argv: Sequence[str] | None = None,
    session_factory: Callable[[Command], SparkSession] = start_session,
) -> int:
    """Run one app and return the exit code: 0 on success, or 2 on a usage error."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("assentry").setLevel(logging.INFO)
    argv = sys.argv[1:] if argv is None else argv
    if "--help" in argv:
        print(format_usage())
        return 0
    try:
        command = parse_args(argv)
    except UsageError as error:
        logger.error("%s", error)
        return 2
    APPS[command.app](session_factory(command), **command.arguments)
    return 0


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0]


def _require_inputs_outside_output(arguments: Mapping[str, str]) -> None:
    """Reject input paths under the output directory, since writing would overwrite them."""
    if "output" in arguments:
        for key in ("input", "raw"):
            if key in arguments and PurePath(arguments[key]).is_relative_to(
                arguments["output"]
            ):
                raise UsageError(f"The output would overwrite {key}={arguments[key]}")


def _validate_choice(arg_name: str, value: str | None, choices: Collection[str]) -> str:
    if value not in choices:
        raise UsageError(
            f"Unknown {arg_name} {value!r}; choose one of {', '.join(choices)}"
        )
    return value


def _read_config(config_path: str | None) -> Configuration:
    try:
        return Configuration(config_path)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise UsageError(f"Cannot read the configuration: {error}") from None
