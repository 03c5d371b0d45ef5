"""Configuration loading: bundled defaults, overridden by at most one TOML file.

A table named after an app holds that app's arguments, with mode-specific overrides in its ``local``
and ``cluster`` subtables. ``[raw_table]`` sets the raw table's name and location for every app that
accepts them. ``[spark]`` holds Spark settings.
"""

import os
import tomllib
from collections.abc import Mapping
from importlib.resources import files
from pathlib import Path

_CONFIG_FILE_ENV_VAR = "CONFIG_FILE"
_DEFAULT_CONFIG_FILE = "assentry.toml"


class Configuration:
    """Reads ``file``, or else the first that exists of ``$CONFIG_FILE`` and ``assentry.toml``."""

    def __init__(self, config_path: str | None = None):
        candidates = [
            Path(name)
            for name in (os.environ.get(_CONFIG_FILE_ENV_VAR), _DEFAULT_CONFIG_FILE)
            if name
        ]
        overrides = (
            [Path(config_path)]
            if config_path
            else [path for path in candidates if path.is_file()][:1]
        )
        sources = [files(__package__) / "defaults.toml", *overrides]
        self._layers = [
            tomllib.loads(source.read_text(encoding="utf-8")) for source in sources
        ]

    def keys(self, table: str, mode: str | None = None) -> dict[str, str]:
        """Return a TOML table's settings as strings, with the overrides for ``mode`` applied."""
        settings = {}
        for layer in self._layers:
            section = layer.get(table, {})
            settings |= {**section, **section.get(mode, {})}
        return {
            key: str(value)
            for key, value in settings.items()
            if not isinstance(value, Mapping)
        }

    def spark_settings(self) -> dict[str, str]:
        return _flatten_config(self._layers[-1].get("spark", {}), "spark.")


def _flatten_config(table: Mapping, prefix: str) -> dict[str, str]:
    """Flatten a possibly nested TOML table into dotted keys with string values."""
    settings = {}
    for key, value in table.items():
        if isinstance(value, Mapping):
            settings |= _flatten_config(value, f"{prefix}{key}.")
        else:
            settings[prefix + key] = str(value)
    return settings
