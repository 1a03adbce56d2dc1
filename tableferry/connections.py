"""Named connections from a TOML file, so tables can be referenced without credentials on the command line.

Each section is a connection. ``${NAME}`` in a value is replaced by that environment variable::

    [shop]
    url = "jdbc:postgresql://${SHOP_HOST}/shop"
    connections = 16
    options = { user = "ferry", password = "${SHOP_PASSWORD}" }

A section with a ``url`` accepts ``JdbcTable`` settings. One with a ``folder`` maps each name to a
``FileTable``. Any other section accepts ``ConnectorTable`` settings and passes the table name in
the option specified by ``table_option`` (``dbtable`` by default).
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from tableferry.sources.catalog_table import CatalogTable
from tableferry.sources.connector_table import ConnectorTable
from tableferry.sources.file_table import FileTable
from tableferry.sources.jdbc_schema import JdbcSchema
from tableferry.sources.jdbc_table import JdbcTable
from tableferry.sources.table import Table

CATALOG = "catalog"


@dataclass(frozen=True)
class Connections:
    """Connection settings, keyed by connection name."""

    sections: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str) -> Connections:
        """Load connections from a local TOML file."""
        with open(path, "rb") as file:
            return cls(tomllib.load(file))

    def table(self, locator: str) -> Table:
        """Resolve ``CONNECTION:NAME``, ``catalog:DATABASE.TABLE`` or a Parquet path to a table."""
        connection, colon, name = locator.partition(":")
        if connection in self.sections:
            return _build_table(name, _expand_env_vars(self.sections[connection]))
        if colon and connection == CATALOG:
            return CatalogTable(name)
        if colon and "/" not in connection and not name.startswith("/"):
            raise ValueError(f"There is no connection named {connection}")
        return FileTable(locator)

    def schema(self, locator: str) -> JdbcSchema:
        """Resolve ``CONNECTION:NAME`` to a database schema."""
        connection, _, name = locator.partition(":")
        settings = _expand_env_vars(self.sections.get(connection, {}))
        if "url" not in settings or not name:
            raise ValueError(
                f"{locator} is not a database connection followed by a colon and a schema"
            )
        return JdbcSchema(
            settings.pop("url"), name, settings.pop("options", {}), settings
        )


def _build_table(name: str, settings: dict[str, Any]) -> Table:
    if not name:
        raise ValueError("A connection must be followed by a colon and a table name")
    if "url" in settings:
        return JdbcTable(table=name, **settings)
    if "folder" in settings:
        return FileTable(f"{settings.pop('folder')}/{name}", **settings)
    options = {
        **settings.pop("options", {}),
        settings.pop("table_option", "dbtable"): name,
    }
    return ConnectorTable(name, options=options, **settings)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _resolve_env_var, value)
        if isinstance(value, str)
        else value
    )


def _resolve_env_var(placeholder: re.Match[str]) -> str:
    name = placeholder[1]
    if name not in os.environ:
        raise ValueError(f"The environment variable {name} is not set")
    return os.environ[name]
