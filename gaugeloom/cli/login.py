"""Database and object store credentials, read from environment variables to keep them off the command line."""

import os
from collections.abc import Mapping

from gaugeloom.sources.database import Database

# Environment variable for each JDBC property and Hadoop S3A config key.
DATABASE_ENV_VARS = {"user": "GAUGELOOM_DB_USER", "password": "GAUGELOOM_DB_PASSWORD"}
OBJECT_STORE_ENV_VARS = {
    "fs.s3a.endpoint": "GAUGELOOM_STORE_ENDPOINT",
    "fs.s3a.access.key": "GAUGELOOM_STORE_KEY",
    "fs.s3a.secret.key": "GAUGELOOM_STORE_SECRET",
}


def connect(url: str, jdbc_class: str | None) -> Database:
    """Return the database at a JDBC URL, using credentials from the environment."""
    jdbc_class = jdbc_class or (
        "org.postgresql.Driver" if url.startswith("jdbc:postgresql:") else None
    )
    return Database.at(
        url,
        **({"driver": jdbc_class} if jdbc_class else {}),
        **_read_env_settings(DATABASE_ENV_VARS),
    )


def resolve_database(
    url: str | None, jdbc_class: str | None, **table_paths: str | None
) -> Database | None:
    """Require either a JDBC URL or all table paths; return the database, or None when paths are used."""
    if any(table_paths.values()) if url else not all(table_paths.values()):
        raise SystemExit(
            f"Give either --database or {' and '.join(f'--{name}' for name in table_paths)}"
        )
    return connect(url, jdbc_class) if url else None


def get_object_store_config() -> dict[str, str]:
    """Return the object store connection settings from the environment."""
    return _read_env_settings(OBJECT_STORE_ENV_VARS)


def _read_env_settings(env_vars: Mapping[str, str]) -> dict[str, str]:
    return {
        key: os.environ[env_var]
        for key, env_var in env_vars.items()
        if env_var in os.environ
    }
