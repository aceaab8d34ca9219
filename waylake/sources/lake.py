"""Locations of the three lake layers, and authentication for Azure Data Lake Storage."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from waylake.schemas import LANDING_COLUMNS, STAGING_COLUMNS
from waylake.scratch import new_scratch_path
from waylake.sources.position_table import PositionTable

LAYERS = ("landing", "staging", "common")

# Default container name template, and streaming checkpoint paths relative to the layer root.
CONTAINER = "trips-info-container-{layer}"
LANDING_CHECKPOINT = "checkpoints/positions"
STAGING_CHECKPOINT = "checkpoints/staging"

_CREDENTIAL_ENV_VARS = ("TENANT_ID", "CLIENT_ID", "CLIENT_SECRET")


def _storage_host(account: str) -> str:
    return f"{account}.dfs.core.windows.net"


@dataclass(frozen=True)
class Lake:
    """Root URIs for landing (raw reports), staging (labelled reports) and common (clean tables)."""

    landing: str
    staging: str
    common: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return a lake whose layers are subdirectories of ``root``."""
        return cls(*(f"{root.rstrip('/')}/{layer}" for layer in LAYERS))

    @classmethod
    def in_azure(cls, account: str, container_template: str | None = None) -> "Lake":
        """Return a lake with one container per layer in an Azure storage account."""
        if container_template and "{layer}" not in container_template:
            raise ValueError(
                f"the container name {container_template!r} must contain {{layer}}"
            )
        container_names = (
            (container_template or CONTAINER).format(layer=layer) for layer in LAYERS
        )
        return cls(
            *(f"abfss://{name}@{_storage_host(account)}" for name in container_names)
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in the session's shared scratch directory."""
        return cls.under(new_scratch_path(spark, "lake"))

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> "Lake":
        """Resolve the lake from ``WAYLAKE_ROOT``, falling back to ``STORAGE_ACCOUNT_NAME``.

        ``WAYLAKE_LANDING``, ``WAYLAKE_STAGING`` and ``WAYLAKE_COMMON`` each override one layer.
        ``STORAGE_CONTAINER`` sets the container name template, with a ``{layer}`` placeholder.
        """
        if env.get("WAYLAKE_ROOT"):
            base_lake = cls.under(env["WAYLAKE_ROOT"])
        elif env.get("STORAGE_ACCOUNT_NAME"):
            base_lake = cls.in_azure(
                env["STORAGE_ACCOUNT_NAME"], env.get("STORAGE_CONTAINER")
            )
        else:
            base_lake = cls("", "", "")
        roots = [
            env.get(f"WAYLAKE_{name.upper()}") or base_lake.layer(name)
            for name in LAYERS
        ]
        if not all(roots):
            raise ValueError(
                "set WAYLAKE_ROOT or STORAGE_ACCOUNT_NAME to say where the lake is"
            )
        return cls(*roots)

    def layer(self, name: str) -> str:
        """Return the root URI of the given layer."""
        if name not in LAYERS:
            raise ValueError(
                f"unknown layer {name!r}; the layers are {', '.join(LAYERS)}"
            )
        return getattr(self, name)

    def landing_table(self, spark: SparkSession) -> PositionTable:
        return PositionTable(spark, self.landing, LANDING_COLUMNS, LANDING_CHECKPOINT)

    def staging_table(self, spark: SparkSession) -> PositionTable:
        return PositionTable(spark, self.staging, STAGING_COLUMNS, STAGING_CHECKPOINT)

    @property
    def static(self) -> str:
        """Path to the gazetteer directory."""
        return f"{self.staging}/static"


def build_azure_oauth_conf(env: Mapping[str, str] = os.environ) -> dict[str, str]:
    """Build the Hadoop configuration for OAuth authentication to ``STORAGE_ACCOUNT_NAME``.

    Client credentials come from ``TENANT_ID``, ``CLIENT_ID`` and ``CLIENT_SECRET``. Returns an
    empty dict if no storage account is set.
    """
    account = env.get("STORAGE_ACCOUNT_NAME")
    if not account:
        return {}
    if missing_vars := [name for name in _CREDENTIAL_ENV_VARS if not env.get(name)]:
        raise ValueError(
            f"storage account {account} needs {', '.join(missing_vars)} to be set"
        )
    tenant_id, client_id, client_secret = (env[name] for name in _CREDENTIAL_ENV_VARS)
    # Client credentials settings for Hadoop's ABFS connector.
    oauth_conf = {
        "auth.type": "OAuth",
        "oauth.provider.type": "org.apache.hadoop.fs.azurebfs.oauth2.ClientCredsTokenProvider",
        "oauth2.client.id": client_id,
        "oauth2.client.secret": client_secret,
        "oauth2.client.endpoint": f"https://login.microsoftonline.com/{tenant_id}/oauth2/token",
    }
    return {
        f"fs.azure.account.{key}.{_storage_host(account)}": value
        for key, value in oauth_conf.items()
    }


def configure_azure_auth(
    spark: SparkSession, env: Mapping[str, str] = os.environ
) -> None:
    """Apply ``build_azure_oauth_conf`` to the session for use by all reads, writes and streams."""
    for key, value in build_azure_oauth_conf(env).items():
        spark.conf.set(key, value)
