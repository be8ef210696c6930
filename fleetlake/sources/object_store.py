"""S3-compatible object store access through Hadoop's S3A connector.

Endpoint, keys and bucket come from the environment
(``MINIO_ENDPOINT``, ``MINIO_ACCESS_KEY``, ``MINIO_SECRET_KEY``,
``MINIO_BUCKET``); addressing is path-style. Credentials are set only in
the session's Hadoop settings, which Spark redacts in logs, and never in
paths or outputs. Without explicit keys the connector's default
credential chain applies.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CONNECTOR = "org.apache.hadoop:hadoop-aws"

ENV_ENDPOINT = "MINIO_ENDPOINT"
ENV_ACCESS_KEY = "MINIO_ACCESS_KEY"
ENV_SECRET_KEY = "MINIO_SECRET_KEY"
ENV_BUCKET = "MINIO_BUCKET"


class MissingConnectorError(RuntimeError):
    """The S3A file system is not on the classpath."""


@dataclass(frozen=True)
class StoreConfig:
    endpoint: str | None
    access_key: str | None
    secret_key: str | None
    bucket: str

    def __repr__(self) -> str:
        return f"StoreConfig(endpoint={self.endpoint!r}, bucket={self.bucket!r})"


def config_from_env(env: Mapping[str, str] | None = None) -> StoreConfig:
    """Read the store settings from the environment; the bucket is required."""
    env = os.environ if env is None else env
    bucket = env.get(ENV_BUCKET)
    if not bucket:
        raise RuntimeError(f"{ENV_BUCKET} is not set")
    return StoreConfig(env.get(ENV_ENDPOINT), env.get(ENV_ACCESS_KEY), env.get(ENV_SECRET_KEY), bucket)


def hadoop_options(cfg: StoreConfig) -> dict[str, str]:
    """S3A settings for ``cfg``: path-style access, the endpoint, and keys
    when given (otherwise the default credential chain)."""
    opts = {"fs.s3a.path.style.access": "true", "fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem"}
    if cfg.endpoint:
        opts["fs.s3a.endpoint"] = cfg.endpoint
        opts["fs.s3a.connection.ssl.enabled"] = str(cfg.endpoint.startswith("https")).lower()
    if cfg.access_key and cfg.secret_key:
        opts["fs.s3a.access.key"] = cfg.access_key
        opts["fs.s3a.secret.key"] = cfg.secret_key
    return opts


def configure(spark: SparkSession, cfg: StoreConfig) -> None:
    """Apply the S3A settings to the session and to the context, whose own
    settings checkpoints use."""
    context = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in hadoop_options(cfg).items():
        spark.conf.set(key, value)
        context.set(key, value)


def store_uri(cfg: StoreConfig, folder: str, scheme: str = "s3a") -> str:
    """URI of ``folder`` in the configured bucket."""
    return f"{scheme}://{cfg.bucket}/{folder.strip('/')}"


def _missing(err: Exception) -> bool:
    text = str(err)
    return "hadoop.fs.s3a.S3A" in text or 'No FileSystem for scheme "s3a"' in text or "UnsupportedFileSystem" in text


@contextmanager
def connector_needed(uri: str) -> Iterator[None]:
    """Say what is missing if the file system of ``uri`` can't be loaded."""
    try:
        yield
    except Exception as err:
        if _missing(err):
            raise MissingConnectorError(
                f"{uri.split(':')[0]}:// needs {CONNECTOR} (matching Hadoop) on the classpath"
            ) from err
        raise


def copy_through_store(spark: SparkSession, df: DataFrame, uri: str) -> DataFrame:
    """Write ``df`` as Parquet at ``uri`` (replacing it) and read it back."""
    with connector_needed(uri):
        df.write.mode("overwrite").parquet(uri)
        return spark.read.schema(df.schema).parquet(uri)
