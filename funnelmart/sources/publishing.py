"""Publish warehouse tables as plain Parquet at fixed paths, for dashboards and other tools.

Data is written to ``_staging`` and then renamed into place, so the published path never contains a
mix of old and new rows. This requires a file system with atomic directory renames, such as HDFS.
The previous version is kept under ``_superseded``.
"""

import uuid

from pyspark.sql import DataFrame

from funnelmart.sources.files import Folder


def get_published_path(reporting_dir: str, name: str) -> str:
    """Return the path where a table is published."""
    return f"{str(reporting_dir).rstrip('/')}/{name}"


def publish(df: DataFrame, reporting_dir: str, name: str) -> DataFrame:
    """Replace the published version of the table with ``df`` and read it back."""
    folder = Folder(df.sparkSession, str(reporting_dir))
    version = f"{name}-{uuid.uuid4().hex}"
    df.write.parquet(get_published_path(reporting_dir, f"_staging/{version}"))
    if name in folder.names():
        folder.rename(name, f"_superseded/{version}")
    folder.rename(f"_staging/{version}", name)
    return df.sparkSession.read.parquet(get_published_path(reporting_dir, name))
