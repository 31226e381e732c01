"""Helpers for folders and small JSON files on the cluster's shared file system."""

import json
import logging
import re
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_FOLDER_NAME = f"lookalike-scratch-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lookalike-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared folder."""
    if output_dir is None:
        output_dir = f"{get_shared_folder(spark)}/lookalike-output-{uuid.uuid4().hex}"
        log.info("writing to %s", output_dir)
    return str(output_dir).rstrip("/")


def get_scratch_path(spark: SparkSession, table_id: uuid.UUID | None = None) -> str:
    """Return the path of an intermediate table in this process's scratch folder, generating an ID if none is given."""
    return f"{get_shared_folder(spark)}/{_SCRATCH_FOLDER_NAME}/{(table_id or uuid.uuid4()).hex}"


def clear_scratch(spark: SparkSession, table_id: uuid.UUID | None = None) -> None:
    """Delete this process's intermediate tables, or only ``table_id``. DataFrames that read them become invalid."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark,
        (
            get_scratch_path(spark, table_id)
            if table_id
            else f"{get_shared_folder(spark)}/{_SCRATCH_FOLDER_NAME}"
        ),
    )
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute, with a scheme and without a trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
    fs, pattern = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write a small JSON file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(data, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON file, returning None if it is missing or invalid (e.g. after a partial write)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def report_metrics(spark: SparkSession, path: str, metrics: dict) -> None:
    """Log a job's metrics and write them as JSON alongside its output."""
    log.info("%s: %s", path, metrics)
    write_json(spark, path, metrics)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; PySpark has no public API for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
