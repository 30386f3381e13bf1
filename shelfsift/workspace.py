"""Helpers for the cluster's shared working folder and for file system access."""

import atexit
import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Parquet writer options for record tables. The default codec cannot compress their hex fingerprints.
ZSTD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

Result = TypeVar("Result")

_folder_lock = threading.Lock()
_scratch_folders: dict[tuple[str, str], str] = {}
_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def _get_local_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="shelfsift-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single machine gets a temporary one instead."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(configured_dir or _get_local_temp_folder())
    return configured_dir or sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder under the shared folder. It is deleted on process exit."""
    parent = get_shared_folder(spark)
    app_id = spark.sparkContext.applicationId
    with _folder_lock:
        if (parent, app_id) not in _scratch_folders:
            path = _scratch_folders[parent, app_id] = (
                f"{parent}/scratch-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
    return _scratch_folders[parent, app_id]


def get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's output path under ``output_dir``, which defaults to a new path in the shared folder."""
    return f"{output_dir or f'{get_shared_folder(spark)}/output-{uuid.uuid4().hex}'}/{job_name}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_table(
    frame: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write a new Parquet table with the given writer ``options`` and return a DataFrame that reads it back."""
    frame.write.options(**options).partitionBy(*partition_by).parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    # Restore only the column order. ``DataFrame.to`` would rebuild each array, which prevents codegen for readers.
    return written_df.select(frame.columns) if partition_by else written_df


def stage(frame: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Stage a DataFrame as Parquet. Unlike ``materialize``, this allows column and partition pruning."""
    return write_table(
        frame,
        f"{_get_scratch_folder(frame.sparkSession)}/{uuid.uuid4().hex}",
        *partition_by,
        **options,
    )


def _iter_modules(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so that Python workers can import it without installing it."""
    with _shipping_lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, source in _iter_modules(files(__package__), __package__):
                zip_file.writestr(name, source)
        path = f"{_get_scratch_folder(spark)}/{__package__}-{uuid.uuid4().hex}.zip"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already configures a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(8 << 20))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location for every reader."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Works on any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a folder or a missing path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def create_file(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a small file, encoding text as UTF-8. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
