"""File utilities for any file system accessible to the session, and scratch space management."""

import re
import string
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.errors import DeclarationError, QuaysideError

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` without a trailing slash."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI that resolves to the same location on every node."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_task_fs_and_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, for Python tasks, which have no session."""
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


def get_encoded_path(spark: SparkSession, path: str) -> str:
    """Return the authority and path of ``path``, encoded as in the file URIs that Spark reports."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    qualified_uri = fs.makeQualified(hadoop_path).toUri()
    return (qualified_uri.getRawAuthority() or "") + qualified_uri.getRawPath().rstrip(
        "/"
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_matching_paths(spark: SparkSession, glob: str) -> list[str]:
    return [status.getPath().toString() for status in _glob_status(spark, glob)]


def has_matches(spark: SparkSession, glob: str) -> bool:
    return bool(_glob_status(spark, glob))


def iter_matching_files(spark: SparkSession, glob: str) -> Iterator[str]:
    """Iterate over the files matching ``glob``, fetching their paths lazily from the JVM."""
    return (
        status.getPath().toString()
        for status in _glob_status(spark, glob)
        if status.isFile()
    )


def _glob_status(spark: SparkSession, glob: str):
    fs, pattern = _get_hadoop_fs_and_path(spark, glob)
    try:
        return fs.globStatus(pattern) or []
    except IllegalArgumentException as error:
        if "URISyntaxException" not in str(error):
            raise
        invalid_name = str(error).rpartition(": ")[2].strip()
        raise DeclarationError(
            f"Hadoop allows no colon in {invalid_name!r}, found at {glob}"
        ) from error


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``path``."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a schema or a schedule."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, raising an error if it already exists."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_parquet(spark: SparkSession, schema: StructType, *folders: str) -> DataFrame:
    """Read Parquet folders with an explicit schema, avoiding schema inference from footers."""
    return spark.read.schema(schema).parquet(*map(literal_path, folders))


def generate_unique_name() -> str:
    return uuid.uuid4().hex[-16:]


class OwnFolder:
    """A library-managed folder with a unique random name. The library deletes no other paths.

    As a context manager, it is deleted on exit, even after an error, unless ``kept`` is set.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.spark = spark
        self.name = generate_unique_name()
        self.path = f"{parent}/{self.name}"
        self.kept = False

    def remove(self, subfolder: str = "") -> None:
        fs, hadoop_path = _get_hadoop_fs_and_path(
            self.spark, f"{self.path}/{subfolder}"
        )
        fs.delete(hadoop_path, True)

    def hand_over(self, entry: str, target: str) -> bool:
        """Move a file or subfolder out of this folder to ``target``, excluding it from cleanup.

        If ``target`` is an existing folder, the rename either fails or moves the entry inside it,
        depending on the file system.
        """
        fs, target_path = _get_hadoop_fs_and_path(self.spark, target)
        fs.mkdirs(target_path.getParent())
        return fs.rename(
            _get_hadoop_fs_and_path(self.spark, f"{self.path}/{entry}")[1], target_path
        )

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        if not self.kept:
            self.remove()


@cache
def _create_local_scratch_folder() -> str:
    return "file://" + tempfile.mkdtemp(prefix="quayside-")


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """A new folder in the shared space that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return OwnFolder(spark, f"{checkpoint_dir.rstrip('/')}/quayside")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return OwnFolder(spark, _create_local_scratch_folder())
    raise QuaysideError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The result is computed once, survives executor loss, and has a known size. Outside a
    ``scratch_scope``, the files are not cleaned up, as with Spark's own checkpoints.
    """
    return materialize_result(df.sparkSession, lambda: df)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate results it materialized."""
    folder = create_scratch_folder(spark)
    if cleanup_stack := _scratch_scope.get():
        cleanup_stack.enter_context(folder)
    with scratch_scope():
        df = compute()
        df.write.parquet(folder.path)
    return read_parquet(spark, df.schema, folder.path)
