"""Hadoop file system operations that Spark's readers and writers do not expose."""

from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(base_dir: str, *names: str) -> str:
    """Join ``names`` onto ``base_dir``, which may be a local path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in ``directory``, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic, even on object stores."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a directory, with a trailing slash."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return join_path(file_system.makeQualified(hadoop_path).toString(), "")


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths are equal or one is nested inside the other."""
    uri_a = qualify_path(spark, path_a)
    uri_b = qualify_path(spark, path_b)
    return uri_a.startswith(uri_b) or uri_b.startswith(uri_a)


class TemporaryFolder:
    """A temporary directory created under ``parent_dir`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._spark = spark
        self._path = join_path(parent_dir, f"scratch-{uuid4().hex}")
        self._handed_out: set[str] = set()
        file_system, hadoop_path = _resolve_hadoop_path(spark, self._path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)

    def new_path(self) -> str:
        """Allocate a unique path inside the directory."""
        path = join_path(self._path, uuid4().hex)
        self._handed_out.add(path)
        return path

    def remove(self, path: str) -> None:
        """Recursively delete a path from ``new_path``. Any other path raises ``KeyError``."""
        self._handed_out.remove(path)
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
