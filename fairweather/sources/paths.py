"""File and directory utilities built on the Hadoop FileSystem API that Spark uses."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def _statuses_to_paths(spark: SparkSession, statuses):
    return getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)


def _to_sorted_strings(spark: SparkSession, paths) -> list[str]:
    # Join the paths in the JVM, since one Py4J call per path is much slower than the listing itself.
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(filter(None, joined.split("\0")))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or [] if it is missing. Intended for listings with one entry per run."""
    fs, hadoop_path = _resolve_path(spark, directory)
    try:
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
    except Py4JJavaError:
        # Another thread may delete its staging directory at any time.
        if fs.exists(hadoop_path):
            raise
        return []
    return (
        [
            path.rpartition("/")[2]
            for path in _to_sorted_strings(spark, _statuses_to_paths(spark, statuses))
        ]
        if statuses
        else []
    )


def list_dir_nested(spark: SparkSession, directory: str) -> dict[str, tuple[str, ...]]:
    """Map each entry of a directory to the names of its children. Files map to an empty tuple."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return {}
    children = _statuses_to_paths(spark, fs.listStatus(hadoop_path))
    names_by_parent = {path: [] for path in _to_sorted_strings(spark, children)}
    for path in _to_sorted_strings(
        spark, _statuses_to_paths(spark, fs.listStatus(children))
    ):
        parent, _, name = path.rpartition("/")
        names_by_parent.get(parent, []).append(name)
    return {
        path.rpartition("/")[2]: tuple(names) for path, names in names_by_parent.items()
    }


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file in the file index of ``df``, including empty files. Paths stay in the JVM."""
    spark = df.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(df._jdf.inputFiles())
        .toList()
    )
    java_dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("uri")


class Folder:
    """Renames and deletes the entries of a directory by relative name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path, (self._file_system, _) = path, _resolve_path(spark, path)
        self._resolved = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def rename(self, source: str, target: str) -> None:
        """Rename an entry. ``target`` must not already exist."""
        if not self._file_system.rename(
            *(self._resolved(f"{self._path}/{name}") for name in (source, target))
        ):
            raise OSError(f"Could not rename {source} to {target} in {self._path}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Only use this on entries created by the current job."""
        self._file_system.delete(self._resolved(f"{self._path}/{name}"), True)


def list_partition_values(
    spark: SparkSession, directory: str, column: str
) -> list[str]:
    """List the values of the partition column ``column``, based on a dataset's directory names."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_dir(spark, directory)
        if name.startswith(prefix)
    ]


def get_dir_size(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a directory, including subdirectories."""
    fs, hadoop_path = _resolve_path(spark, directory)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class FileWriter:
    """Appends text and the contents of other files to an open output stream."""

    def __init__(self, spark: SparkSession, stream) -> None:
        self._spark, self._stream = spark, stream

    def write(self, text: str) -> None:
        """Append a short string."""
        self._stream.write(bytearray(text.encode()))

    def copy(self, source: str, skip: int = 0) -> None:
        """Append the file ``source`` from byte offset ``skip``, streaming it through a small buffer."""
        fs, hadoop_path = _resolve_path(self._spark, source)
        with closing(fs.open(hadoop_path)) as stream:
            stream.seek(skip)
            stream.transferTo(self._stream)


@contextmanager
def writing(spark: SparkSession, path: str) -> Iterator[FileWriter]:
    """Open ``path`` for writing, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        yield FileWriter(spark, stream)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing contents."""
    with writing(spark, path) as file:
        file.write(text)


def list_nonempty_part_files(spark: SparkSession, directory: str) -> list[str]:
    """List the non-empty part files in a Spark output directory, in partition order."""
    fs, hadoop_path = _resolve_path(spark, directory)
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.getLen()
    )
    parts = sorted(
        (int(name.split("-")[1]), name) for name in names if name.startswith("part-")
    )
    return [f"{directory}/{name}" for _, name in parts]
