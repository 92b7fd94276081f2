"""Directory listing and small-file I/O for any Hadoop-compatible file system.

These helpers never delete, move or overwrite a file.
"""

import re
from contextlib import closing

from pyspark.sql import SparkSession

GLOB_CHARACTERS = r"[*?\[\]{}\\]"


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def name_of(path: str) -> str:
    """Return the last component (basename) of a path."""
    return path.rpartition("/")[2]


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers ignore a file because its name starts with '_' or '.'."""
    return name_of(path).startswith(("_", "."))


def stream_options(files_per_batch: int | None) -> dict[str, object]:
    """Return file stream source options.

    Raises the ``maxFileAge`` limit because, by default, Spark ignores files a week older than the newest one.
    """
    options: dict[str, object] = {"maxFileAge": "36500d"}
    return (
        options
        if files_per_batch is None
        else options | {"maxFilesPerTrigger": files_per_batch}
    )


def list_names(
    spark: SparkSession, folder: str, *, hidden_too: bool = False
) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Join the paths in the JVM to fetch them in one Py4J call instead of three per file.
    joined_paths = (
        _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        name
        for name in map(name_of, joined_paths.split("\0"))
        if name and (hidden_too or not is_hidden(name))
    )


def count_entries(spark: SparkSession, folder: str) -> int:
    """Return the number of files and subdirectories in a directory, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so a partial write is impossible."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file. The target path must not already exist."""
    copy_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
    delete_source = overwrite = False
    file_util = _java_class(spark, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *copy_args, delete_source, overwrite, spark._jsc.hadoopConfiguration()
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(GLOB_CHARACTERS, r"\\\g<0>", path)


def validate_path_component(name: str) -> str:
    """Return ``name`` if it is safe to use as a single path component; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must start with a letter or digit and go on with those, '_', '.' or '-'"
        )
    return name
