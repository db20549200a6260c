"""File operations not provided by Spark's readers and writers, for any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's non-hidden entries. Return an empty list if it is missing."""
    fs, path = get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (
        entry.rpartition("/")[2] for entry in _extract_paths(spark, fs.listStatus(path))
    )
    return [name for name in names if not name.startswith(".")]


def list_subfolders(
    spark: SparkSession, root: str, outer: str, inner: str
) -> dict[str, list[str]]:
    """List the names matching the glob ``<root>/<outer>/<inner>``, grouped by parent folder name.

    Makes a single call to the file system client, regardless of the number of folders.
    """
    fs, pattern = get_fs_and_path(spark, f"{root}/{outer}/{inner}")
    names_by_folder: dict[str, list[str]] = {}
    for entry in _extract_paths(spark, fs.globStatus(pattern)):
        _, folder, name = entry.rsplit("/", 2)
        names_by_folder.setdefault(folder, []).append(name)
    return names_by_folder


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, path = get_fs_and_path(spark, location)
    return fs.isFile(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = get_fs_and_path(spark, location)
    fs.createNewFile(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. Raise ``OSError`` if the target already exists or the rename fails."""
    (fs, src_path), (_, dst_path) = get_fs_and_path(spark, source), get_fs_and_path(
        spark, target
    )
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"Cannot rename {source} to {target}. Is there another writer?")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports input files."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_fs_and_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    # Fetch all paths as one string: a Py4J call per path costs far more than the listing itself.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined_paths.split("\0") if joined_paths else []
