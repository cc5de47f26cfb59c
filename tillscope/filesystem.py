"""Path and file utilities backed by Spark's Hadoop FileSystem."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

FileListing = dict[str, tuple[str, int]]


def join(base_path: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def is_within(spark: SparkSession, location: str, directory: str) -> bool:
    """Return whether `location` is `directory` or a path under it."""
    resolved = resolve(spark, location), resolve(spark, directory)
    child_uri, parent_uri = (fs.makeQualified(path).toString() for fs, path in resolved)
    return f"{child_uri}/".startswith(f"{parent_uri}/")


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file or a directory with a `_SUCCESS` marker."""
    return is_file(spark, location) or exists(spark, join(location, "_SUCCESS"))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = resolve(spark, directory)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def list_files_recursive(spark: SparkSession, location: str) -> FileListing:
    """Map each file at or under a path or glob to its path relative to the match and its size in bytes.

    Unlike Spark's own listing, this includes empty files and names that start with a dot or an underscore.

    Raises:
        FileNotFoundError: If nothing matches.
    """
    fs, pattern = resolve(spark, location)
    matches = fs.globStatus(pattern)
    if not matches:
        raise FileNotFoundError(f"{location} does not exist")
    files = {}
    for match in matches:
        root, stack = match.getPath().toString(), [match]
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack.extend(fs.listStatus(status.getPath()))
            else:
                path = status.getPath().toString()
                files[path] = path.removeprefix(root), status.getLen()
    return files


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, path = resolve(spark, location)
    if not fs.exists(path):
        return ""
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    fs, path = resolve(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
