"""Path and file utilities for any Hadoop-compatible file system."""

import re
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to ``path`` so it resolves identically on every node."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a small folder's direct children, or an empty list if it is missing."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(jvm_path)]


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small metadata file as text, or return None if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small metadata file with ``text``."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def literal_glob(text: str) -> str:
    """Escape Hadoop glob characters so that ``text`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``qualify_path`` URI, for use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
