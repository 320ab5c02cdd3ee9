"""Small-file utilities that use the Hadoop FileSystem API to support any path Spark can read."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file rather than a directory or glob pattern."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.isFile(path)


def get_file_size(spark: SparkSession, location: str) -> int:
    """Return the size of a file in bytes."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.getFileStatus(path).getLen()


def is_within(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether `location` is `folder` or is inside it, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        filesystem, path = _resolve_path(spark, raw_path)
        return filesystem.makeQualified(path).toString().rstrip("/") + "/"

    return qualify_path(location).startswith(qualify_path(folder))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and directories directly under `folder`."""
    filesystem, path = _resolve_path(spark, folder)
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a UTF-8 text file using `write_bytes_atomic`."""
    write_bytes_atomic(spark, location, text.encode())


def write_bytes_atomic(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file. Raise `FileExistsError` if it already exists."""
    filesystem, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_path(spark, location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return location
