"""Small file-system calls through the session's Hadoop configuration, so the
same code works on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` finished (its _SUCCESS marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a hidden file, then rename
    it to ``path``. Fails if ``path`` already exists; nothing is replaced."""
    import uuid

    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}.{uuid.uuid4().hex}.tmp")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(jpath) or not fs.rename(tmp, jpath):
        raise FileExistsError(f"{path} already exists")


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed ``attempt-*`` subfolder of ``folder``, if any."""
    names = [n for n in list_names(spark, folder) if n.startswith("attempt-")]
    for name in names:
        candidate = f"{folder.rstrip('/')}/{name}"
        if is_committed(spark, candidate):
            return candidate
    return None


def new_attempt(folder: str) -> str:
    """A fresh ``attempt-*`` path inside ``folder``; written once, never replaced."""
    import uuid

    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex[:16]}"


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())
