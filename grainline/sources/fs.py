"""Small file-system helpers over Hadoop's FileSystem, so paths may be local,
HDFS or object storage alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists, so creation is the
    single atomic step that publishes a version."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes under ``path``, a file or a folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def sizes_in(spark: SparkSession, path: str) -> dict[str, int]:
    """Bytes of each file directly in the folder ``path``, from one listing."""
    fs, p = _fs(spark, path)
    return {s.getPath().getName(): int(s.getLen()) for s in fs.listStatus(p) if s.isFile()}
