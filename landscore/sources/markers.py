"""Small marker files and folder listings on any Hadoop file system.

Markers publish finished output: a job writes its data into a new folder,
then writes a marker that names it. Readers trust only folders named by a
marker, so half-written output is never read and nothing has to be deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when absent)."""
    _, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str, content: dict) -> bool:
    """Create ``path`` holding ``content`` as JSON unless it already exists.

    The file is written under a temporary name and renamed into place, so a
    reader sees either no marker or a complete one. Returns False when a
    marker was already there (the first one wins).
    """
    jvm, final, fs = _fs(spark, path)
    if fs.exists(final):
        return False
    tmp = jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(json.dumps(content).encode("utf-8")))
    finally:
        stream.close()
    return bool(fs.rename(tmp, final))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    jvm, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()
    return json.loads(data.decode("utf-8"))


def next_version(spark: SparkSession, root: str) -> int:
    """1 + the highest ``v=<n>`` folder below ``root`` (1 when none)."""
    vs = [int(n[2:]) for n in list_names(spark, root) if n.startswith("v=") and n[2:].isdigit()]
    return max(vs, default=0) + 1


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the highest complete ``v=<n>`` folder below ``root``."""
    done = [int(n[2:]) for n in list_names(spark, root) if n.startswith("v=") and n[2:].isdigit()
            and exists(spark, f"{root}/{n}/_SUCCESS")]
    return f"{root}/v={max(done)}" if done else None
