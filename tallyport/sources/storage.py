"""Single files and folders on any storage that Spark reaches.

Everything goes through Hadoop's file systems with the session's own settings, so credentials that are
only known to Spark are enough. Calls run on Spark's driver and move names and small documents, no data.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _hadoop(path: str):
    """The Hadoop classes, the session's storage settings and ``path`` as Hadoop knows it."""
    spark = SparkSession.active()
    return spark._jvm.org.apache.hadoop.fs, spark._jsparkSession.sessionState().newHadoopConf(), \
        spark._jvm.org.apache.hadoop.fs.Path(path)


def exists(path: str) -> bool:
    _, settings, target = _hadoop(path)
    return target.getFileSystem(settings).exists(target)


def create_folder(path: str) -> None:
    _, settings, target = _hadoop(path)
    target.getFileSystem(settings).mkdirs(target)


def read_text(path: str) -> str | None:
    """The text of a small file, or None when it does not exist."""
    _, settings, target = _hadoop(path)
    files = target.getFileSystem(settings)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return SparkSession.active()._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def matching(folder: str, pattern: str) -> list[str]:
    """Paths below ``folder`` that match a glob ``pattern``, relative to it; none when it does not exist."""
    literal = re.sub(r"([\\{}\[\]*?])", r"\\\1", folder.rstrip("/"))
    _, settings, target = _hadoop(f"{literal}/{pattern}")
    found = target.getFileSystem(settings).globStatus(target) or []
    depth = pattern.count("/") + 1
    return sorted("/".join(status.getPath().toUri().getPath().split("/")[-depth:]) for status in found)


def publish(staging: str, folder: str, key: str) -> None:
    """Move the one file of each ``<key>=<name>`` folder of ``staging`` to ``<folder>/<name>``, replacing what
    is there, then remove ``staging``. A reader sees the old file or the new one, never a part."""
    hadoop, settings, source = _hadoop(staging)
    overwrite = SparkSession.active().sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(source.getFileSystem(settings).getUri(), settings)
    for part in matching(staging, f"{key}=*/part-*"):
        target = hadoop.Path(f"{folder}/{unquote(part.split('/')[0].partition('=')[2])}")
        context.mkdir(target.getParent(), hadoop.permission.FsPermission.getDirDefault(), True)
        context.rename(hadoop.Path(f"{staging}/{part}"), target, overwrite)
    source.getFileSystem(settings).delete(source, True)
