"""Numbered commits beside a dataset: small text files, each of which only one writer can create.

A writer that builds on commit n offers commit n + 1. If another writer was faster, the offer fails and
the writer looks at the newer commit first, so no change is lost. A commit appears whole or not at all.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

FOLDER = "_commits"
# Local file systems look for the target and rename in two steps, so writers of one process take turns.
_turn = threading.Lock()


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and content of the last commit of the dataset at ``path``; -1 and None if there is none."""
    folder = _path(spark, f"{path.rstrip('/')}/{FOLDER}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return -1, None
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    number = max((int(n) for n in names if n.isdigit()), default=-1)
    if number < 0:
        return -1, None
    source = files.open(_path(spark, f"{path.rstrip('/')}/{FOLDER}/{number:012d}"))
    try:
        return number, spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def offer(spark: SparkSession, path: str, number: int, content: str) -> bool:
    """Make ``content`` commit ``number`` of the dataset at ``path``; False if that number is taken."""
    folder = f"{path.rstrip('/')}/{FOLDER}"
    draft, target = _path(spark, f"{folder}/draft-{uuid.uuid4().hex}"), _path(spark, f"{folder}/{number:012d}")
    settings = spark._jsc.hadoopConfiguration()
    out = draft.getFileSystem(settings).create(draft, False)
    out.write(bytearray(content.encode()))
    out.close()
    jvm = spark._jvm
    renaming = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.getFileSystem(settings).getUri(), settings)
    with _turn:
        try:
            context.rename(draft, target, renaming)
            return True
        except Exception as exc:
            if "FileAlreadyExistsException" not in str(exc):
                raise
    draft.getFileSystem(settings).delete(draft, False)
    return False


def commit(spark: SparkSession, path: str, change: Callable[[str | None], str]) -> tuple[int, str]:
    """Commit what ``change`` makes of the last commit's content, again if another writer comes first."""
    while True:
        number, content = latest(spark, path)
        changed = change(content)
        if offer(spark, path, number + 1, changed):
            return number + 1, changed
