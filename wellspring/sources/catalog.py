"""Layer databases, versioned table sinks and table readers.

Every write goes to a folder of its own below the dataset's path, and one commit makes it current. A
table is a view over its current version, replaced by a single catalog change. So a write that stops
half-way changes nothing, overlapping writes cannot touch each other's files, and a reader that started
earlier finishes on the version it began with. Replaced versions stay on disk until the owner of the
layer removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.sources.commits import commit, latest


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_layer(spark: SparkSession, name: str, location: str) -> None:
    """Create database ``name`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} LOCATION '{location}'")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _literal(value: str | None, kind: str) -> str:
    return "NULL" if value is None else f"CAST({_text(value)} AS {kind})"


def _statement(version: Mapping[str, Any]) -> str:
    """The query that reads a version: each of its parts, without the partitions and rows that later parts replaced."""
    kinds = dict(version["columns"])
    columns = ", ".join(f"CAST(`{name}` AS {kind}) AS `{name}`" for name, kind in kinds.items())
    nothing = ", ".join(f"CAST(NULL AS {kind}) AS `{name}`" for name, kind in kinds.items())
    settings = ", ".join(f"{_text(k)} = {_text(str(v))}" for k, v in version["options"].items())
    settings = f" WITH ({settings})" if settings else ""
    parts = []
    for part in version["parts"]:
        if part["empty"]:
            continue
        replaced = [" AND ".join(f"`{name}` <=> {_literal(value, kinds[name])}" for name, value in gone.items()) for gone in part["replaced"]]
        conditions = [f"NOT ({r})" for r in replaced]
        for gone in part["hidden"]:
            same = " AND ".join(f"gone.`{k}` = part.`{k}`" for k in gone["keys"])
            conditions.append(f"NOT EXISTS (SELECT 1 FROM parquet.`{gone['folder']}` AS gone WHERE {same})")
        where = f" WHERE {' AND '.join(conditions)}" if conditions else ""
        parts.append(f"SELECT {columns} FROM {version['format']}.`{part['folder']}`{settings} AS part{where}")
    return " UNION ALL ".join(parts) or f"SELECT {nothing} WHERE false"


def _write_part(df: DataFrame, path: str, partition_by: Sequence[str], format: str,
                options: Mapping[str, Any] | None = None) -> dict[str, Any]:
    """Write ``df`` below ``path``. Text that reads back from folder names as numbers or dates is refused."""
    folder = f"{path.rstrip('/')}/version-{uuid.uuid4().hex}"
    df.write.format(format).options(**(options or {})).partitionBy(*partition_by).save(folder)
    try:
        read = dict(df.sparkSession.read.format(format).options(**(options or {})).load(folder).dtypes)
    except AnalysisException as exc:
        # A partitioned write without rows leaves no file that could tell the columns.
        if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        read = {}
    changed = [c for c in partition_by if dict(df.dtypes)[c] == "string" and read.get(c, "string") not in ("string", "void")]
    if changed:
        raise ValueError(f"text in the partition columns {changed} would read back as {[read[c] for c in changed]}")
    return {"folder": folder, "replaced": [], "hidden": [], "empty": not read}


def _whole(df: DataFrame, part: dict[str, Any], format: str, options: Mapping[str, Any] | None = None) -> dict[str, Any]:
    return {"format": format, "options": dict(options or {}), "columns": [[f.name, f.dataType.simpleString()] for f in df.schema.fields], "parts": [part]}


def _point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make table ``name`` read the current version at ``path``."""
    shown = None
    while shown != (current := latest(spark, path)):
        try:
            spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {_statement(json.loads(current[1]))}")
        except AnalysisException as exc:
            # Two writes at once: the other one has just created the table, or is just replacing it.
            if "ALREADY_EXISTS" not in str(exc) and f"view {_quote(name)} cannot be found" not in str(exc):
                raise
            continue
        shown = current


def read_path(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """The current version of a dataset, or the folder itself if its files lie there without versions.

    Partition columns are recovered from folder names.
    """
    content = latest(spark, path)[1]
    return spark.sql(_statement(json.loads(content))) if content else spark.read.format(format).load(path)


def current_folder(spark: SparkSession, path: str) -> str:
    """Folder of the current version of a dataset that was written as a whole."""
    return json.loads(latest(spark, path)[1])["parts"][0]["folder"]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def write_path(df: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = (),
               options: Mapping[str, Any] | None = None) -> DataFrame:
    """Replace the dataset at ``path``; no catalog entry. Returns the version just written.

    ``options`` of the format hold for reading, too.
    """
    version = _whole(df, _write_part(df, path, partition_by, format, options), format, options)
    commit(df.sparkSession, path, lambda _: json.dumps(version))
    return df.sparkSession.sql(_statement(version))


def write_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (),
                format: str = "parquet", options: Mapping[str, Any] | None = None) -> DataFrame:
    """Replace table ``name`` stored at ``path``; returns the version just written, whatever others write meanwhile.

    With ``partition_by``, partitions absent from ``df`` disappear (a full overwrite).
    """
    written = write_path(df, path, format, partition_by, options)
    _point_table(df.sparkSession, name, path)
    return written


def publish(df: DataFrame, name: str, path: str, format: str = "parquet",
            partition_by: Sequence[str] = ()) -> DataFrame:
    """Make an analysis readable at ``path`` (:func:`read_path`) and as table ``name`` with a single write."""
    return write_table(df, name, path, partition_by=partition_by, format=format)


def overwrite_partitions(df: DataFrame, name: str, path: str, partition_by: Sequence[str],
                         format: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; the files of every other partition stay in use as they are.

    Creates the table on first use. ``df`` is read twice, so it should be a written or checkpointed table.
    """
    spark = df.sparkSession
    # One row per partition written, as in the listing of the folders themselves.
    gone = [{c: r[c] for c in partition_by} for r in df.select(*[F.col(c).cast("string") for c in partition_by]).distinct().collect()]
    part = _write_part(df, path, partition_by, format)

    def change(content: str | None) -> str:
        if content is None:
            return json.dumps(_whole(df, part, format))
        version = json.loads(content)
        for earlier in version["parts"]:
            earlier["replaced"] += [g for g in gone if g not in earlier["replaced"]]
        version["parts"].append(part)
        return json.dumps(version)

    commit(spark, path, change)
    _point_table(spark, name, path)


def replace_rows(df: DataFrame, name: str, path: str, gone: DataFrame, partition_by: Sequence[str] = (), format: str = "parquet") -> None:
    """Replace the rows whose keys are in ``gone``, a table of key columns without nulls, by the rows of ``df``.

    Only ``df`` and the keys are written. Readers leave the replaced rows of earlier parts out by an anti join, until the
    next :func:`write_table` starts a new version. Creates the table on first use.
    """
    spark = df.sparkSession
    part = _write_part(df, path, partition_by, format)
    keys = {"folder": f"{part['folder']}-keys", "keys": gone.columns}
    gone.distinct().write.parquet(keys["folder"])

    def change(content: str | None) -> str:
        if content is None:
            return json.dumps(_whole(df, part, format))
        version = json.loads(content)
        for earlier in version["parts"]:
            earlier["hidden"].append(keys)
        version["parts"].append(part)
        return json.dumps(version)

    commit(spark, path, change)
    _point_table(spark, name, path)
