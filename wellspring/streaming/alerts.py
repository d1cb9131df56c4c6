"""Streaming alerts for published values that a newly landed file moves by more than a significant change.

The stream keeps the winner of every cell so far as its state, grouped by area. When a file arrives, its
records compete with those winners as in the batch jobs. Alerts go to a file sink, which together with the
checkpoint holds each of them exactly once, however often the stream stops.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wellspring.functions.labels import SECTOR_DEFAULT
from wellspring.operators.joins import join_small
from wellspring.plans.staging import competing_records
from wellspring.streaming.landings import landed_stream, run_to_end, stream_checkpoint

#: Points by which a value has to move, by family.
THRESHOLDS = {"service": 2, "stress": 3}
ALERT_SCHEMA = ("family string, area_code string, category string, year int, file_id bigint, old_value double, "
                "new_value double")
RECORD_ORDER = ("landed_us", "file_id", "exported_us", "line_no", "record_id", "category", "year", "value")


def moved(old: float | None, new: float | None, threshold: float) -> bool:
    """Whether both values are known and differ by more than ``threshold`` as the decimal numbers they are written as."""
    return old is not None and new is not None and abs(Decimal(repr(new)) - Decimal(repr(old))) > threshold


def revisions(records: list[tuple], winners: dict[str, list], threshold: float) -> list[tuple]:
    """Apply the ``records`` of one area (columns ``RECORD_ORDER``), file by file in landing order, to the ``winners`` of its cells.

    A winner is its place in the newest-wins order and its value. Returns category, year, file, old and new value of
    every significant move.
    """
    found = []
    # The last record of a file is the one that competes for a cell.
    last = {(file_id, category, year): (place, value)
            for _, file_id, *place, category, year, value in sorted(records, key=lambda record: record[:5])}
    # Each file keeps the place of its first record in the landing order.
    for (file_id, category, year), (place, value) in last.items():
        cell = f"{year} {category}"
        before = winners.get(cell)
        if before is None or place > before[:3]:
            winners[cell] = [*place, None if value is None or math.isnan(value) else value]
            if before and moved(before[3], winners[cell][3], threshold):
                found.append((category, year, file_id, before[3], winners[cell][3]))
    return found


def _alerts(key: tuple[str, str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    # Most areas have few records at a time, for which plain tuples are much faster than table operations.
    records = [record for part in parts for record in zip(*[part[c].tolist() for c in RECORD_ORDER])]
    winners = json.loads(state.get[0]) if state.exists else {}
    found = revisions(records, winners, THRESHOLDS[key[0]])
    state.update((json.dumps(winners),))
    if found:
        yield pd.DataFrame([(*key, *alert) for alert in found], columns=[c.split()[0] for c in ALERT_SCHEMA.split(", ")])


def stream_revision_alerts(spark: SparkSession, landing_dir: str, files: DataFrame, sink: str,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor over every landed file available now; returns all alerts so far.

    A cell's first value gives no alert, nor does an export that lands late and doesn't win. Files have to arrive in
    the order of their landing times and be in the register ``files`` by then. Files of one micro-batch are applied one
    after the other, so the alerts don't depend on how the stream is cut into batches.
    """
    records = competing_records(spark, "", tuple(THRESHOLDS), raw=landed_stream(spark, landing_dir, max_files_per_trigger), files=files)
    known = records.filter(F.col("category") != SECTOR_DEFAULT)
    known = join_small(known, files.select("file_name", "file_id"), "file_name").select(
        "family", "area_code", "category", "year", "file_id", F.unix_micros("landed_at").alias("landed_us"),
        F.unix_micros("exported_at").alias("exported_us"), "line_no", "record_id", "value")
    alerts = known.groupBy("family", "area_code").applyInPandasWithState(
        _alerts, ALERT_SCHEMA, "winners string", "append", GroupStateTimeout.NoTimeout)
    run_to_end(alerts.writeStream.format("parquet").option("path", sink).outputMode("append")
               .option("checkpointLocation", checkpoint or stream_checkpoint(spark, "revision_alerts", landing_dir))
               .trigger(availableNow=True).start())
    return spark.read.schema(ALERT_SCHEMA).parquet(sink)
