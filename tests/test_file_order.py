"""Positions in the order of landed files."""

from tests.zone import write_zone
from wellspring.plans import audit


def test_records_are_sorted_without_their_file_names(spark, scratch, monkeypatch):
    zone, sorted_columns = write_zone(spark, f"{scratch}/zone"), []

    def watched(df, *args, number=audit.with_position, **options):
        sorted_columns.append(df.columns)
        return number(df, *args, **options)

    monkeypatch.setattr(audit, "with_position", watched)
    got = audit.file_order_positions(spark, zone).toPandas()
    assert sorted_columns == [["file_name", "exported_at"], ["family", "record_id", "file_number", "line_no"]]
    times = {r.file_name: r.exported_at for r in spark.read.parquet(f"{zone}/export_files.parquet").collect()}
    for _, own in got.sort_values("position").groupby("family"):
        order = [(times[r.file_name], r.file_name, r.file_position) for r in own.itertuples()]
        assert order == sorted(order) and list(own.position) == list(range(1, len(own) + 1))
