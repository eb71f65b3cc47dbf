"""Tests for the on-disk size of the events table."""

from pathlib import Path

from farehouse.plans.warehouse import Warehouse
from farehouse.storage.table import Table
from tests.support.tables import to_sorted_tuples


def get_parquet_size(folder: Path) -> int:
    return sum(path.stat().st_size for path in folder.rglob("*.parquet"))


def test_events_table_is_smaller_than_with_default_encodings(spark, tmp_path):
    events_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "md5(string(id)) AS event_sk",
        "timestampadd(SECOND, id * 2, timestamp_ntz'2025-03-01') AS ts_local",
        "id AS _source_line_number",
        "date'2025-03-01' AS event_date",
    )
    baseline_df = Table(spark, f"{tmp_path}/plain", partition_by="event_date").replace(
        events_df
    )
    warehouse_df = (
        Warehouse(spark, tmp_path / "built").table("unified_events").replace(events_df)
    )
    assert to_sorted_tuples(warehouse_df) == to_sorted_tuples(baseline_df)
    assert get_parquet_size(tmp_path / "built") < 0.9 * get_parquet_size(
        tmp_path / "plain"
    )
