"""Tests for loading, publishing and maintenance across runs and crashes, using synthetic files."""

from datetime import date, datetime

import pytest

from farehouse.bronze import upkeep
from farehouse.bronze.lake import PURGE_LOG, Lake
from farehouse.operators.frames import create_literal_table
from farehouse.profiling.columns import infer_column_roles
from farehouse.sources import deliveries
from farehouse.sources.specs import BRT, BUS, RAIL, Source
from tests.support import by_hand
from tests.support.faults import failing_commit
from tests.support.tables import make_feed_rows, make_df, records, to_sorted_tuples


def make_payment_line(day: str = "04/03/2025", card: str = "0000000001") -> str:
    return f"{day},10:00:00,{card},P1,U1,110,1"


def make_source_files_df(spark, source: Source, *contents: list[str], day: int = 1):
    header = [",".join(source.declared_header)] if source.is_csv else []
    files = [
        {
            "file_id": file_id,
            "source_name": source.name,
            "file_name": f"{file_id}.txt",
            "received_at": datetime(2025, 7, day),
            "file_content": "\n".join([*header, *lines, ""]).encode(),
        }
        for file_id, lines in enumerate(contents)
    ]
    return make_df(spark, "source_files", files)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


@pytest.mark.parametrize("block_bytes", [3, 64, 1000])
def test_line_text_and_numbers_are_preserved_across_block_boundaries(odd, block_bytes):
    files = [
        file for file in odd.tables["source_files"] if len(file["file_content"]) < 5000
    ]
    lines_df = deliveries.read_numbered_lines(
        make_df(odd.spark, "source_files", files), block_bytes=block_bytes
    )
    assert to_sorted_tuples(lines_df, "file_id", "line_number", "line") == [
        (file["file_id"], line_number, line)
        for file in files
        for line_number, line in enumerate(
            by_hand.split_text_lines(file["file_content"]), start=1
        )
    ]


@pytest.fixture
def scattered(spark, lake):
    """Return a bus payments table with two daily partitions of four files each."""
    table = lake.table(BUS.name)
    payments_df = spark.range(0, 800, 1, 4).selectExpr(
        "md5(string(id)) AS num_tarjeta",
        "IF(id % 2 = 0, '2025-03-31', '2025-04-01') AS partition_day",
    )
    table.append(payments_df, rebalance=False)
    return table


def test_compaction_recovers_from_failed_commit_and_is_idempotent(scattered):
    original_rows = to_sorted_tuples(scattered.read())
    with failing_commit(scattered):
        upkeep.compact(scattered)
    assert to_sorted_tuples(scattered.read()) == original_rows

    assert to_sorted_tuples(
        upkeep.compact(scattered), "files_before", "files_after"
    ) == [(4, 1), (4, 1)]
    folders = scattered.folders()
    upkeep.compact(scattered)
    assert (
        scattered.folders() == folders
        and to_sorted_tuples(scattered.read()) == original_rows
    )


def test_partition_above_target_size_compacts_to_multiple_files(scattered):
    partition_stats = records(upkeep.compact(scattered, target_bytes=4000))
    assert all(1 < row["files_after"] < row["files_before"] for row in partition_stats)


def test_purge_is_idempotent(lake, scattered):
    retained_folders = scattered.folders(["2025-04-01"])
    purge_results = [
        to_sorted_tuples(
            upkeep.purge(lake, date(2026, 5, 31), names=[BUS.name]),
            "rows_purged",
            "rows_kept",
        )
        for _ in range(2)
    ]
    assert purge_results == [[(400, 400)], [(0, 400)]]
    assert scattered.folders() == retained_folders and scattered.retired_folders() == []
    assert to_sorted_tuples(lake.table(PURGE_LOG).read(), "partition_day", "rows") == [
        ("2025-03-31", 400)
    ]


def test_retention_cutoff_crosses_year_boundary():
    assert upkeep.get_retention_cutoff(date(2026, 1, 31)) == date(2024, 12, 1)


def test_columns_are_validated_against_role_inferred_from_name(spark):
    rows = make_feed_rows(
        BUS.name,
        ("04/03/2025", "10:00:00", "0000000001", "P1", "U1", "110", "1"),
        ("31/02/2025", "25:00:00", "N/A", "P1", "U1", "112.5", "1"),
        ("05/03/2025", None, " MR0000001", "P1", "U1", "free", "1"),
    )
    tables = {
        BUS.name: make_df(spark, BUS.name, rows),
        "places": create_literal_table(
            spark, [["Z7"], ["Río Alto"], ["Z123"]], "zone_text string"
        ),
    }
    roles_df = infer_column_roles(tables, list(tables))
    assert to_sorted_tuples(
        roles_df, "column_name", "role", "value_count", "misfit_count", "detail_count"
    ) == [
        ("fecha", "time", 3, 1, 0),
        ("hora", "time", 2, 1, 1),
        ("monto_centavos", "money", 3, 1, 1),
        ("num_tarjeta", "rider_key", 3, 1, 0),
        ("zone_text", "zone", 3, 1, 1),
    ]
    assert to_sorted_tuples(
        roles_df.where("role = 'money'"), "min_amount", "max_amount"
    ) == [(110, 112.5)]
