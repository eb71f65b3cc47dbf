"""End-to-end CLI tests from the landing folder to the exports, using synthetic files."""

import signal
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from farehouse.bronze.lake import INGEST_LOG, Lake
from farehouse.cli import main
from farehouse.plans.warehouse import Warehouse
from farehouse.sources.specs import BRT, BUS, SOURCES
from tests.support.tables import to_sorted_tuples

LINES = {
    "brt_validations": "1,TC-00000007,S1,B1,2025-03-04 07:00:00,1.75,ENTRADA",
    "bus_transactions": "04/03/2025,07:30:00,0000000007,P1,U1,110,1",
    "cable_boardings": "1,0123456789ab,11,X,2025-03-05T03:00:00Z,4,4.25",
    "rail_trips": '{"trip_id": 1, "card": "MR0000007", "fare_gtq": 3.20, "duration_s": 600, '
    '"entry": {"station": 1, "ts": "2025-03-04T18:00:00"}, '
    '"exit": {"station": 1, "ts": "2025-03-04T18:10:00"}}',
    "registry_log": "1,2025-03-01T00:00:00,INSERT,TC-00000007,regular,Zona 1,VIGENTE",
    "brt_stations": "S1,First,B1,Zona 1,1.5,2.5",
    "bus_stops": "P1,Second,U1,Z1",
    "cable_stations": "11,Third,X,Zone 1",
    "rail_stations": "1,Fourth,z-01,0.0",
}


@pytest.fixture
def site(spark, tmp_path):
    for name, line in LINES.items():
        header = (
            ",".join(SOURCES[name].declared_header) + "\n"
            if SOURCES[name].is_csv
            else ""
        )
        (tmp_path / "landing" / name).mkdir(parents=True)
        (tmp_path / "landing" / name / "first day.txt").write_text(header + line)
    (tmp_path / "lookups").mkdir()
    (tmp_path / "lookups/holidays.csv").write_text(
        "holiday_date,holiday_name\n2025-03-04,Fair\n"
    )
    (tmp_path / "lookups/zones.csv").write_text(
        "zone_id,zone_key,zone_name,zone_type,municipality\n-1,unmapped,,,\n1,zona 1,One,city,\n"
    )

    def run_cli(command: str, folders: str, *extra_args: str) -> int:
        return main(
            [
                command,
                *[f"--{name}={tmp_path / name}" for name in folders.split()],
                *extra_args,
            ]
        )

    lake = Lake(spark, tmp_path / "lake")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    return SimpleNamespace(run=run_cli, lake=lake, warehouse=warehouse, root=tmp_path)


def test_run_builds_and_validates_warehouse_end_to_end(site):
    assert (
        site.run("run", "lake landing lookups warehouse", "--transfer-minutes=30") == 0
    )
    combinations = to_sorted_tuples(
        site.warehouse["mode_combinations"], "combination", "boardings"
    )
    assert combinations == [("AM", 1), ("MR+TM+TU", 3)]
    assert to_sorted_tuples(site.warehouse["inferred_transfers"]) == [
        ("TM", "TU", 7, 1, 1)
    ]
    assert to_sorted_tuples(site.warehouse["dim_date"], "holiday_name") == [("Fair",)]
    assert to_sorted_tuples(site.lake[BUS.name], "_source_file") == [("first day.txt",)]
    assert site.lake.table(INGEST_LOG).read().select("run_id").distinct().count() == 1

    assert site.run("catalogs", "lake warehouse") == 0
    assert to_sorted_tuples(site.warehouse.key_catalog("MR").read()) == [("MR0000007",)]
    assert site.run("scan", "warehouse") == 0
    assert site.run("export", "warehouse to", "--only", "dim_hour") == 0
    assert site.run("check-export", "warehouse to") == 1
    assert (
        site.run("export", "warehouse to")
        == site.run("check-export", "warehouse to")
        == 0
    )
    assert site.run("trace", "lake warehouse", "--on=2025-03-04") == 0
    assert site.run("restore", "lake landing") == 0
    assert site.run("report", "warehouse") == 0
    assert site.run("compact", "lake") == 0
    assert site.run("purge", "lake", "--on=2026-05-01") == 0
    assert site.run("check", "lake warehouse") == 1
    assert site.run("build", "lake lookups warehouse", "--no-shared-identity") == 0
    assert site.warehouse["unified_events"].isEmpty()
    assert site.run("retired", "lake warehouse") == 0


def test_steps_run_independently_and_report_errors(site, capsys):
    assert site.run("build", "lake lookups warehouse") == 2
    assert "load it first" in capsys.readouterr().err
    source_args = ["--sources", BRT.name]
    assert site.run("publish", "lake landing outbox", *source_args) == 0
    assert site.run("reconcile", "lake landing warehouse", *source_args) == 1
    assert site.run("consume", "lake outbox", *source_args) == 0
    assert site.run("reset", "lake", *source_args) == 0
    assert site.run("reconcile", "lake landing warehouse", *source_args) == 0


def test_rejected_file_blocks_only_strict_build(site):
    (site.root / "landing" / BUS.name / "other.txt").write_text("wrong;header\n1;2\n")
    assert site.run("load", "lake landing", "--sources", BUS.name) == 1
    assert site.lake[BUS.name].count() == 1
    assert site.run("run", "lake landing lookups warehouse", "--no-streaming") == 1
    assert not site.warehouse.table("stations").exists()


def test_failed_step_is_retried_without_duplicating_rows(site):
    pending_errors = [OSError("the storage went away")]
    original_record = Lake.record

    def flaky_record(*args):
        if pending_errors:
            raise pending_errors.pop()
        original_record(*args)

    with patch.object(Lake, "record", flaky_record):
        flags = ["--no-streaming", "--no-build", "--twice"]
        assert site.run("run", "lake landing lookups warehouse", *flags) == 0
    assert not pending_errors and site.lake[BUS.name].count() == 1


def test_query_and_import_read_tables_from_folder(site, odd, spark):
    assert site.run("query", "to", "dim_station", f"--tables={odd.folder}") == 0
    assert spark.read.parquet(f"{site.root}/to").count() == len(odd.sql("dim_station"))
    assert site.run("import", "lake", f"--tables={odd.folder}") == 0
    assert site.lake[BUS.name].count() == len(odd.tables[BUS.name])
