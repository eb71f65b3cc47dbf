"""Tests for loading and restoring data from an on-disk landing folder, using synthetic files."""

import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from farehouse.bronze.lake import Lake
from farehouse.bronze.restore import restore_missing_lines
from farehouse.errors import SetupError
from farehouse.profiling.files import profile_json_paths
from farehouse.sources import deliveries
from farehouse.sources.specs import BUS, RAIL
from farehouse.storage.scratch import materialize
from tests.support import by_hand
from tests.support.tables import make_df, records, to_sorted_tuples

HEADER = ",".join(BUS.declared_header)


def make_payments_csv(*cards: int) -> str:
    return "\n".join(
        [HEADER, *(f"0{n}/03/2025,10:00:00,{n:010},P1,U1,110,1" for n in cards), ""]
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def land(spark, tmp_path):
    def write_landing_files(contents: dict[str, str | bytes], source=BUS):
        for name, content in contents.items():
            path = tmp_path / "landing" / source.name / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return deliveries.read_landing_folder(spark, tmp_path / "landing", [source])

    return write_landing_files


@pytest.mark.parametrize("block_bytes", [1, 7, 1000])
def test_byte_range_reads_match_whole_file_hashes_and_lines(odd, land, block_bytes):
    source_contents = [file["file_content"] for file in odd.tables["source_files"]]
    edge_cases = [
        b"",
        b"\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbfa",
        b"\xef\xbb",
        b"a\r\r\n\nb\r",
    ]
    contents = {
        f"{i}.gz": data
        for i, data in enumerate(source_contents + edge_cases)
        if len(data) < 5000
    }
    metadata_df = materialize(deliveries.describe_files(land(contents), block_bytes))
    lines = {
        name: by_hand.split_text_lines(content) for name, content in contents.items()
    }
    assert to_sorted_tuples(
        metadata_df, "file_name", "file_hash", "line_count", "first_line"
    ) == sorted(
        (
            name,
            hashlib.sha256(content).hexdigest(),
            len(lines[name]),
            [*lines[name], ""][0],
        )
        for name, content in contents.items()
    )
    lines_df = deliveries.read_numbered_lines(metadata_df)
    assert to_sorted_tuples(lines_df, "file_name", "line_number", "line") == sorted(
        (name, line_number, line)
        for name in lines
        for line_number, line in enumerate(lines[name], start=1)
    )


def test_file_modified_after_hashing_fails_to_load(land):
    metadata_df = materialize(
        deliveries.describe_files(land({"a.csv": make_payments_csv(1)}))
    )
    land({"a.csv": make_payments_csv(2)})
    with pytest.raises(Exception, match="changed while it was being loaded"):
        deliveries.read_numbered_lines(metadata_df).collect()


def test_missing_landing_folder_raises_setup_error(spark, tmp_path):
    with pytest.raises(SetupError, match="is missing"):
        deliveries.read_landing_folder(spark, tmp_path / "nowhere")


def test_profile_json_paths_handles_deeply_nested_record(spark):
    content = b'{"a":' * 20_000 + b"true" + b"}" * 20_000
    files_df = make_df(
        spark, "source_files", [{"source_name": RAIL.name, "file_content": content}]
    )
    (path_profile,) = records(profile_json_paths(files_df))
    assert (path_profile["depth"], path_profile["value_types"]) == (19_999, "boolean")
