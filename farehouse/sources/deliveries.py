"""Read delivered files, represented as one row per file, and split them into numbered lines.

A row holds either the file's bytes in ``file_content`` or its landing folder path in ``location``.

Lines end at a line feed or the end of the file, and trailing carriage returns are stripped. A
leading byte order mark is dropped, and invalid UTF-8 bytes are replaced with U+FFFD.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    rtrim,
    sequence,
    substring,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from farehouse.errors import SetupError
from farehouse.functions.columns import alias_columns
from farehouse.functions.csv import split_csv_line
from farehouse.operators.frames import create_literal_table, with_computed_columns
from farehouse.sources import json_records, landing
from farehouse.sources.specs import SOURCES, Source

_HAS_BOM = "startswith(file_content, X'EFBBBF')"
_BODY = f"IF({_HAS_BOM}, substring(file_content, 4), file_content)"
BLOCK_BYTES = 1 << 20


def read_landing_folder(
    spark: SparkSession, folder: str, sources: Iterable[Source] = SOURCES.values()
) -> DataFrame:
    """List the files in each source's ``<folder>/<source name>/`` without opening them."""
    try:
        listing = landing.list_files(str(folder), [source.name for source in sources])
    except FileNotFoundError:
        raise SetupError(f"the landing folder {folder} is missing") from None
    return create_literal_table(spark, listing, landing.LISTING)


def _repartition_for_read(df: DataFrame) -> DataFrame:
    """Repartition small rows that trigger large reads; by size alone they would get one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def filter_by_sources(files: DataFrame, sources: Iterable[Source]) -> DataFrame:
    """Keep the rows whose ``source_name`` matches one of the given sources."""
    return files.where(col("source_name").isin([source.name for source in sources]))


def value_by_source(
    sources: Iterable[Source], get_value: Callable[[Source], object]
) -> Column:
    """Build a column that selects a literal or expression based on the row's ``source_name``."""
    name = col("source_name")
    return coalesce(
        *[when(name == source.name, lit(get_value(source))) for source in sources]
    )


def _count_line_feeds_sql(text_sql: str) -> str:
    """Return SQL that counts line feeds by byte length, so the text need not be valid UTF-8."""
    return rf"bigint(octet_length({text_sql}) - octet_length(replace({text_sql}, '\n', '')))"


def describe_files(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Compute metadata for each file without parsing its records.

    Lines are counted from the bytes, independently of ``read_numbered_lines``, as a cross-check.
    Landing files also get the byte ranges of their ``blocks``, or all-null metadata if unreadable.
    """
    has_location = "location" in files.columns
    metadata = (
        _describe_landing_files(files, block_bytes)
        if has_location
        else _describe_contents(files)
    )
    header_lines = value_by_source(SOURCES.values(), lambda source: int(source.is_csv))
    line_count = col("line_count")
    return metadata.withColumn(
        "data_lines", line_count - least(line_count, header_lines)
    )


def _describe_landing_files(files: DataFrame, block_bytes: int) -> DataFrame:
    @arrow_udf(from_arrow_type(landing.DESCRIPTION_TYPE))
    def read_metadata(locations: pa.Array) -> pa.Array:
        return landing.describe_files(locations, block_bytes)

    metadata = _repartition_for_read(files).withColumn(
        "description", read_metadata.asNondeterministic()("location")
    )
    return metadata.select(*files.columns, "description.*")


def _describe_contents(files: DataFrame) -> DataFrame:
    has_unterminated_line = r"text != '' AND NOT endswith(text, '\n')"
    raw_first_line = make_valid_utf8(substring_index("text", "\n", 1))
    return files.withColumn("text", expr(f"string({_BODY})")).select(
        *files.drop("file_content").columns,
        *alias_columns(
            size_bytes="bigint(length(file_content))",
            file_hash="sha2(file_content, 256)",
            has_bom=_HAS_BOM,
            line_count=f"{_count_line_feeds_sql('text')} + int({has_unterminated_line})",
            first_line=rtrim(raw_first_line, lit("\r")),
        ),
    )


def select_files_for_read(
    files: DataFrame, selected: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the selected files' metadata ``columns`` plus those ``read_numbered_lines`` needs."""
    if "location" in files.columns:
        return selected.select(*columns, "location", "blocks")
    contents = files.select("file_id", "source_name", "file_content")
    return contents.join(selected, ["file_id", "source_name"]).select(
        *columns, "file_content"
    )


def has_declared_header(sources: Iterable[Source]) -> Column:
    """Check a CSV file's ``first_line`` against its source's header, ignoring padding and case."""
    actual = transform(split_csv_line("first_line"), lambda name: lower(trim(name)))
    expected = value_by_source(sources, lambda source: list(source.declared_header))
    return ~value_by_source(sources, lambda source: source.is_csv) | (
        actual == expected
    )


def _split_at_line_ends(body: Column, block_bytes: int) -> Column:
    """Split binary content at line boundaries into an array of blocks of about ``block_bytes``."""
    size = length(body)

    def find_next_line_start(offset: Column) -> Column:
        """Return the next line's offset, or null if one line spans the chunk at ``offset``."""
        chunk = substring(body, offset + 1, block_bytes).cast("string")
        bytes_to_newline = octet_length(substring_index(chunk, "\n", 1))
        return when(offset == 0, 0).when(
            bytes_to_newline < block_bytes, offset + bytes_to_newline + 1
        )

    offsets = sequence(lit(0), size, lit(block_bytes))
    starts = F.filter(
        transform(offsets, find_next_line_start), lambda start: start < size
    )
    return zip_with(
        starts,
        F.slice(starts, 2, F.size(offsets)),
        lambda start, end: substring(body, start + 1, coalesce(end, size) - start),
    )


def _split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Explode files into one row per ``block``, with its line offset as ``lines_before``."""
    file_columns = files.drop("file_content").columns
    # Each reference to a binary column copies it, so bind it to a lambda variable to read it once.
    blocks = transform(
        array(expr(_BODY)), lambda body: _split_at_line_ends(body, block_bytes)
    )
    line_feed_counts = (
        f"transform(blocks, block -> {_count_line_feeds_sql('string(block)')})"
    )
    return (
        files.withColumn("blocks", blocks[0])
        .withColumn("line_feeds", expr(line_feed_counts))
        .select(
            *file_columns, "line_feeds", posexplode_outer("blocks").alias("n", "block")
        )
        .withColumn(
            "lines_before", expr("reduce(slice(line_feeds, 1, n), 0L, (a, b) -> a + b)")
        )
        .select(*file_columns, "block", "lines_before")
    )


def _read_landing_blocks(files: DataFrame, file_columns: list[str]) -> DataFrame:
    """Read landing files into one row per block, shuffling their byte ranges but not contents."""
    extents = files.select(*file_columns, "location", explode("blocks").alias("extent"))
    extents = _repartition_for_read(
        extents.withColumn("lines_before", col("extent.lines_before"))
    )
    blocks = extents.drop("location", "extent").withColumn(
        "block", lit(None).cast("binary")
    )
    return extents.mapInArrow(landing.read_blocks, blocks.schema)


def read_numbered_lines(
    files: DataFrame,
    rebalance: bool = True,
    as_bytes: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``line``, with a 1-based ``line_number`` and the file's other columns.

    Args:
        rebalance: shuffle ``file_content`` blocks first, to distribute large files across tasks.
        as_bytes: decode each byte as one Latin-1 character, which preserves invalid UTF-8 bytes.
    """
    file_columns = files.drop("file_content", "location", "blocks").columns
    if "location" in files.columns:
        blocks = _read_landing_blocks(files, file_columns)
    else:
        blocks = _split_into_blocks(files, block_bytes)
        blocks = blocks.hint("rebalance") if rebalance else blocks
    text_sql = (
        "decode(block, 'ISO-8859-1')" if as_bytes else "make_valid_utf8(string(block))"
    )
    line_columns = alias_columns(
        line_number="lines_before + index + 1", line=rtrim("piece", lit("\r"))
    )
    return (
        blocks.withColumn("pieces", expr(rf"split({text_sql}, '\n', -1)"))
        .withColumn("last", F.size("pieces") - 1)
        .select(
            *file_columns,
            "lines_before",
            "last",
            posexplode_outer("pieces").alias("index", "piece"),
        )
        .where("index < last OR piece != ''")
        .select(*file_columns, *line_columns)
    )


def parse_csv_lines(lines: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Parse lines into their source's columns. Malformed lines get ``reason`` and ``raw_line``."""
    expected_field_count = value_by_source(sources, lambda source: len(source.columns))
    reason = when(expr("coalesce(line, '') = ''"), "empty_line").when(
        F.size("fields") != expected_field_count, "field_count"
    )

    def extract_field(column: str) -> Column:
        index_cases = " ".join(
            f"WHEN '{source.name}' THEN {source.columns.index(column)}"
            for source in sources
            if column in source.columns
        )
        field_sql = f"get(fields, CASE source_name {index_cases} END)"
        return expr(f"IF(reason IS NULL, nullif({field_sql}, ''), NULL)")

    columns = dict.fromkeys(column for source in sources for column in source.columns)
    return (
        with_computed_columns(lines, fields=split_csv_line("line"))
        .withColumn("reason", reason)
        .withColumns({column: extract_field(column) for column in columns})
        .withColumn("raw_line", expr("IF(reason IS NULL, NULL, coalesce(line, ''))"))
        .drop("fields")
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse lines as rail trips, always keeping ``raw_line``. Malformed lines get a ``reason``."""
    parse_udf = arrow_udf(
        json_records.parse_trips, from_arrow_type(json_records.TRIP_TYPE)
    )
    return lines.withColumn("trip", parse_udf("line")).select(
        *lines.columns, "trip.*", col("line").alias("raw_line")
    )
