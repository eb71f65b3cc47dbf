"""A plain CSV table at a fixed path, readable by external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.errors import SetupError
from farehouse.storage import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With the default nullValue, a quoted empty string would also be read as null.
_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\0"}
_MARKER_FILE = "_FAREHOUSE"


class CsvFolder:
    """UTF-8 CSV files with a header in ``<parent>/<name>/``, which holds only the current version.

    A new version is written to a staging directory and published by a rename. The previous version
    is archived unchanged under ``<parent>/_earlier/``.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self._spark = spark
        self._parent = parent.rstrip("/")
        self._name = name
        self.path = f"{self._parent}/{name}"

    def exists(self) -> bool:
        """Return whether the directory contains any CSV files."""
        return any(
            name.endswith(".csv") for name in files.list_folder(self._spark, self.path)
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all CSV files. Without a schema, columns are strings named by the header."""
        return self._spark.read.load(self.path, "csv", schema, **_READ_OPTIONS)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as the current version and return a DataFrame that reads it back."""
        spark = self._spark
        existing_files = files.list_folder(spark, self.path)
        if existing_files and _MARKER_FILE not in existing_files:
            raise SetupError(
                f"{self.path} holds files of something else: choose another folder"
            )
        staging_dir = files.allocate_unique_path(self._parent, "_draft-")
        rows.write.save(staging_dir, "csv", **_CSV_OPTIONS)
        files.write_text_atomically(spark, f"{staging_dir}/{_MARKER_FILE}", "")
        if files.exists(spark, self.path):
            archive_dir = f"{self._parent}/_earlier/{self._name}"
            version = 1 + max(
                map(int, files.list_folder(spark, archive_dir)), default=0
            )
            files.rename_folder(spark, self.path, f"{archive_dir}/{version:06d}")
        files.rename_folder(spark, staging_dir, self.path)
        return self.read(rows.schema)
