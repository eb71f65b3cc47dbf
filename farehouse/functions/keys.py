"""Rider keys, surrogate keys and pseudonyms."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    ltrim,
    md5,
    sha2,
    substring,
    to_binary,
)

from farehouse.errors import SetupError
from farehouse.functions.columns import Expression
from farehouse.functions.parsing import matches
from farehouse.settings import SECRET_ENV_VAR

# Rider key pattern for each operator.
KEY_FORMATS = {
    "TM": "TC-[0-9]{8}",
    "TU": "[0-9]{10}",
    "AM": "[0-9a-f]{12}",
    "MR": "MR[0-9]{7}",
}
# Sentinel the registry uses for change records with no associated card.
NO_CARD = "SIN-TARJETA"

_PSEUDONYM_DIGITS = 20


def is_well_formed(key: Expression, operator_code: str) -> Column:
    """Return whether a key matches its operator's format; false for null keys."""
    return coalesce(matches(key, KEY_FORMATS[operator_code]), lit(False))


def parse_card_number(well_formed_key: Expression) -> Column:
    """Parse the numeric part of a TM, TU or MR key as an integer."""
    return ltrim(well_formed_key, lit("TCMR-")).try_cast("bigint")


def surrogate_key(*parts: Expression) -> Column:
    """Return the MD5 of the colon-joined parts, so keys are deterministic across rebuilds."""
    return md5(concat_ws(":", *parts))


def pack_digests(df: DataFrame, *digest_cols: str) -> DataFrame:
    """Convert hex surrogate keys or pseudonyms to binary: same sort order, half the size."""
    string_cols = [
        name for name, dtype in df.dtypes if name in digest_cols and dtype == "string"
    ]
    return df.withColumns({name: to_binary(name, lit("hex")) for name in string_cols})


def unpack_digests(df: DataFrame, *digest_cols: str) -> DataFrame:
    """Convert binary columns from ``pack_digests`` back to lower-case hex strings."""
    return df.withColumns({name: lower(F.hex(name)) for name in digest_cols})


def require_secret(secret: str | None) -> str:
    """Return the secret, or raise if missing or blank, as anyone could recompute the pseudonyms."""
    if not secret or not secret.strip():
        raise SetupError(
            f"no pseudonym secret: set {SECRET_ENV_VAR} to a long random value"
        )
    return secret


def secret_column(spark: SparkSession, secret: str | None) -> Column:
    """Return the secret as a scalar subquery. A literal would leak into plans and event logs."""
    return spark.createDataFrame(
        pa.table({"secret": [require_secret(secret)]})
    ).scalar()


def pseudonymize(secret: Column, *parts: Expression) -> Column:
    """Return a keyed hash of the parts.

    The card number space is small enough to brute-force an unkeyed hash.
    """
    return substring(sha2(concat_ws(":", secret, *parts), 256), 1, _PSEUDONYM_DIGITS)
