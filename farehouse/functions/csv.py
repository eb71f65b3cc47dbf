"""CSV field parsing for a single physical line."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from farehouse.functions.columns import Expression, to_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def split_csv_line(line: Expression, delimiter: str = ",") -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields.

    ``from_csv`` pads or truncates a line to fit its schema, which hides the actual field count.
    Here a field that starts with a quote extends to its closing quote or the end of the line,
    ``""`` is an escaped quote, and any other quote is a literal character.
    """
    line = to_column(line)
    escaped_delimiter = re.escape(delimiter)
    pattern = f'{escaped_delimiter}((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{escaped_delimiter}]*+)'
    quoted_fields = regexp_extract_all(concat(lit(delimiter), line), lit(pattern), 1)
    return when(line.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(line, escaped_delimiter, -1)
    )


def _unquote(field: Column) -> Column:
    pattern = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
    content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    trailing_text = regexp_extract(field, pattern, 2)
    return when(field.startswith('"'), concat(content, trailing_text)).otherwise(field)
