"""Detect secrets using regex rules and formats inferred from labelled credentials."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from farehouse.llm.batches import ragged_from_binary, map_slices
from farehouse.llm.frames import sanitize_text
from farehouse.llm.secret_formats import SecretFormats, learn_formats
from farehouse.llm.words import build_byte_lookup, match_bytes, find_runs

INFERRED_KIND = "format"
_TOKEN_BYTES = build_byte_lookup(ascii_letters + digits + "+/_.=-")
# Within a run of token bytes, "=" may only end a token, and "." may neither start nor end one.
_TOKEN_PATTERN = re.compile(rb"[^.=]+(?:\.[^.=]+)*(?:=+$)?")
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, format: string, bits: double>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule that flags leftmost, non-overlapping matches whose value meets a minimum length.

    Attributes:
        group: the capture group containing the secret value; 0 for the whole match.
        hint: an RE2 prefilter used to skip texts quickly. It must match every text that contains
            a secret for this rule.
    """

    kind: str
    pattern: str
    least_length: int
    group: int = 0
    hint: str = ""

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match]]:
        """Yield the row index and match of each secret in ``texts``."""
        pattern = re.compile(self.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.hint)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(match[self.group]) >= self.least_length:
                    yield row, match


_SECRET_NAME = "(?i)(password|passwd|secret|token|api_?key)"
_ASSIGNED_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _SECRET_NAME + _ASSIGNED_VALUE, 8, group=2, hint=_SECRET_NAME),
    Rule("access", "AKIA[A-Z0-9]+", 16, hint="AKIA"),
    Rule("hex", "[0-9a-f]{32,}", 32, hint="[0-9a-f]{32}"),
)


def extract_credentials(
    docs_df: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``(kind, value)`` for every rule match, as training examples for format inference."""

    def extract_batch(batch: pa.RecordBatch) -> tuple[list, list]:
        credentials = [
            (r.kind, match[r.group])
            for r in rules
            for _, match in r.matches(batch["text"])
        ]
        return [kind for kind, _ in credentials], [value for _, value in credentials]

    texts_df = docs_df.select(sanitize_text(text_col).alias("text"))
    return map_slices(texts_df, extract_batch, "kind string, value string")


def _iter_candidate_tokens(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[int, int, str]]:
    """Yield the row index, code point offset and text of each token at least ``min_length`` long."""
    data, offsets = ragged_from_binary(texts)
    starts, ends = find_runs(match_bytes(data, _TOKEN_BYTES), offsets)
    is_long_enough = ends - starts >= min_length
    starts, ends = starts[is_long_enough], ends[is_long_enough]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    num_continuations = np.searchsorted(continuations, starts) - np.searchsorted(
        continuations, offsets[rows]
    )
    char_offsets = starts - offsets[rows] - num_continuations
    utf8 = data.tobytes()
    for row, char_offset, start, end in zip(
        *(array.tolist() for array in (rows, char_offsets, starts, ends))
    ):
        for token in _TOKEN_PATTERN.finditer(utf8[start:end]):
            if len(token[0]) >= min_length:
                yield row, char_offset + token.start(), token[0].decode()


def scan_secrets(
    docs_df: DataFrame,
    formats: SecretFormats | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    min_length: int = 12,
    min_bits: float = 32.0,
) -> DataFrame:
    """Return each row's id and secret ``spans``, as ``(kind, start, end, format, bits)`` structs.

    A rule's span covers its whole match. In addition, every token of at least ``min_length``
    characters is scored against the inferred formats. It gets a span of kind "format" if its log2
    likelihood ratio against ordinary text is at least ``min_bits`` and no rule matched the exact
    same span. Offsets are in code points and ends are exclusive. Spans are ordered by start, then
    by rule, with inferred spans last.

    If ``formats`` is omitted, it is learned from the rule matches in ``docs_df``, so a key found in
    a password assignment lets the scan detect standalone keys of the same format.

    Null and empty texts have no spans. Every input row produces an output row, even if its id is
    null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    if formats is None:
        formats = learn_formats(
            extract_credentials(docs_df, text_col, rules), docs_df, text_col
        )

    def scan_batch(batch: pa.RecordBatch) -> list:
        spans_by_row = [[] for _ in range(batch.num_rows)]
        rule_spans = set()
        for rule in rules:
            for row, match in rule.matches(batch["text"]):
                format_name, bits = formats.best(match[rule.group])
                spans_by_row[row].append(
                    (
                        rule.kind,
                        *match.span(),
                        format_name,
                        bits if format_name else None,
                    )
                )
                rule_spans.add((row, *match.span()))
        for row, start, token in _iter_candidate_tokens(batch["text"], min_length):
            format_name, bits = formats.best(token)
            if bits >= min_bits and (row, start, start + len(token)) not in rule_spans:
                spans_by_row[row].append(
                    (INFERRED_KIND, start, start + len(token), format_name, bits)
                )
        return [[sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]]

    texts_df = docs_df.select(
        col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    return map_slices(
        texts_df, scan_batch, _SPANS_SCHEMA, keep=["id"]
    ).withColumnRenamed("id", id_col)
