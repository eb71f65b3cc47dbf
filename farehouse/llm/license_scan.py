"""Licence notice detection with a positional index of rare words, using only Spark SQL functions.

Each template is indexed under the two words of its rarest key phrase that have the highest inverse
document frequency (IDF) in the corpus. Each occurrence of an indexed word in a document is looked
up, and a template is a candidate wherever both of its postings imply the same start position. Key
phrases are mandatory, so no matches are missed. The index is a literal in the query plan, so the
scan needs no shuffle.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from farehouse.functions.columns import alias_columns
from farehouse.llm.frames import sanitize_text
from farehouse.llm.license_templates import LICENSE_TEMPLATES, WORD_PATTERN, Template
from farehouse.operators.frames import with_computed_columns

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int, rank: int>>>"
_TEMPLATES_TYPE = (
    "array<struct<label: string, length: int, weights: array<struct<word: string, share: double>>,"
    " phrases: array<struct<offset: int, words: array<string>, drift: int>>>>"
)


def tokenize_license_text(text: Column) -> Column:
    """Split text into lowercase words."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def compute_idf(df: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over the ``words`` column of ``df``."""
    doc_terms = array_distinct(F.filter("words", lambda word: word.isin(*vocabulary)))
    # Words are never empty, so the empty string serves as a sentinel for counting documents.
    terms_df = df.select(explode(array_append(doc_terms, "")).alias("word"))
    doc_freqs = defaultdict(int, terms_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


class RareWordIndex:
    """An inverted index that holds templates and their postings as literal columns."""

    def __init__(
        self, templates: Sequence[Template], idf: Mapping[str, float], drift: int
    ):
        postings, entries = defaultdict(list), []
        for template_id, template in enumerate(templates):
            words, phrases = template.words, template.key_phrases
            start, rarest_phrase = max(
                phrases, key=lambda phrase: max(map(idf.get, phrase[1]))
            )
            positions = sorted(
                range(start, start + len(rarest_phrase)),
                key=lambda pos: -idf[words[pos]],
            )
            for rank, offset in enumerate((positions * 2)[:2]):
                postings[words[offset]].append(
                    {"template": template_id, "offset": offset, "rank": rank}
                )
            unique_words = sorted(set(words))
            total_idf = sum(map(idf.get, unique_words))
            entries.append(
                {
                    "label": template.label,
                    "length": len(words),
                    "weights": [
                        {"word": word, "share": idf[word] / total_idf}
                        for word in unique_words
                    ],
                    "phrases": [
                        {
                            "offset": offset,
                            "words": phrase,
                            "drift": drift * (offset != start),
                        }
                        for offset, phrase in phrases
                    ],
                }
            )
        self._drift = drift
        self._count = len(templates)
        self._indexed = sorted(postings)
        self._postings = from_json(lit(json.dumps(postings)), _POSTINGS_TYPE)
        self._templates = from_json(lit(json.dumps(entries)), _TEMPLATES_TYPE)

    def rare_places(self, words: Column) -> Column:
        """Return the positions of indexed words in a document."""
        return array_compact(
            transform(words, lambda word, pos: when(word.isin(self._indexed), pos))
        )

    def candidates(self, words: Column, positions: Column) -> Column:
        """Return the ``(template, start)`` pairs on which both postings of a template agree."""

        def get_candidate_keys(rank: int) -> Column:
            def get_keys_at(pos: Column) -> Column:
                postings = F.filter(
                    self._postings[words[pos]], lambda p: p["rank"] == rank
                )
                # Encode each pair as a long: Spark intersects arrays of structs in quadratic time.
                return transform(
                    postings,
                    lambda p: (pos - p["offset"]).cast("long") * self._count
                    + p["template"],
                )

            return flatten(transform(positions, get_keys_at))

        def decode_key(key: Column) -> Column:
            template_id = pmod(key, lit(self._count)).cast("int")
            start = floor(key / self._count).cast("int")
            return struct(*alias_columns(template=template_id, start=start))

        return transform(
            sort_array(array_intersect(get_candidate_keys(0), get_candidate_keys(1))),
            decode_key,
        )

    def has_key_phrases(self, words: Column, candidate: Column) -> Column:
        """Check that every key phrase occurs within its allowed drift of the expected position."""

        def matches_phrase(phrase: Column) -> Column:
            expected_pos = candidate["start"] + phrase["offset"]
            return exists(
                sequence(
                    expected_pos - phrase["drift"], expected_pos + phrase["drift"]
                ),
                lambda pos: (pos >= 0)
                & (
                    _slice_words(words, pos, pos + size(phrase["words"]))
                    == phrase["words"]
                ),
            )

        return forall(self._templates[candidate["template"]]["phrases"], matches_phrase)

    def match(self, words: Column, candidate: Column) -> Column:
        """Return the candidate with its label and IDF-weighted coverage of the template's words."""
        template = self._templates[candidate["template"]]
        start = candidate["start"]
        context = _slice_words(
            words, start - self._drift, start + template["length"] + self._drift
        )
        missing = F.filter(
            template["weights"], lambda w: ~array_contains(context, w["word"])
        )
        coverage = aggregate(
            missing, lit(1.0), lambda acc, weight: acc - weight["share"]
        )
        return struct(
            *alias_columns(
                template=candidate["template"],
                label=template["label"],
                start=greatest(start, lit(0)).cast("long"),
                coverage=coverage,
            )
        )


def _slice_words(words: Column, start: Column, stop: Column) -> Column:
    start = greatest(start, lit(0))
    return F.slice(words, start + 1, greatest(stop - start, lit(0)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_coverage: float = 0.5,
    drift: int = 8,
) -> DataFrame:
    """Return each row's id, ``n_words``, ``matches``, distinct sorted ``labels`` and ``score``.

    A match is ``(template, label, start, coverage)``: the template's index in ``templates``, its
    label, the zero-based word position where it starts, and the IDF-weighted fraction of its words
    that are present. A match requires all key phrases and at least ``min_coverage``. Key phrases
    may shift by up to ``drift`` words relative to each other. All matches are reported, including
    overlapping ones, ordered by start and template. ``score`` is the highest coverage, or 0 if
    there is no match.

    Null and empty texts have no words and no matches. Every input row produces one output row, even
    if its id is null or duplicated. Other columns are ignored, and empty input produces empty
    output.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    df = with_computed_columns(texts, words=tokenize_license_text(col("text"))).drop(
        "text"
    )
    vocabulary = sorted({word for template in templates for word in template.words})
    index = RareWordIndex(templates, compute_idf(df, vocabulary), drift)

    words = col("words")
    df = with_computed_columns(df, places=index.rare_places(words))
    candidates = index.candidates(words, col("places"))
    verified = F.filter(
        candidates, lambda candidate: index.has_key_phrases(words, candidate)
    )
    matches = transform(verified, lambda candidate: index.match(words, candidate))
    df = with_computed_columns(
        df, matches=F.filter(matches, lambda m: m["coverage"] >= min_coverage)
    )
    return df.select(
        col("id").alias(id_col),
        size(words).cast("long").alias("n_words"),
        "matches",
        sort_array(array_distinct("matches.label")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )
