"""Text templates for licence detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches runs of anything except non-alphanumeric ASCII characters. Java's regex engine tests an
# explicit list of them four times faster than the equivalent ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class Template:
    """A passage that identifies a licence, with its mandatory key phrases in square brackets.

    Some of the other words may be missing or altered. A passage consisting of a single key phrase
    matches exactly where its words appear consecutively.
    """

    label: str
    passage: str

    def __post_init__(self):
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"the template for {self.label} needs key phrases with words"
            )

    @property
    def words(self) -> list[str]:
        return _tokenize(self.passage)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The starting word offset and the words of each key phrase."""
        return [
            (len(_tokenize(self.passage[: phrase.start()])), _tokenize(phrase[1]))
            for phrase in re.finditer(r"\[(.*?)]", self.passage)
        ]


def _tokenize(passage: str) -> list[str]:
    return re.findall(WORD_PATTERN, passage.lower())


# Standard notices and the most distinctive sentences of common public licences.
LICENSE_TEMPLATES = (
    Template("mit", "Released [under the MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), [to deal in the Software "
        "without restriction]",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-2", "Licensed under the [Apache License, Version 2].0"),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("gpl-2", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-3", "licensed under the [GNU General Public License, version 3]"),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the [GNU {name} Public "
            f"License] as published by the Free Software Foundation, either [version {version}] of "
            "the License",
        )
        for label, name, version in [
            ("gpl-2", "General", "2"),
            ("gpl-3", "General", "3"),
            ("lgpl-2.1", "Lesser General", "2.1"),
            ("lgpl-3", "Lesser General", "3"),
            ("agpl-3", "Affero General", "3"),
        ]
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2].0",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are "
        "permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with "
        "or without fee is hereby granted]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released [into the public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "Licensed under [CC BY 4.0]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] License"
    ),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] License",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
)
