"""Test the secret scan against reference regular expressions, and test its format inference.

All credentials in this file are fake.
"""

import math
import random
import re
import string

import pytest
from farehouse.llm.automata import learn_automaton

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_rule_spans(text: str) -> list[str]:
    matches = {
        "assign": [
            m
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (m.start(), n, rule, m.end())
        for n, rule in enumerate(matches)
        for m in matches[rule]
    ]
    return [f"{rule}:{start}:{end}" for start, _, rule, end in sorted(spans)]


def make_fake_key(rng: random.Random) -> str:
    return (
        "zzk_" + "".join(rng.choices(string.ascii_letters + string.digits, k=34)) + "7Q"
    )


def make_fake_serial(rng: random.Random) -> str:
    return "-".join("".join(rng.choices("GHJKMNPQRSTVWXYZ", k=5)) for _ in range(4))


def test_state_merging_recovers_cyclic_grammar():
    samples = [("a" + "bc" * repeats + "d", 4096 >> repeats) for repeats in range(10)]
    automaton = learn_automaton(samples)
    assert len(automaton.states) == 4
    assert automaton.log2_probability("a" + "bc" * 30 + "d") == pytest.approx(
        -31, abs=0.5
    )
    assert automaton.log2_probability("abd") == -math.inf


def test_state_merging_preserves_fixed_length():
    automaton = learn_automaton([("x" * 20, 100)])
    log_probs = [automaton.log2_probability("x" * length) for length in (19, 20, 21)]
    assert log_probs == [-math.inf, 0, -math.inf]


def make_fake_base64(rng: random.Random, length: int, altchars: str = "-_") -> str:
    return "".join(
        rng.choices(string.ascii_letters + string.digits + altchars, k=length)
    )
