"""Probabilistic automata from merging prefix-tree states (ALERGIA; Carrasco and Oncina, 1994)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

# Sentinel symbol marking the end of a string.
_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton. Each state maps symbols to (log2 probability, next state)."""

    states: list[dict[str, tuple[float, int]]]

    def log2_probability(self, symbols: Iterable[str]) -> float:
        """Return the log2 probability of generating exactly this string, or -inf if impossible."""
        total, state = 0.0, 0
        for symbol in (*symbols, _END_SYMBOL):
            if symbol not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][symbol]
            total += log_prob
        return total


class _State:
    """A prefix-tree node whose children are built lazily.

    It represents sorted samples that share their first ``depth`` symbols.
    """

    def __init__(self, samples: list[tuple[str, int]], depth: int = 0):
        self._samples, self._depth = samples, depth
        self.counts = Counter()
        for sample in samples:
            self.counts[self._next_symbol(sample)] += sample[1]

    def _next_symbol(self, sample: tuple[str, int]) -> str:
        return sample[0][self._depth : self._depth + 1]

    @cached_property
    def successors(self) -> dict[str, _State]:
        return {
            symbol: _State(list(samples), self._depth + 1)
            for symbol, samples in groupby(self._samples, self._next_symbol)
            if symbol != _END_SYMBOL
        }


def learn_automaton(
    samples: Iterable[tuple[str, int]], significance: float = 0.05
) -> Automaton:
    """Infer an automaton from strings and their frequencies.

    Applies red-blue state merging to the prefix tree. The most visited frontier (blue) state is
    merged into the first retained (red) state that is compatible under a Hoeffding test, or is
    promoted to red if there is none.
    """
    red_states = [_State(sorted(samples))]
    incompatible = defaultdict(set)
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _get_frontier(red_states):
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.successors[symbol]
        excluded = incompatible.pop(state, ())
        candidates = (red for red in red_states if red not in excluded)
        merge_target = next(
            (
                red
                for red in candidates
                if _are_compatible(red, state, hoeffding_factor, incompatible)
            ),
            None,
        )
        if merge_target is None:
            red_states.append(state)
        else:
            parent.successors[symbol] = merge_target
            _fold(merge_target, state)
            incompatible.clear()
    state_ids = {state: index for index, state in enumerate(red_states)}
    return Automaton(
        [
            {
                symbol: (math.log2(count / state.counts.total()), state_ids[target])
                for symbol, count in state.counts.items()
                for target in [state.successors.get(symbol, state)]
            }
            for state in red_states
        ]
    )


def _get_frontier(red_states: list[_State]) -> list[tuple[_State, str]]:
    red_set = set(red_states)
    return [
        (state, symbol)
        for state in red_states
        for symbol, successor in state.successors.items()
        if successor not in red_set
    ]


def _are_compatible(
    red_state: _State,
    blue_state: _State,
    hoeffding_factor: float,
    incompatible: defaultdict[_State, set[_State]],
) -> bool:
    """Return True if no symbol frequency differs significantly here or along any common path.

    State pairs on the path to a mismatch are cached in ``incompatible``, which avoids traversing a
    long fixed-length string to its end again from each of its states.
    """
    stack = [(red_state, blue_state, None)]
    while stack:
        first, second, _ = pair = stack.pop()
        first_total = first.counts.total()
        second_total = second.counts.total()
        # With so few observations, the tolerance exceeds 1 for this pair and all its descendants.
        if second_total < hoeffding_factor**2:
            continue
        tolerance = hoeffding_factor * (first_total**-0.5 + second_total**-0.5)
        for symbol in first.counts.keys() | second.counts.keys():
            difference = (
                first.counts[symbol] / first_total
                - second.counts[symbol] / second_total
            )
            if abs(difference) > tolerance:
                while pair[2]:
                    first, second, pair = pair
                    incompatible[second].add(first)
                return False
        stack += [
            (first.successors[symbol], successor, pair)
            for symbol, successor in second.successors.items()
            if symbol in first.successors
        ]
    return True


def _fold(red_state: _State, blue_state: _State) -> None:
    """Merge a subtree's counts and transitions into the automaton, keeping it deterministic."""
    stack = [(red_state, blue_state)]
    while stack:
        target, source = stack.pop()
        target.counts += source.counts
        for symbol, successor in source.successors.items():
            if symbol in target.successors:
                stack.append((target.successors[symbol], successor))
            else:
                target.successors[symbol] = successor
        source.successors.clear()
