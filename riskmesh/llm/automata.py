"""Probabilistic automata learnt from example strings by merging prefix-tree states.

Two states merge when their outgoing distributions agree within the Hoeffding bound, as in ALERGIA
(Carrasco and Oncina, 1994). Only states of the same depth merge (Ron, Singer and Tishby, 1995),
since the length of a credential and the positions of its fixed characters are part of its format.
States at depth `HEAD_LENGTH` have self-loops, so a bounded automaton learns and scores any length.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

# Classes of interchangeable characters. Any other character forms its own class.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}

# Candidate prior strengths, in pseudo-counts.
_SMOOTHING_STRENGTHS = [4.0**power for power in range(-1, 8)]

HEAD_LENGTH = 256


class StringSummary(NamedTuple):
    """A training string reduced to its prefix and the character counts of the remainder."""

    head: str
    tail: dict[str, int]


class Automaton(NamedTuple):
    """Per-state transitions (log2 probability, next state) and log2 termination probabilities."""

    moves: list[dict[str, tuple[float, int]]]
    ends: list[float]

    def log_likelihood(self, value: str) -> float:
        """Return the log2 probability of the string, or -inf if the automaton rejects it."""
        state, total = 0, 0.0
        for char in value:
            if (transition := self.moves[state].get(char)) is None:
                return -math.inf
            total = total + transition[0]
            state = transition[1]
        return total + self.ends[state]

    def shortest(self) -> float:
        """Return the length of the shortest accepted string, or infinity if there is none."""
        states = {0}
        for length in range(len(self.moves)):
            if any(self.ends[state] > -math.inf for state in states):
                return length
            states = {
                target for state in states for _, target in self.moves[state].values()
            }
        return math.inf


@dataclass(eq=False)
class _State:
    visits: int = 0
    ends: int = 0
    counts: Counter = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)


def summarise_string(example: str) -> StringSummary:
    """Build a `StringSummary`, whose size is bounded regardless of the string's length."""
    return StringSummary(example[:HEAD_LENGTH], Counter(example[HEAD_LENGTH:]))


def infer_automaton(
    examples: Iterable[str | StringSummary], significance: float = 0.001
) -> Automaton:
    """Learn an automaton. A lower `significance` merges more states, and so generalises further."""
    summaries = (
        summarise_string(x) if isinstance(x, str) else x for x in examples if x
    )
    examples = sorted(summaries, key=lambda example: example.head)
    margin = math.sqrt(math.log(2 / significance) / 2)
    states, level = [], [_build_prefix_tree(examples)]
    while level:
        states += level
        arcs = [(state, char) for state in level for char in state.following]
        level = []
        for parent, char in sorted(arcs, key=lambda arc: -arc[0].counts[arc[1]]):
            state = parent.following[char]
            # A rarely visited state is compatible with any other, so its siblings are tried first.
            candidates = sorted(level, key=lambda s: s not in parent.following.values())
            if target := next(
                (s for s in candidates if _are_compatible(s, state, margin)), None
            ):
                parent.following[char] = target
                _merge_subtrees(target, state)
            else:
                level.append(state)

    class_counts = _count_by_class(sum((state.counts for state in states), Counter()))
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    return Automaton(
        [_smooth_transitions(state, class_counts, state_ids) for state in states],
        [
            math.log2(state.ends / state.visits) if state.ends else -math.inf
            for state in states
        ],
    )


def _build_prefix_tree(examples: Iterable[StringSummary]) -> _State:
    """Build a prefix tree of the heads, counting each tail as self-loops on the last state."""
    root = _State()
    for head, tail in examples:
        state = root
        for char in head:
            state.visits += 1
            state.counts[char] += 1
            if char not in state.following:
                state.following[char] = _State()
            state = state.following[char]
        state.counts.update(tail)
        state.visits += sum(tail.values()) + 1
        state.ends += 1
    return root


def _are_compatible(left: _State, right: _State, margin: float) -> bool:
    """Return whether the two subtrees could be samples of the same distribution."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        bound = margin * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        left_freqs, right_freqs = _transition_frequencies(
            left
        ), _transition_frequencies(right)
        if any(
            abs(left_freqs[key] - right_freqs[key]) > bound
            for key in left_freqs | right_freqs
        ):
            return False
        shared_chars = left.following.keys() & right.following.keys()
        stack += [
            (left.following[char], right.following[char]) for char in shared_chars
        ]
    return True


def _transition_frequencies(state: _State) -> Counter:
    """Return the relative frequency of each character, class and end of string at a state."""
    events = {**state.counts, **_count_by_class(state.counts), "": state.ends}
    return Counter({event: count / state.visits for event, count in events.items()})


def _merge_subtrees(target: _State, source: _State) -> None:
    """Merge the counts and transitions of the `source` subtree into `target` in place."""
    stack = [(target, source)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.ends += source.ends
        target.counts.update(source.counts)
        for char, state in source.following.items():
            if target.following.setdefault(char, state) is not state:
                stack.append((target.following[char], state))


def _count_by_class(counts: Counter) -> Counter:
    class_counts = Counter()
    for char, count in counts.items():
        class_counts[_CHAR_TO_CLASS.get(char, char)] += count
    return class_counts


def _smooth_counts(counts: Counter, prior: dict[str, float]) -> dict[str, float]:
    """Smooth counts towards a prior, using the strength that maximises leave-one-out likelihood."""
    total = counts.total()

    def leave_one_out_score(strength: float) -> float:
        return sum(
            count
            * math.log((count - 1 + strength * prior[key]) / (total - 1 + strength))
            for key, count in counts.items()
        )

    strength = max(_SMOOTHING_STRENGTHS, key=leave_one_out_score)
    return {
        key: (counts[key] + strength * prior[key]) / (total + strength) for key in prior
    }


def _smooth_transitions(
    state: _State, class_counts: Counter, state_ids: dict[_State, int]
) -> dict:
    """Smooth character counts towards the state's class distribution, and that to the global one.

    A fixed character keeps a probability near 1, while a random one does not overfit its sample.
    Unseen characters transition to the most frequent next state.
    """
    if not state.counts:
        return {}
    class_prior = {
        chars: count / class_counts.total() for chars, count in class_counts.items()
    }
    class_probs = _smooth_counts(_count_by_class(state.counts), class_prior)
    char_prior = {
        char: prob / len(chars) for chars, prob in class_probs.items() for char in chars
    }
    successor_counts = Counter()
    continue_prob = state.counts.total() / state.visits
    for char, count in state.counts.items():
        successor_counts[state.following.get(char, state)] += count
    default_state = max(successor_counts, key=successor_counts.get)
    return {
        char: (
            math.log2(prob * continue_prob),
            state_ids[state.following.get(char, default_state)],
        )
        for char, prob in _smooth_counts(state.counts, char_prior).items()
    }
