"""Compile license templates in SPDX markup to word-level automata.

``<<beginOptional>> ... <<endOptional>>`` encloses optional text and can be nested.
``<<var;name="holder";match=".+">>`` is a variable region. If its ``match`` lists literal alternatives, as in
``"software|materials"``, one of them must match. Any other pattern is a wildcard for any number of words or, if
bounded like ``".{0,20}"``, for as many words as could fit in that many characters. All remaining words are required.
Case, punctuation and line breaks are ignored.
"""

import math
import re
from collections import defaultdict

import numpy as np

from tillroll.llm.words import NOT_ALPHANUMERIC

# A wildcard, such as a list of copyright holders, tries every length up to this many words. Failing that, it jumps to
# the next match of the rest of the template, at any distance. This keeps two copies of a license as separate matches.
NEARBY_WORDS = 40

# Special transition labels: wildcard, epsilon and jump. Word ids start at 1.
ANY_WORD, NO_WORD, JUMP = -1, -2, -3

_MARKUP_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:"[^"]*"|[^>"])*)>>')
_MATCH_ATTRIBUTE_PATTERN = re.compile(r';\s*match="([^"]*)"')
_LITERAL_ALTERNATIVES_PATTERN = re.compile(r"[\w |-]+")
_BOUNDED_WILDCARD_PATTERN = re.compile(r"\.\{(?:\d*,)?(\d+)\}\??")
_WORD_PATTERN = re.compile(b"[^" + re.escape(NOT_ALPHANUMERIC) + b"]+")


class Automaton:
    """A nondeterministic finite automaton (NFA) with forward-only transitions; the last state is the accept state.

    Compiling adds the template's words to ``vocabulary``, which is shared by all automata in a scan.
    """

    def __init__(self, template: str, vocabulary: dict[bytes, int]):
        self.transitions: list[list[tuple[int, int]]] = [[]]
        # Minimum and maximum number of words each jump can skip, keyed by target state.
        self.jumps: dict[int, tuple[int, float]] = {}
        literal, *rest = _MARKUP_PATTERN.split(template)
        self._append(_encode_words(literal, vocabulary))
        optional_starts = []
        for tag, attributes, literal in zip(rest[0::3], rest[1::3], rest[2::3]):
            if tag == "var":
                self._append_region(
                    (
                        match[1]
                        if (match := _MATCH_ATTRIBUTE_PATTERN.search(attributes))
                        else ".+"
                    ),
                    vocabulary,
                )
            elif tag == "beginOptional":
                optional_starts.append(self._last)
            elif optional_starts:
                self._merge([optional_starts.pop(), self._last])
            else:
                raise ValueError(
                    "a template ends an optional region that it has not begun"
                )
            self._append(_encode_words(literal, vocabulary))
        if optional_starts:
            raise ValueError("a template leaves an optional region open")
        self.first_labels = {
            state: self._first_labels(state) for state in [0, *self.jumps]
        }

    def matches(
        self, ids: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the matches in ``ids``, matching optional text greedily.

        A match starting at word ``i`` is bounded by ``text_ends[i]``, the exclusive end of its text. Matching is
        vectorised: all candidate runs advance together, one state at a time.
        """
        starts, ends = self._accepted(0, ids, text_ends, {})
        is_longest = np.diff(starts, append=len(ids)) > 0
        ends, first_indices = np.unique(ends[is_longest], return_index=True)
        return starts[is_longest][first_indices], ends

    def _accepted(
        self,
        start_state: int,
        ids: np.ndarray,
        text_ends: np.ndarray,
        jump_cache: dict[int, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of all runs from ``start_state`` to the accept state, in sorted order.

        ``jump_cache`` memoises, for each jump target state, the positions where the rest of the template matches.
        """
        if ANY_WORD in (labels := self.first_labels[start_state]):
            starts = np.arange(len(ids))
        else:
            starts = np.flatnonzero(
                np.logical_or.reduce([ids == label for label in labels])
            )
        # Each run (partial match) is packed into one integer: start * base + position.
        base, pending = len(ids) + 1, defaultdict(list)
        pending[start_state].append(starts * base + starts)

        def apply_jump(runs: np.ndarray, target: int) -> np.ndarray:
            if target not in jump_cache:
                match_starts, match_ends = self._accepted(
                    target, ids, text_ends, jump_cache
                )
                jump_cache[target] = np.append(
                    match_starts[match_ends > match_starts], base
                )
            (min_words, max_words), (run_starts, positions) = self.jumps[
                target
            ], np.divmod(runs, base)
            next_match = np.searchsorted(jump_cache[target], positions + min_words)
            # Runs with the same destination have the same end, so only the closest ones need to jump.
            closest = np.zeros_like(jump_cache[target])
            np.maximum.at(closest, next_match, positions)
            jump_ends = jump_cache[target][next_match]
            is_valid = (
                (positions == closest[next_match])
                & (jump_ends < text_ends[run_starts])
                & (jump_ends - positions <= max_words)
            )
            return (run_starts * base + jump_ends)[is_valid]

        while pending and (state := min(pending)) < self._last:
            runs = np.unique(np.concatenate(pending.pop(state)))
            active_runs = runs[runs % base < text_ends[runs // base]]
            for label, target in self.transitions[state]:
                if label == NO_WORD:
                    next_runs = runs
                elif label == JUMP:
                    next_runs = apply_jump(active_runs, target)
                else:
                    next_runs = (
                        active_runs
                        if label == ANY_WORD
                        else active_runs[ids[active_runs % base] == label]
                    ) + 1
                if len(next_runs):
                    pending[target].append(next_runs)
        return np.divmod(
            np.unique(np.concatenate([starts[:0], *pending[self._last]])), base
        )

    @property
    def _last(self) -> int:
        return len(self.transitions) - 1

    def _append(self, labels: list[int], state: int | None = None) -> int:
        """Append a chain of states consuming ``labels`` to ``state`` (default: the last) and return its end state."""
        state = self._last if state is None else state
        for label in labels:
            self.transitions.append([])
            self.transitions[state].append((label, self._last))
            state = self._last
        return state

    def _append_region(self, pattern: str, vocabulary: dict[bytes, int]) -> None:
        start = self._last
        if _LITERAL_ALTERNATIVES_PATTERN.fullmatch(pattern):
            self._merge(
                [
                    self._append(_encode_words(literal, vocabulary), start)
                    for literal in pattern.split("|")
                ]
            )
        else:
            min_words = 0 if re.fullmatch(pattern, "") else 1
            max_words = (
                (int(match[1]) + 1) // 2
                if (match := _BOUNDED_WILDCARD_PATTERN.fullmatch(pattern))
                else math.inf
            )
            end_states = [
                start,
                *(
                    self._append([ANY_WORD])
                    for _ in range(min(max_words, NEARBY_WORDS))
                ),
            ]
            self._merge(end_states[min_words:])
            if max_words > NEARBY_WORDS:
                self.transitions[start].append((JUMP, self._last))
                self.jumps[self._last] = min_words, max_words

    def _merge(self, states: list[int]) -> None:
        """Add a state with an epsilon transition from each of ``states``."""
        self.transitions.append([])
        for state in states:
            self.transitions[state].append((NO_WORD, self._last))

    def _first_labels(self, start_state: int) -> set[int]:
        epsilon_closure, labels = {start_state}, set()
        for state, transitions in enumerate(self.transitions):
            if state in epsilon_closure:
                epsilon_closure.update(
                    target for label, target in transitions if label == NO_WORD
                )
                labels.update(label for label, _ in transitions if label != NO_WORD)
        if start_state == 0 and self._last in epsilon_closure:
            raise ValueError("a template needs mandatory wording")
        return labels


def _encode_words(text: str, vocabulary: dict[bytes, int]) -> list[int]:
    return [
        vocabulary.setdefault(word, len(vocabulary) + 1)
        for word in _WORD_PATTERN.findall(text.encode().lower())
    ]
