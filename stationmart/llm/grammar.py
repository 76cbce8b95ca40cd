"""A weighted finite-state grammar for abusive clauses, composed from five small transducers.

A clause is a sequence of word classes. The insult and threat transducers rewrite the last word of their pattern
to `MATCH`. The negation and reported-speech transducers down-weight matches in their scope, and the target
transducer up-weights clauses directed at a person. Weights multiply through the cascade, and a clause's score
is the sum of its match weights.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np

from stationmart.llm.batches import concat_ranges

SYMBOLS = (
    OTHER,
    INSULT,
    INTENSIFIER,
    INTENT,
    VIOLENCE,
    TARGET,
    NEGATION,
    REPORT,
    QUOTE,
    MATCH,
) = range(10)
# Number of words in scope after a negation or intent word.
SCOPE_WORDS = 4


class Transducer(NamedTuple):
    """A sequential weighted transducer that starts in state 0. The arc tables are indexed by state and symbol."""

    next_state: np.ndarray
    output: np.ndarray
    weight: np.ndarray
    final_weight: np.ndarray

    @classmethod
    def of(
        cls,
        transition: Callable[[int, int], tuple[int, int, float]],
        final_weights: list[float],
    ) -> Transducer:
        """Tabulate `transition(state, symbol) -> (next state, output, weight)`, with one state per final weight."""
        arcs = np.array(
            [
                [transition(state, symbol) for symbol in SYMBOLS]
                for state in range(len(final_weights))
            ],
            float,
        )
        return cls(
            arcs[..., 0].astype(int),
            arcs[..., 1].astype(int),
            arcs[..., 2],
            np.array(final_weights),
        )

    def then(self, other: Transducer) -> Transducer:
        """Compose with `other`, which consumes this transducer's output. The result has one state per state pair."""

        def gather_by_output(table: np.ndarray) -> np.ndarray:
            return table[:, self.output].swapaxes(0, 1)

        next_state = self.next_state[:, None] * len(
            other.final_weight
        ) + gather_by_output(other.next_state)
        tables = (
            next_state,
            gather_by_output(other.output),
            self.weight[:, None] * gather_by_output(other.weight),
        )
        final_weight = np.outer(self.final_weight, other.final_weight).ravel()
        return Transducer(
            *(table.reshape(-1, len(SYMBOLS)) for table in tables), final_weight
        )

    def score(
        self,
        symbols: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Score each clause `symbols[start:end]`, scaling each match by the weight of its word."""
        next_state = self.next_state.tolist()
        lengths = ends - starts
        paths = (
            accumulate(
                symbols[start:end].tolist(),
                lambda state, symbol: next_state[state][symbol],
                initial=0,
            )
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        states = np.fromiter(chain.from_iterable(paths), int)
        final_indices = np.cumsum(lengths + 1) - 1
        positions = concat_ranges(starts, lengths)
        arcs = np.delete(states, final_indices), symbols[positions]
        match_scores = (
            (self.output[arcs] == MATCH) * self.weight[arcs] * weights[positions]
        )
        totals = np.bincount(
            np.repeat(np.arange(len(starts)), lengths), match_scores, len(starts)
        )
        return totals * self.final_weight[states[final_indices]]


def build_abuse_grammar() -> Transducer:
    cascade = [
        Transducer.of(_insult_transition, [1, 1]),
        Transducer.of(_threat_transition, [1] * (SCOPE_WORDS + 1)),
        Transducer.of(_target_transition, [1, 1.5]),
        Transducer.of(_negation_transition, [1] * (SCOPE_WORDS + 1)),
        Transducer.of(_reported_speech_transition, [1, 1, 1]),
    ]
    return reduce(Transducer.then, cascade)


def _insult_transition(stressed: int, symbol: int) -> tuple[int, int, float]:
    """Match insults, up-weighting those that directly follow an intensifier or another insult."""
    if symbol == INSULT:
        return 1, MATCH, 1.3 if stressed else 1
    return symbol == INTENSIFIER, symbol, 1


def _threat_transition(words_left: int, symbol: int) -> tuple[int, int, float]:
    """Match violence words in the scope of an intent word. The match scores low unless the clause has a target."""
    if symbol == VIOLENCE and words_left:
        return 0, MATCH, 0.7
    return SCOPE_WORDS if symbol == INTENT else max(words_left - 1, 0), symbol, 1


def _target_transition(aimed: int, symbol: int) -> tuple[int, int, float]:
    return aimed or symbol == TARGET, symbol, 1


def _negation_transition(words_left: int, symbol: int) -> tuple[int, int, float]:
    """Heavily down-weight matches in the scope of a negation. A target word ends the scope."""
    if symbol == MATCH:
        return words_left, symbol, 0.1 if words_left else 1
    return (
        {NEGATION: SCOPE_WORDS, TARGET: 0}.get(symbol, max(words_left - 1, 0)),
        symbol,
        1,
    )


def _reported_speech_transition(state: int, symbol: int) -> tuple[int, int, float]:
    """Down-weight matches after a reporting verb or inside quotation marks."""
    direct, reported, quoted = range(3)
    if symbol == QUOTE:
        return direct if state == quoted else quoted, symbol, 1
    if symbol == REPORT and state == direct:
        return reported, symbol, 1
    return state, symbol, 0.2 if symbol == MATCH and state != direct else 1
