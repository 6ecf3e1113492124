"""Deterministic weighted finite-state transducers, with composition and transition tables for array inputs."""

from collections import Counter
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# An arc's weight maps feature names to counts. Counts are summed along a path, and a model supplies the coefficients.
Arc = tuple[Hashable, Hashable, Mapping[str, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arc(state, symbol)`` returns the next state, the output symbol and the weight."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def composed_arc(states: tuple, symbol: Hashable) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = other.arc(
                states[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output,
                Counter(first_weight) + Counter(second_weight),
            )

        return Transducer((self.start, other.start), composed_arc)

    def tabulate(
        self, alphabet: Sequence[Hashable], features: Sequence[str]
    ) -> "ArcTable":
        """Build the transition table for all states reachable with ``alphabet``."""
        states = [self.start]
        state_ids = {self.start: 0}
        targets = []
        weights = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            targets.append([state_ids[target] for target, _, _ in arcs])
            weights.append(
                [
                    [weight.get(feature, 0) for feature in features]
                    for _, _, weight in arcs
                ]
            )
        return ArcTable(targets, np.array(weights, np.float32))


@dataclass(frozen=True)
class ArcTable:
    """Transition table of next states and weights, indexed by state id and symbol id. State 0 is the start state."""

    targets: list[list[int]]
    weights: np.ndarray

    def path_weights(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of the arc taken for each input symbol."""
        targets = self.targets
        states = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        return self.weights[np.fromiter(states, np.int32, len(symbols)), symbols]
