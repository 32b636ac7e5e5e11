"""Forward-backward algorithm over all segmentations of a text into pieces from a fixed vocabulary."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

from reelscope.llm.arrays import (
    encode_byte_pairs,
    offsets_to_parent_indices,
    find_run_offsets,
)

# Input bytes per lattice. Each input byte takes on the order of a hundred bytes of memory.
LATTICE_BYTES = 2**17


class PieceTrie:
    """Trie that finds all piece occurrences. Piece ids follow input order, and all single bytes must be included."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {b"": -1}
        self._branches = pd.Index(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self.longest = max(map(len, pieces))
        self._never_joined = np.ones(2**16, bool)
        self._never_joined[
            [int.from_bytes(prefix[-2:]) for prefix in prefixes if len(prefix) > 1]
        ] = False

    def segment_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return segment offsets, splitting at byte pairs that occur in no piece (roughly at word boundaries).

        All segmentations share these boundaries, so a text's likelihood is the product of its segment likelihoods.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(encode_byte_pairs(data))
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of each match within a segment, vectorised over all start positions."""
        limits = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        matches = [(starts[:0],) * 3]
        while len(starts):
            nodes = self._branches.get_indexer(256 * nodes + data[starts + length])
            length += 1
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids = self._piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[terminal], starts[terminal] + length, piece_ids[terminal])
            )
            active = np.flatnonzero(starts + length < limits[starts])
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """Segmentation graph for a batch of segments, with one node per byte boundary and one edge per piece occurrence.

    Edge i is piece `pieces[i]` in segment `segments[i]`. All sums are computed in log space.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray):
        starts, ends, self.pieces = trie.occurrences(data, offsets)
        self.segments = offsets_to_parent_indices(offsets)[starts]
        self._sources, self._targets = starts + self.segments, ends + self.segments
        first_nodes = offsets + np.arange(len(offsets))
        self._firsts = first_nodes[:-1]
        self._lasts = first_nodes[1:] - 1
        self._node_count = first_nodes[-1]

    def _sweep(
        self,
        weights: np.ndarray,
        initial_state: np.ndarray | None,
        backward: bool = False,
    ) -> np.ndarray:
        """Sum over all paths from the segment's origin to each node, in order of distance from the origin.

        For a window of a long segment, `initial_state` holds the sums at the nodes shared with the previous window.
        """
        sources, targets = (
            (self._targets, self._sources)
            if backward
            else (self._sources, self._targets)
        )
        distances = np.abs(
            targets - (self._lasts if backward else self._firsts)[self.segments]
        )
        order = np.argsort(distances * self._node_count + targets)
        sums = np.zeros((len(weights), self._node_count))
        if initial_state is not None:
            n_shared = initial_state.shape[1]
            sums[:, slice(-n_shared, None) if backward else slice(n_shared)] = (
                initial_state
            )
            order = order[distances[order] >= n_shared]
        sources = sources[order]
        targets = targets[order]
        weights = weights.take(order, axis=1)
        node_offsets = find_run_offsets(targets)
        level_offsets = find_run_offsets(distances[order])
        steps = np.searchsorted(node_offsets, level_offsets)
        nodes = targets[node_offsets[:-1]]
        run_starts = node_offsets[:-1] - np.repeat(level_offsets[:-1], np.diff(steps))
        for (start, stop), (low, high) in zip(
            pairwise(level_offsets.tolist()), pairwise(steps.tolist()), strict=True
        ):
            terms = sums.take(sources[start:stop], axis=1) + weights[:, start:stop]
            sums[:, nodes[low:high]] = np.logaddexp.reduceat(
                terms, run_starts[low:high], axis=1
            )
        return sums

    def forward(
        self, weights: np.ndarray, initial_state: np.ndarray | None = None
    ) -> np.ndarray:
        return self._sweep(weights, initial_state)

    def backward(
        self, weights: np.ndarray, initial_state: np.ndarray | None = None
    ) -> np.ndarray:
        return self._sweep(weights, initial_state, backward=True)

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward algorithm on (model, edge) weights and return (model, segment) log-likelihoods."""
        return self.forward(weights)[:, self._lasts]

    def through(
        self,
        forward: np.ndarray,
        weights: np.ndarray,
        backward: np.ndarray,
        beyond: int = 0,
    ) -> np.ndarray:
        """Return one model's unnormalised log marginal per edge, or -inf unless the edge ends after node `beyond`."""
        log_marginals = (
            forward[0, self._sources] + weights[0] + backward[0, self._targets]
        )
        return np.where(self._targets > beyond, log_marginals, -np.inf)

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability within its segment, given one weight per edge."""
        forward = self.forward(weights[None])
        backward = self.backward(weights[None])
        return np.exp(
            self.through(forward, weights[None], backward)
            - forward[0, self._lasts][self.segments]
        )


class LongSegment:
    """A segment of any length, processed in windows that overlap by the maximum piece length. Results are exact.

    No edge can span the whole overlap, so only the sums at the overlapping nodes are passed between windows.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, window_bytes: int):
        self._trie, self._overlap = trie, trie.longest
        starts = range(0, max(len(data) - self._overlap, 1), window_bytes)
        self._windows = [
            data[start : start + window_bytes + self._overlap] for start in starts
        ]

    def _lattice(
        self, index: int, log_probabilities: np.ndarray
    ) -> tuple[Lattice, np.ndarray]:
        lattice = Lattice(
            self._trie, self._windows[index], np.array([0, len(self._windows[index])])
        )
        return lattice, log_probabilities.take(lattice.pieces, axis=1)

    def _carried_forward(
        self, log_probabilities: np.ndarray
    ) -> list[np.ndarray | None]:
        """Return the initial forward state of each window, followed by the sums at the final nodes."""
        states = [None]
        for index in range(len(self._windows)):
            lattice, weights = self._lattice(index, log_probabilities)
            states.append(
                lattice.forward(weights, states[-1])[:, -self._overlap - 1 :].copy()
            )
        return states

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return a column vector of log-likelihoods per model, given (model, piece) log probabilities."""
        return self._carried_forward(log_probabilities)[-1][:, -1:]

    def posteriors(
        self, log_probabilities: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece ids and posteriors of each window's edges, given one log probability per piece."""
        (*fwd_states, final_state), bwd_state = (
            self._carried_forward(log_probabilities[None]),
            None,
        )
        for index in reversed(range(len(self._windows))):
            lattice, weights = self._lattice(index, log_probabilities[None])
            forward = lattice.forward(weights, fwd_states[index])
            backward = lattice.backward(weights, bwd_state)
            log_marginals = lattice.through(
                forward, weights, backward, beyond=self._overlap if index else 0
            )
            yield lattice.pieces, np.exp(log_marginals - final_state[0, -1])
            bwd_state = backward[:, : self._overlap + 1]
