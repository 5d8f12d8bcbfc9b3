"""Lattices of all possible segmentations of words into vocabulary pieces (Kudo, 2018)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm import texts as tx
from tallylake.llm.vocabulary import Vocabulary


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattice for a batch of words.

    Each edge is a piece covering the bytes between two nodes. Word `i` has nodes `offsets[i]` to
    `offsets[i + 1] - 1`, one more than its length in bytes.
    """

    offsets: np.ndarray
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._forward(weights)[self.offsets[1:] - 1]

    def expected_uses(self, weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        end_nodes = self.offsets[1:] - 1
        forward = self._forward(weights)
        backward = self._sweep(weights, end_nodes, self.targets, self.sources)
        edge_log_probs = (
            forward[self.sources] + weights[self.pieces] + backward[self.targets]
        )
        posteriors = np.exp(edge_log_probs - forward[end_nodes][self.words])
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(weights)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self.offsets[:-1], self.sources, self.targets)

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over paths from `start_nodes`, vectorised across words."""
        log_probs = np.full(self.offsets[-1], -np.inf)
        log_probs[start_nodes] = 0
        steps = np.abs(targets - start_nodes[self.words])
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        scores = weights[self.pieces[order]]
        bounds = np.cumsum(np.bincount(steps)).tolist()
        for step in map(slice, bounds, bounds[1:]):
            np.logaddexp.at(
                log_probs, targets[step], log_probs[sources[step]] + scores[step]
            )
        return log_probs


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of pieces. `edges[i]` is the packed (node, byte) pair leading to node `i + 1`."""

    edges: pd.Index
    node_pieces: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "PieceTrie":
        """Build a trie from the vocabulary's normal pieces."""
        nodes: dict[int, int] = {}
        piece_by_node = {}
        for piece in vocabulary.pieces.values():
            node = 0
            for byte in vocabulary.surfaces[piece]:
                node = nodes.setdefault(node << 8 | byte, len(nodes) + 1)
            piece_by_node[node] = piece
        node_pieces = np.full(len(nodes) + 1, -1)
        node_pieces[list(piece_by_node)] = list(piece_by_node.values())
        return cls(
            pd.Index(list(nodes), np.int64), node_pieces, np.array(vocabulary.byte_ids)
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of the space-prefixed words, with a fallback edge for every byte."""
        texts = tx.Texts.of(pc.binary_replace_slice(words, 0, 0, " "))
        word_ids = tx.offsets_to_parent_indices(texts.offsets)
        starts = np.arange(len(texts.data))
        matches = [(starts, starts + 1, self.byte_ids[texts.data])]
        ends = starts
        nodes = np.zeros_like(starts)
        word_ends = texts.offsets[word_ids + 1]
        while len(starts):
            nodes = self.edges.get_indexer(nodes << 8 | texts.data[ends]) + 1
            ends, pieces = ends + 1, self.node_pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append((starts[matched], ends[matched], pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (ends < word_ends[starts]))
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        starts, ends, pieces = map(np.concatenate, zip(*matches))
        word_ids = word_ids[starts]
        offsets = texts.offsets + np.arange(len(texts.offsets))
        return Lattice(offsets, word_ids, starts + word_ids, ends + word_ids, pieces)


def log_probabilities(vocabulary: Vocabulary) -> np.ndarray:
    """Convert the vocabulary's scores to normalised log probabilities.

    Unigram scores are already log probabilities. BPE scores are integers that only rank the
    pieces, so they are converted using Zipf's law. The end token and the byte-fallback tokens
    have no score and get the probability of the rarest piece.
    """
    pieces = list(vocabulary.pieces.values())
    scores = np.array(vocabulary.scores)[pieces]
    if (scores == scores.round()).all():
        scores = -np.log(np.unique(-scores, return_inverse=True)[1] + 1)
    weights = np.full(len(vocabulary.scores), -np.inf)
    weights[[*vocabulary.byte_ids, vocabulary.end_id]] = scores.min()
    weights[pieces] = scores
    return weights - np.logaddexp.reduce(weights)
