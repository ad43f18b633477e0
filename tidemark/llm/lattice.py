"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tidemark.llm.batches import flatten_binary_array, expand_group_indices

MAX_PIECE_BYTES = 32

# Longer words are split into runs of at most this many bytes. Pieces never cross a run boundary.
RUN_BYTES = 256


class PieceTrie:
    """A vocabulary stored as a trie of reversed pieces. Every single byte is a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        valid_pieces = {piece for piece in pieces if 0 < len(piece) <= MAX_PIECE_BYTES}
        self.pieces = pa.array(
            sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces.to_pylist():
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_rank_file(cls, path: str) -> PieceTrie:
        """Load the lowercase pieces from a file with one base64-encoded piece and its rank per line."""
        pieces = (
            b64decode(line.split()[0]) for line in Path(path).read_bytes().splitlines()
        )
        return cls(piece for piece in pieces if piece == piece.lower())

    def __len__(self) -> int:
        return len(self.pieces)

    def follow(self, node: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Return the child node for each ``(node, byte)`` pair, or 0 if there is no such transition."""
        return self._edges.get_indexer(node * 256 + byte) + 1


class Lattice:
    """All piece occurrences in a batch of words, laid out so that each byte position is vectorised across words.

    Runs are sorted by descending length, so those long enough to reach a position always form a prefix. Each
    position has a layer listing the pieces that end there, as ``(start, run_ids, piece_ids)`` arcs.
    """

    def __init__(self, vocabulary: PieceTrie, words: pa.Array):
        data, offsets = flatten_binary_array(words)
        word_ids, index_in_word = expand_group_indices(
            -(-np.diff(offsets) // RUN_BYTES)
        )
        run_offsets = offsets[word_ids] + index_in_word * RUN_BYTES
        run_lengths = np.minimum(offsets[word_ids + 1] - run_offsets, RUN_BYTES)
        order = np.argsort(-run_lengths.astype(np.int16), kind="stable")
        run_offsets = run_offsets[order]

        self._words = len(words)
        self._word_of_run = word_ids[order]
        self._reaching = np.append(
            np.cumsum(np.bincount(run_lengths, minlength=1)[::-1])[::-1], 0
        )
        self._layers: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for end in range(1, len(self._reaching) - 1):
            run_ids = np.arange(self._reaching[end])
            nodes, self._layers[end] = np.zeros_like(run_ids), []
            for start in reversed(range(end)):
                nodes = vocabulary.follow(nodes, data[run_offsets[run_ids] + start])
                active = np.flatnonzero(nodes)
                if not len(active):
                    break
                run_ids, nodes = run_ids[active], nodes[active]
                piece_ids = vocabulary.piece_at[nodes]
                matched = np.flatnonzero(piece_ids >= 0)
                self._layers[end].append((start, run_ids[matched], piece_ids[matched]))

    def log_likelihoods(self, log_prob: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over its segmentations, for each column of ``log_prob``."""
        forward = self._forward(log_prob)
        run_scores = np.concatenate(
            [
                forward[end][self._reaching[end + 1] :]
                for end in reversed(range(len(forward)))
            ]
        )
        return np.column_stack(
            [
                np.bincount(self._word_of_run, column, self._words)
                for column in run_scores.T
            ]
        )

    def expected_counts(
        self, log_prob: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting every segmentation of a word by its posterior probability."""
        forward = self._forward(log_prob)
        node_counts = [np.zeros(len(layer)) for layer in forward]
        piece_counts = np.zeros(len(log_prob))
        for end, arcs in reversed(self._layers.items()):
            ending_runs = slice(self._reaching[end + 1], self._reaching[end])
            node_counts[end][ending_runs] = word_counts[self._word_of_run[ending_runs]]
            for start, run_ids, piece_ids in arcs:
                arc_counts = node_counts[end][run_ids] * np.exp(
                    forward[start][run_ids]
                    + log_prob[piece_ids]
                    - forward[end][run_ids]
                )
                node_counts[start][run_ids] += arc_counts
                np.add.at(piece_counts, piece_ids, arc_counts)
        return piece_counts

    def _forward(self, log_prob: np.ndarray) -> list[np.ndarray]:
        """Return the prefix log probability at each position. Sums are scaled by the previous position for stability."""
        forward = [np.zeros((self._reaching[0], *log_prob.shape[1:]))]
        for end, ((_, _, single_byte_ids), *multi_byte_arcs) in self._layers.items():
            previous = forward[-1][: self._reaching[end]]
            total = np.exp(log_prob.take(single_byte_ids, axis=0))
            for start, run_ids, piece_ids in multi_byte_arcs:
                log_ratio = forward[start].take(run_ids, axis=0) - previous.take(
                    run_ids, axis=0
                )
                total[run_ids] += np.exp(log_ratio + log_prob.take(piece_ids, axis=0))
            forward.append(previous + np.log(total))
        return forward
