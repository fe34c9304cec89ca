"""Segmentation lattice over a subword vocabulary, with forward-backward inference."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from trimestra.llm import blocks

# Longer words are split into consecutive chunks of at most this size.
MAX_WORD_BYTES = 256
# Longer pieces are dropped from the vocabulary so the probability ratios below fit in a double.
MAX_PIECE_BYTES = 40

# Trie edges encoded as parent node * 256 + byte and ordered by child node (root excluded), plus
# the id of the piece that ends at each child node, or -1 if there is none.
PieceTrie = tuple[pd.Index, np.ndarray]


def build_piece_trie(vocabulary: Sequence[bytes]) -> tuple[PieceTrie, int]:
    """Build a trie of the vocabulary plus all single bytes, and return it with its piece count."""
    pieces = {p for p in vocabulary if 0 < len(p) <= MAX_PIECE_BYTES} | {
        bytes([b]) for b in range(256)
    }
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
    )
    node_ids = {prefix: node_id for node_id, prefix in enumerate([b"", *prefixes])}
    trie_edges = pd.Index(
        [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
    )
    is_piece = np.array([prefix in pieces for prefix in prefixes])
    return (trie_edges, np.where(is_piece, np.cumsum(is_piece) - 1, -1)), len(pieces)


class Lattice:
    """All vocabulary piece matches in a batch of words, grouped by end byte offset.

    Words are sorted by descending length, so those that reach a given offset always come first.
    A cell is a (word, offset) pair; cells with the same offset are stored contiguously.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        trie_edges, node_piece_ids = trie
        data = blocks.concat_bytes(words)
        sizes = blocks.value_lengths(words)
        chunk_counts = -(-sizes // MAX_WORD_BYTES)
        word_indices = np.repeat(np.arange(len(words)), chunk_counts)
        lengths = np.minimum(
            sizes[word_indices]
            - MAX_WORD_BYTES * blocks.positions_within_runs(chunk_counts),
            MAX_WORD_BYTES,
        )
        order = np.argsort(-lengths, kind="stable")
        chunk_starts = blocks.sizes_to_offsets(lengths)[order]
        cells_per_offset = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]

        self._size = len(words)
        self._owners = word_indices[order]
        self._cells = blocks.sizes_to_offsets(cells_per_offset)
        self._last_cells = self._cells[lengths[order]] + np.arange(len(order))
        self._edges = []
        word = node = start = np.empty(0, np.int64)
        for offset, count in enumerate(cells_per_offset[1:]):
            active = np.flatnonzero((word < count) & (node > 0))
            new_paths = np.arange(count)
            word = np.concatenate([word[active], new_paths])
            start = np.concatenate([start[active], self._cells[offset] + new_paths])
            parent = np.concatenate([node[active], np.zeros_like(new_paths)])
            node = (
                trie_edges.get_indexer(parent << 8 | data[chunk_starts[word] + offset])
                + 1
            )
            piece = node_piece_ids[node - 1]
            matches = np.flatnonzero((node > 0) & (piece >= 0))
            self._edges.append((word[matches], start[matches], piece[matches]))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each cell's forward log probability, summed over all segmentations up to it."""
        log_alpha = np.zeros(self._cells[-1])
        for offset, (word, start, piece) in enumerate(self._edges):
            prev_begin, begin, end = self._cells[offset : offset + 3]
            log_scale = log_alpha[prev_begin : prev_begin + end - begin]
            path_probs = np.exp(
                log_alpha[start] + log_probabilities[piece] - log_scale[word]
            )
            log_alpha[begin:end] = log_scale + np.log(np.bincount(word, path_probs))
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        chunk_log_probs = self._forward(log_probabilities)[self._last_cells]
        return np.bincount(self._owners, chunk_log_probs, self._size)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        log_alpha = self._forward(log_probabilities)
        cell_counts = np.zeros_like(log_alpha)
        piece_counts = np.zeros(len(log_probabilities))
        cell_counts[self._last_cells] = word_counts[self._owners]
        for offset, (word, start, piece) in reversed(list(enumerate(self._edges))):
            end = self._cells[offset + 1] + word
            edge_counts = cell_counts[end] * np.exp(
                log_alpha[start] + log_probabilities[piece] - log_alpha[end]
            )
            cell_counts[start] += edge_counts
            np.add.at(piece_counts, piece, edge_counts)
        return piece_counts
