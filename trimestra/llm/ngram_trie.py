"""A compressed, memory-mappable n-gram trie with a one-byte payload per node.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level sorts its nodes by parent and word. ``pointers`` holds the start offset of each
parent's children. ``words`` holds each word id offset by the last value of the previous context,
which makes the whole level monotonically increasing. Both are Elias-Fano encoded.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from trimestra.llm import elias_fano
from trimestra.llm.blocks import sizes_to_offsets

_OFFSET = np.dtype("<i8")


class NgramTrieBuilder:
    """Build a trie from paths, given as one array of word ids per level.

    ``nodes`` holds the node index of each path at each level.
    """

    def __init__(self, paths: Sequence[np.ndarray]):
        self.nodes: list[np.ndarray] = []
        self._coded: list[tuple[bytes, bytes, int]] = []
        nodes = np.zeros(len(paths[0]), np.int64)
        parent_count = 1
        for ids in paths:
            id_bits = int(ids.max(initial=0)).bit_length()
            keys, nodes = np.unique(nodes << id_bits | ids, return_inverse=True)
            parents = keys >> id_bits
            deltas = (keys & (1 << id_bits) - 1) + 1
            pointers = sizes_to_offsets(np.bincount(parents, minlength=parent_count))
            is_last_child = np.diff(parents, append=parent_count) > 0
            words = sizes_to_offsets(deltas * is_last_child)[:-1] + deltas
            parent_count = len(keys)
            self.nodes.append(nodes)
            self._coded.append(
                (elias_fano.encode(pointers), elias_fano.encode(words), len(keys))
            )

    def to_bytes(self, payloads: Sequence[np.ndarray]) -> bytes:
        """Serialize the trie, given one payload byte per path for each level."""
        sections = []
        for (pointers, words, num_nodes), nodes, path_payloads in zip(
            self._coded, self.nodes, payloads
        ):
            node_payloads = np.zeros(num_nodes, np.uint8)
            node_payloads[nodes] = path_payloads
            sections += [pointers, words, node_payloads.tobytes()]
        offsets = _OFFSET.itemsize * (len(sections) + 1) + sizes_to_offsets(
            list(map(len, sections))
        )
        return b"".join([offsets.astype(_OFFSET).tobytes(), *sections])


class NgramTrie:
    """A zero-copy reader for a serialized trie in any buffer."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        header_bytes = data[: _OFFSET.itemsize].view(_OFFSET)[0]
        sections = [
            data[start:end]
            for start, end in pairwise(data[:header_bytes].view(_OFFSET))
        ]
        self._levels = [
            (elias_fano.EliasFano(pointers), elias_fano.EliasFano(words), payloads)
            for pointers, words, payloads in zip(
                sections[::3], sections[1::3], sections[2::3]
            )
        ]

    def longest_matches(
        self, paths: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the depth and payload of the longest prefix match for each path."""
        num_paths = len(paths[0])
        depths = np.zeros(num_paths, np.uint8)
        matched_payloads = np.zeros(num_paths, np.uint8)
        active = np.arange(num_paths)
        nodes = np.zeros(num_paths, np.int64)
        for depth, ((pointers, words, payloads), ids) in enumerate(
            zip(self._levels, paths), 1
        ):
            if not len(words):
                break
            start, stop = pointers[nodes], pointers[nodes + 1]
            targets = words[np.maximum(start - 1, 0)] * (start > 0) + ids[active] + 1
            positions = words.successors(targets)
            is_match = (positions < stop) & (
                words[np.minimum(positions, len(words) - 1)] == targets
            )
            active = active[is_match]
            nodes = positions[is_match]
            depths[active], matched_payloads[active] = depth, payloads[nodes]
        return depths, matched_payloads
