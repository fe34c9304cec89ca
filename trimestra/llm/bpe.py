"""Byte-level BPE encoding and decoding using a tokenizer JSON file.

Both run in a single pass with no shuffle. The broadcast vocabulary is about the size of the file.
"""

import json
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trimestra.llm import blocks
from trimestra.llm.pretokenizer import character_kinds, pretokenize

_TOKEN_ID_DTYPE = np.dtype("<u4")
# Placeholder id that marks a word boundary or a symbol that was merged into its neighbour.
_SENTINEL = -1
_CANDIDATE_BATCH_SIZE = 1 << 17


class _MergeQueue:
    """Priority queue of merge ranks, each with the candidate positions for that merge."""

    def __init__(self, merges: np.ndarray):
        pair_keys = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(pair_keys)
        self._pairs = np.append(pair_keys[self._ranks], np.iinfo(np.int64).max)
        self._heap: list[int] = []
        self._places: dict[int, list[np.ndarray]] = {}

    def __bool__(self) -> bool:
        return bool(self._heap)

    def offer(
        self, positions: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> None:
        """Enqueue the positions whose symbol pair has a merge rule."""
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        match_idx = self._pairs.searchsorted(pair_keys)
        has_merge = self._pairs[match_idx] == pair_keys
        entries = np.sort(
            self._ranks[match_idx[has_merge]] << 32 | positions[has_merge]
        )
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        for start, stop in pairwise(
            [*blocks.find_run_starts(ranks).tolist(), len(ranks)]
        ):
            rank = int(ranks[start])
            if rank not in self._places:
                heappush(self._heap, rank)
            self._places.setdefault(rank, []).append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all of its candidate positions."""
        rank = heappop(self._heap)
        return rank, np.concatenate(self._places.pop(rank), dtype=np.intp)


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair in each run of identical symbols, starting from the left."""
    positions = np.unique(positions)
    run_starts = np.flatnonzero(np.r_[True, next_pos[positions[:-1]] != positions[1:]])
    return positions[
        blocks.positions_within_runs(np.diff(run_starts, append=len(positions))) % 2
        == 0
    ]


def merge_symbols(symbols: np.ndarray, merges: np.ndarray) -> None:
    """Apply ``merges`` (rows of left, right and merged id) to ``symbols`` in place, in rank order.

    ``symbols`` holds many words, each terminated by -1, and is treated as a doubly linked list. All
    words share one queue, so each merge is applied everywhere in a single step. Deletion is lazy:
    an entry invalidated by a neighbouring merge stays queued and is skipped when popped.
    """
    all_positions = np.arange(len(symbols), dtype=np.int32)
    prev_pos = np.roll(all_positions, 1)
    next_pos = np.roll(all_positions, -1)
    queue = _MergeQueue(merges)
    for positions in np.array_split(
        all_positions, len(all_positions) // _CANDIDATE_BATCH_SIZE + 1
    ):
        queue.offer(positions, symbols[positions], symbols[next_pos[positions]])
    while queue:
        rank, positions = queue.pop()
        left, right, merged = merges[rank]
        positions = positions[
            (symbols[positions] == left) & (symbols[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping_pairs(positions, next_pos)
        removed = next_pos[positions]
        successors = next_pos[removed]
        symbols[positions], symbols[removed] = merged, _SENTINEL
        next_pos[positions], prev_pos[successors] = successors, positions
        changed = np.concatenate([prev_pos[positions], positions])
        queue.offer(changed, symbols[changed], symbols[next_pos[changed]])


def _encode_words(
    words: pa.Array,
    byte_ids: np.ndarray,
    merges: np.ndarray,
    added_tokens: dict[str, int],
) -> pa.Array:
    """Return the packed token ids of each word."""
    word_ends = np.cumsum(blocks.value_lengths(words))
    symbols = np.insert(byte_ids[blocks.concat_bytes(words)], word_ends, _SENTINEL)
    word_offsets = np.r_[0, word_ends + np.arange(1, len(word_ends) + 1)]
    added_idx = (
        pc.index_in(words, pa.array(list(added_tokens), pa.binary()))
        .fill_null(-1)
        .to_numpy()
    )
    for word_idx in np.flatnonzero(added_idx >= 0):
        symbols[word_offsets[word_idx] : word_offsets[word_idx + 1]] = _SENTINEL
        symbols[word_offsets[word_idx]] = added_tokens[words[word_idx].as_py().decode()]
    merge_symbols(symbols, merges)
    token_positions = np.flatnonzero(symbols != _SENTINEL)
    byte_offsets = _TOKEN_ID_DTYPE.itemsize * token_positions.searchsorted(word_offsets)
    return blocks.to_binary_array(
        symbols[token_positions].astype(_TOKEN_ID_DTYPE), byte_offsets
    )


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the ``values`` between each two consecutive ``offsets`` into one binary value."""
    byte_offsets = blocks.sizes_to_offsets(blocks.value_lengths(values))[offsets]
    return blocks.to_binary_array(blocks.concat_bytes(values), byte_offsets)


def _byte_to_unicode_table() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


def _read_tokenizer(path: str | Path) -> tuple[dict, dict[str, int]]:
    """Load the model and added tokens from a tokenizer file, rejecting unsupported options."""
    tokenizer = json.loads(Path(path).read_text("utf-8"))
    model = tokenizer["model"]
    added_tokens = tokenizer["added_tokens"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return model, {token["content"]: token["id"] for token in added_tokens}


def _build_merge_table(model: dict) -> np.ndarray:
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
    ).reshape(-1, 3)
    ranks = np.arange(len(merges))
    rank_by_token = np.full(max(vocab.values()) + 1, -1)
    np.maximum.at(rank_by_token, merges[:, 2], ranks)
    if (rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError("every merge must come after those that make its two parts")
    return merges


def encode_texts(
    docs: DataFrame, tokenizer_path: str | Path, packed: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of each row, adding ``token_ids`` and ``n_tokens`` columns.

    ``token_ids`` is an integer array or, if ``packed``, a binary value of little-endian uint32s.
    Special tokens are never inserted, but any that appear literally in the text map to their ids.
    Null or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Duplicate rows are
    preserved, empty input gives empty output, and existing columns of the same name are replaced.
    """
    model, added_tokens = _read_tokenizer(tokenizer_path)
    byte_ids = np.array(
        [model["vocab"][char] for char in _byte_to_unicode_table()], np.int32
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (character_kinds(), _build_merge_table(model))
    )

    def encode_batch(texts: pa.Array):
        char_kinds, merges = broadcast_tables.value
        words, text_offsets = pretokenize(
            blocks.to_python_strings(texts), char_kinds, added_tokens
        )
        words = words.dictionary_encode()
        encoded_words = _encode_words(words.dictionary, byte_ids, merges, added_tokens)
        ids = _concat_by_offsets(encoded_words.take(words.indices), text_offsets)
        counts = blocks.value_lengths(ids).astype(np.int64) // _TOKEN_ID_DTYPE.itemsize
        if not packed:
            flat_ids = blocks.concat_bytes(ids).view(_TOKEN_ID_DTYPE).astype(np.int32)
            ids = pa.ListArray.from_arrays(blocks.sizes_to_offsets(counts), flat_ids)
        return ids, counts

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    return blocks.with_computed_columns(docs, "text", output_schema, encode_batch)


def decode_tokens(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode ``token_ids`` (packed or unpacked) into a ``decoded`` text column.

    Special tokens are preserved. Null and unknown ids are skipped, a null list decodes to an empty
    string, and invalid UTF-8 becomes U+FFFD. An existing ``decoded`` column is replaced.
    """
    model, added_tokens = _read_tokenizer(tokenizer_path)
    char_to_byte = {char: byte for byte, char in enumerate(_byte_to_unicode_table())}
    id_to_bytes = {
        i: bytes(map(char_to_byte.get, s))
        for s, i in model["vocab"].items()
        if s not in added_tokens
    }
    id_to_bytes |= {i: content.encode() for content, i in added_tokens.items()}
    unknown_id = max(id_to_bytes) + 1
    vocab = pa.array([id_to_bytes.get(i, b"") for i in range(unknown_id + 1)])
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocab)
    packed = df.select("token_ids").dtypes[0][1] == "binary"

    def decode_batch(token_ids: pa.Array):
        counts = blocks.value_lengths(token_ids)
        if packed:
            ids = blocks.concat_bytes(token_ids).view(_TOKEN_ID_DTYPE)
            counts = counts // _TOKEN_ID_DTYPE.itemsize
        else:
            ids = token_ids.flatten().fill_null(unknown_id).to_numpy().astype(np.uint64)
        token_bytes = broadcast_vocab.value.take(np.minimum(ids, unknown_id))
        texts = _concat_by_offsets(token_bytes, blocks.sizes_to_offsets(counts))
        return [pa.array(blocks.to_python_strings(texts))]

    return blocks.with_computed_columns(df, "token_ids", "decoded string", decode_batch)
