"""Text normalization and tokenization shared by both models, and Huffman coding of bytes."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import SPACE, to_byte_buffers, lengths_to_offsets

# Sentinel byte that terminates a text. It never occurs in valid UTF-8.
END_OF_TEXT = 0xFF

_WHITE_SPACE = b"\t\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE)).lower()


def tokenize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the normalized bytes, the text offsets and the token offsets.

    A token is either a word, with A-Z lowercased and one trailing space, or ``END_OF_TEXT``.
    """
    suffix, separator = (
        pa.scalar(raw, pa.large_binary()) for raw in (bytes([SPACE, END_OF_TEXT]), b"")
    )
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), suffix, separator
    )
    data = np.frombuffer(
        to_byte_buffers(terminated_texts)[0].tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    is_space = data == SPACE
    data = data[~(is_space & np.roll(is_space | (data == END_OF_TEXT), 1))]
    token_ends = np.flatnonzero((data == SPACE) | (data == END_OF_TEXT))
    text_ends = token_ends[data[token_ends] == END_OF_TEXT]
    return data, np.append(0, text_ends + 1), np.append(0, token_ends + 1)


def count_symbols(texts: pa.Array) -> np.ndarray:
    """Count bytes after normalizing case and whitespace, with one ``END_OF_TEXT`` per text."""
    counts = np.zeros(256, np.int64)
    np.add.at(
        counts,
        list(_NORMALIZATION_TABLE),
        np.bincount(to_byte_buffers(texts)[0], minlength=256),
    )
    counts[END_OF_TEXT] = len(texts)
    return counts


@dataclass(frozen=True)
class HuffmanCode:
    """Huffman code over bytes. Short codes for frequent bytes halve the cost of prediction.

    Byte b is encoded as ``lengths[b]`` binary decisions starting at offset ``firsts[b]``. For each
    decision, ``nodes`` holds the tree node (numbered from the root in descending frequency) and
    ``bits`` holds the branch taken.
    """

    firsts: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> HuffmanCode:
        subtrees = sorted((int(count) + 1, [byte]) for byte, count in enumerate(counts))
        paths = [[] for _ in counts]
        while len(subtrees) > 1:
            children = heapq.heappop(subtrees), heapq.heappop(subtrees)
            for bit, (_, leaves) in enumerate(children):
                for byte in leaves:
                    paths[byte].append((len(subtrees), bit))
            heapq.heappush(
                subtrees,
                (children[0][0] + children[1][0], children[0][1] + children[1][1]),
            )
        lengths = np.array([len(path) for path in paths])
        nodes, bits = np.array([step for path in paths for step in reversed(path)]).T
        return cls(
            lengths_to_offsets(lengths)[:-1], lengths, nodes.copy(), bits.astype(bool)
        )

    def spell(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode ``symbols``, returning the symbol index, node and bit of each binary decision."""
        offsets = lengths_to_offsets(self.lengths.take(symbols))
        symbol_indices = np.bincount(offsets[1:-1], minlength=offsets[-1]).cumsum()
        code_indices = (self.firsts.take(symbols) - offsets[:-1]).take(
            symbol_indices
        ) + np.arange(len(symbol_indices))
        return (
            symbol_indices,
            self.nodes.take(code_indices),
            self.bits.take(code_indices),
        )
