"""Word shingling for a batch of texts: hashes for signatures and exact counts for verification.

Texts are lowercased and split on whitespace. A text shorter than the shingle width produces a
single shingle containing all its words, and a text with no words produces no shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    run_start_mask,
    to_byte_buffers,
    lengths_to_offsets,
    element_row_indices,
    ranges,
    find_runs,
    mix64,
    make_span_hasher,
)

# Shingles above this document frequency are counted by matrix multiplication, in column batches.
_MAX_RARE_DOC_FREQUENCY = 4
_COLUMN_BATCH_SIZE = 4096


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per shingle and the shingle count per text, including duplicates."""
    words, lengths = _split_words(texts)
    data, offsets = to_byte_buffers(words)
    word_hashes = mix64(
        make_span_hasher(data + np.uint16(1))(offsets[:-1], offsets[1:])
    )
    padded, starts, counts = _pad_words(word_hashes, lengths, width)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[position : position + len(hashes)]
    return mix64(hashes[starts]), counts


def jaccard_matrix(texts: pa.Array, width: int) -> np.ndarray:
    """Return exact pairwise Jaccard similarities for a bounded batch of texts.

    Every text must contain at least one word.
    """
    shingle_ids, doc_indices = _build_postings(*_shingle_ids(texts, width))
    sizes = np.bincount(doc_indices, minlength=len(texts))
    shared = _count_shared_shingles(shingle_ids, doc_indices, len(texts))
    np.fill_diagonal(shared, sizes)
    return shared / (sizes[:, None] + sizes - shared)


def compute_consensus(
    texts: pa.Array, width: int, quorum: float
) -> tuple[int, np.ndarray]:
    """Return a hash of the consensus shingle set and each text's exact Jaccard similarity to it.

    The consensus set contains the shingles found in at least a ``quorum`` fraction of the texts.
    Identical sets have the same hash across batches.
    """
    raw_ids, counts = _shingle_ids(texts, width)
    shingle_ids, doc_indices = _build_postings(raw_ids, counts)
    in_consensus = np.bincount(shingle_ids) >= quorum * len(texts)
    shared = np.bincount(doc_indices, in_consensus[shingle_ids])
    hashes = np.empty(len(in_consensus), np.int64)
    hashes[raw_ids] = shingle_hashes(texts, width)[0].view(np.int64)
    return int(hashes[in_consensus].sum()), shared / (
        np.bincount(doc_indices) + in_consensus.sum() - shared
    )


def _shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_hashes``, but return collision-free, zero-based IDs instead of hashes."""
    words, lengths = _split_words(texts)
    padded, starts, counts = _pad_words(_dictionary_encode(words) + 1, lengths, width)
    word_ids = padded[starts[:, None] + np.arange(width)].ravel()
    return (
        _dictionary_encode(binary_array(word_ids, np.arange(len(starts) + 1) * width)),
        counts,
    )


def _build_postings(
    shingle_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle ID, document index) pairs, sorted by shingle ID."""
    postings = np.sort(
        shingle_ids.astype(np.int64) * len(counts) + element_row_indices(counts)
    )
    return np.divmod(postings[run_start_mask(postings)], len(counts))


def _count_shared_shingles(
    shingle_ids: np.ndarray, doc_indices: np.ndarray, num_docs: int
) -> np.ndarray:
    run_starts, doc_freqs = find_runs(shingle_ids)
    run_start = np.repeat(run_starts, doc_freqs)
    doc_freq = np.repeat(doc_freqs, doc_freqs)
    is_rare = (doc_freq > 1) & (doc_freq <= _MAX_RARE_DOC_FREQUENCY)
    pairs = (
        np.repeat(doc_indices[is_rare], doc_freq[is_rare]) * num_docs
        + doc_indices[ranges(run_start[is_rare], doc_freq[is_rare])]
    )
    shared = (
        np.bincount(pairs, minlength=num_docs**2)
        .reshape(num_docs, num_docs)
        .astype(float)
    )

    doc_indices = doc_indices[doc_freq > _MAX_RARE_DOC_FREQUENCY]
    col_indices = element_row_indices(doc_freqs[doc_freqs > _MAX_RARE_DOC_FREQUENCY])
    for start, length in zip(*find_runs(col_indices // _COLUMN_BATCH_SIZE)):
        batch_cols = col_indices[start : start + length] - col_indices[start]
        incidence = np.zeros((num_docs, batch_cols[-1] + 1), np.float32)
        incidence[doc_indices[start : start + length], batch_cols] = 1
        shared += incidence @ incidence.T
    return shared


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    non_empty = pc.binary_length(words.flatten()).to_numpy() > 0
    doc_indices = element_row_indices(words.value_lengths().to_numpy())[non_empty]
    return words.flatten().filter(non_empty), np.bincount(
        doc_indices, minlength=len(texts)
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy()


def _pad_words(
    words: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad each text; return the padded words, shingle offsets and shingle count per text."""
    offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(offsets[-1], words.dtype)
    padded[ranges(offsets[:-1], lengths)] = words
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return padded, ranges(offsets[:-1], counts), counts
