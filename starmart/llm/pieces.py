"""Tokenization and detokenization with a SentencePiece BPE vocabulary.

A priority queue holds every adjacent symbol pair that forms a piece, ordered by descending score
and then by position. Each merge of the top pair pushes up to two new pairs, and merging continues
until the queue is empty.

A merge cannot join two characters that are never adjacent in any piece. Splitting texts at these
boundaries gives short, frequently repeated segments, so each task merges a distinct segment once
and caches the result. The ``sentencepiece`` library provides the vocabulary and normalisation, and
is used to validate each batch.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col

from starmart.llm.arrays import (
    binary_array,
    to_code_points,
    to_byte_buffers,
    list_array,
    lengths_to_offsets,
    slices_by_weight,
)
from starmart.llm.batches import CHUNK_BYTES, Columns, map_tasks, make_text_udf
from starmart.llm.frames import column, id_column, text_column

WORD_START = "▁"

# A task clears its segment cache once it exceeds this many entries.
SEGMENT_CACHE_SIZE = 500_000

# Protobuf fields appended to a serialized model to override two normalizer_spec settings:
# add_dummy_prefix = false and remove_extra_whitespaces = false.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"

# surrogateescape decodes each invalid UTF-8 byte to a lone surrogate; map each one to U+FFFD.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class VocabularyMismatchError(ValueError):
    """Raised when token IDs or text differ from ``sentencepiece``, e.g. for a non-BPE model."""


def encode_texts(
    docs: DataFrame,
    model_file: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    check_all: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``key``, token ``ids`` (no BOS or EOS) and ``decoded`` text.

    Every distinct segment and one full text per batch are validated against ``sentencepiece``;
    ``check_all`` validates every full text. A mismatch raises ``VocabularyMismatchError``. Null and
    empty texts produce no tokens. Texts are never truncated, each input row produces one output
    row, and other columns are ignored. ``model_file`` is read on the driver and sent to executors.
    """
    codec = PieceCodec(Path(model_file).read_bytes())

    def round_trip(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        decoded = codec.decode(ids)
        check_slice = slice(None if check_all else 1)
        codec.check(texts[check_slice], ids[check_slice], decoded[check_slice])
        return {"ids": ids, "decoded": decoded}

    encode_udf = make_text_udf(round_trip, "ids array<int>, decoded string")
    encoded_df = docs.select(
        column(key).alias("key"), encode_udf(text_column(text)).alias("tokens")
    )
    return encoded_df.select(col("key").alias(key), "tokens.*")


def decode_ids(
    rows: DataFrame, model_file: str, *, key: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """Decode each row's token IDs, returning ``key`` and ``text``.

    Null arrays are treated as empty and null IDs are skipped. Out-of-vocabulary IDs decode as the
    unknown piece. Each byte piece that is invalid UTF-8 decodes to U+FFFD.
    """
    codec = PieceCodec(Path(model_file).read_bytes())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slices_by_weight(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES
            ):
                yield {
                    "id": batch["id"][chunk],
                    "text": codec.decode(batch["ids"][chunk]),
                }

    non_null_ids = coalesce(array_compact(column(ids)), F.array()).cast("array<bigint>")
    input_df = rows.select(id_column(key), non_null_ids.alias("ids"))
    decoded_df = map_tasks(input_df, decode_batches, "id bigint, text string")
    return decoded_df.toDF(key, "text")


def merge_symbols(segment: str, ranks: Mapping[str, int]) -> list[str]:
    """Apply BPE merges to a segment and return its pieces. ``ranks`` is by descending score."""
    symbols = list(segment)
    prev_start = list(range(-1, len(segment)))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(len(segment) - 1)
        if (pair := segment[start : start + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = start + len(symbols[start])
        # Skip stale pairs, where either symbol has been merged since the pair was pushed.
        if not start < middle < end or middle + len(symbols[middle]) != end:
            continue
        piece = symbols[start] = segment[start:end]
        symbols[middle], prev_start[end] = "", start
        if start and (pair := segment[prev_start[start] : end]) in ranks:
            heapq.heappush(heap, (ranks[pair], prev_start[start], end))
        if end < len(segment) and (pair := piece + symbols[end]) in ranks:
            heapq.heappush(heap, (ranks[pair], start, start + len(pair)))
    return [symbol for symbol in symbols if symbol]


class PieceCodec:
    """BPE encoder and decoder for Arrow arrays.

    Only the model bytes are serialized to executors; each task builds its lookup tables lazily.
    """

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._merged: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._library.normalize(text) if text else "" for text in texts.to_pylist()
        ]
        segments, segment_offsets = self._segments(normalized)
        dict_array = pc.dictionary_encode(segments)
        packed = pa.array(
            self._packed_ids(dict_array.dictionary.to_pylist()), pa.large_binary()
        )
        data, offsets = to_byte_buffers(packed.take(dict_array.indices))
        return list_array(data.view(np.int32), offsets[segment_offsets] // 4)

    def decode(self, ids: pa.Array) -> list[str]:
        vocab_size = self._library.get_piece_size()
        flat_ids = ids.flatten().to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, self._library.unk_id()
        )
        row_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        # Strip the dummy prefix space added during encoding from the first non-control piece.
        non_control = np.append(
            np.flatnonzero(~self._is_control[flat_ids]), len(flat_ids)
        )
        first_piece = non_control[np.searchsorted(non_control, row_offsets[:-1])]
        flat_ids[first_piece[first_piece < row_offsets[1:]]] += vocab_size
        data, offsets = to_byte_buffers(self._surfaces.take(flat_ids))
        return [
            _decode_utf8(raw)
            for raw in binary_array(data, offsets[row_offsets]).to_pylist()
        ]

    def check(self, texts: pa.Array, ids: pa.Array, decoded: list[str]) -> None:
        """Raise if the token IDs or decoded texts differ from the ``sentencepiece`` output."""
        expected = self._library.encode(texts.to_pylist(), num_threads=1)
        if ids.to_pylist() != expected or decoded != [
            self._library.decode(x) for x in expected
        ]:
            raise VocabularyMismatchError(
                "the sentencepiece library treats a text differently"
            )

    def _segments(self, normalized: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments; return them and the index of each text's first segment."""
        joined = "".join(normalized)
        text_starts = lengths_to_offsets([len(text) for text in normalized])
        char_id_lookup, can_merge = self._neighbours
        char_ids = char_id_lookup.take(to_code_points(joined), mode="clip")
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~can_merge.take(
            char_ids[:-1] * len(can_merge) + char_ids[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        data = np.frombuffer(f"{joined} ".encode(), np.uint8)
        character_starts = np.flatnonzero((data & 0xC0) != 0x80)
        segments = binary_array(data, character_starts[boundaries]).view(
            pa.large_string()
        )
        return segments, np.searchsorted(boundaries, text_starts)

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        if len(self._merged) > SEGMENT_CACHE_SIZE:
            self._merged.clear()
        uncached = [segment for segment in segments if segment not in self._merged]
        token_ids = [
            self._ids_of(merge_symbols(segment, self._ranks)) for segment in uncached
        ]
        if uncached and token_ids != self._bare_library.encode(uncached, num_threads=1):
            raise VocabularyMismatchError(
                "the sentencepiece library merges a segment differently"
            )
        self._merged.update(
            zip(uncached, (array("i", ids).tobytes() for ids in token_ids))
        )
        return [self._merged[segment] for segment in segments]

    def _ids_of(self, symbols: list[str]) -> list[int]:
        """Map symbols to token IDs, using byte fallback for out-of-vocabulary characters."""
        ids, vocab = [], self._piece_ids
        for symbol in symbols:
            if symbol in vocab:
                ids.append(vocab[symbol])
            else:
                ids += self._library.piece_to_id(
                    [f"<0x{byte:02X}>" for byte in symbol.encode()]
                )
        return ids

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _bare_library(self) -> sentencepiece.SentencePieceProcessor:
        """Processor with no dummy prefix or whitespace trimming, for encoding mid-text segments."""
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._model + _PRESERVE_WHITESPACE_SPEC
        )

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        """Piece-to-ID mapping for merges, excluding control, byte and unknown pieces."""
        processor = self._library
        ids = list(range(self._library.get_piece_size()))
        is_special = (
            self._is_control | processor.is_byte(ids) | processor.is_unknown(ids)
        )
        return {
            piece: id_
            for id_, piece in enumerate(processor.id_to_piece(ids))
            if not is_special[id_]
        }

    @cached_property
    def _is_control(self) -> np.ndarray:
        return np.array(
            self._library.is_control(list(range(self._library.get_piece_size())))
        )

    @cached_property
    def _ranks(self) -> dict[str, int]:
        scores = np.array(self._library.get_score(list(self._piece_ids.values())))
        return dict(
            zip(self._piece_ids, np.unique(-scores, return_inverse=True)[1].tolist())
        )

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Dense character IDs by code point, and a matrix of the ID pairs adjacent in any piece."""
        bigrams = {
            piece[i : i + 2] for piece in self._piece_ids for i in range(len(piece) - 1)
        }
        code_points, inverse = np.unique(
            to_code_points("".join(bigrams)), return_inverse=True
        )
        char_id_lookup = np.zeros(code_points.max(initial=0) + 2, np.intp)
        char_id_lookup[code_points] = np.arange(1, len(code_points) + 1)
        can_merge = np.zeros((len(code_points) + 1,) * 2, bool)
        can_merge[inverse[::2] + 1, inverse[1::2] + 1] = True
        return char_id_lookup, can_merge

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Decoded bytes by token ID: all mid-text forms, followed by all start-of-text forms."""
        processor = self._library
        inner_forms = []
        leading_forms = []
        prefix = WORD_START if processor.normalize("a").startswith(WORD_START) else ""
        for id_, piece in enumerate(
            processor.id_to_piece(list(range(processor.get_piece_size())))
        ):
            if piece in self._piece_ids:
                inner_forms.append(piece.replace(WORD_START, " ").encode())
                leading_forms.append(
                    piece.removeprefix(prefix).replace(WORD_START, " ").encode()
                )
            else:
                is_byte = processor.is_byte(id_)
                surface = (
                    bytes.fromhex(piece[3:5])
                    if is_byte
                    else processor.decode([id_]).encode()
                )
                inner_forms.append(surface)
                leading_forms.append(surface)
        return pa.array(inner_forms + leading_forms, pa.large_binary())


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)
