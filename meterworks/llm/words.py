"""Tokenize text batches into 64-bit word and shingle hashes directly on Arrow buffers, avoiding Python strings."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterworks.llm.arrays import sizes_to_offsets, splitmix64, concat_ranges

SPACE = ord(" ")
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ALL_BYTES = [bytes([value]) for value in range(256)]
_LOWERCASE_WHITESPACE_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
_PUNCTUATION_TO_SPACE_TABLE = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _ALL_BYTES
)
# UTF-8 (first byte, second byte or None for any, byte length) of the Latin-1, general and CJK punctuation blocks.
_MULTIBYTE_PUNCTUATION = ((0xC2, None, 2), (0xE2, 0x80, 3), (0xE3, 0x80, 3))


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts, each prefixed with a space, plus eight spaces of end padding."""

    data: np.ndarray
    bounds: np.ndarray


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. ``starts`` and ``ends`` index the buffer; ``bounds`` holds per-text word offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_batch_slices(texts: pa.Array, size: int = 2**19) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``size`` bytes to limit memory use."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    split_points = np.flatnonzero(np.diff(sizes_to_offsets(row_sizes)[:-1] // size)) + 1
    return map(slice, [0, *split_points.tolist()], [*split_points.tolist(), len(texts)])


def build_buffer(texts: pa.Array) -> TextBuffer:
    prefixed_texts = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    offsets = sizes_to_offsets(pc.binary_length(prefixed_texts).to_numpy())
    data = np.full(offsets[-1] + 8, SPACE, np.uint8)
    data[:-8] = np.frombuffer(prefixed_texts.buffers()[2], np.uint8, offsets[-1])
    return TextBuffer(data, offsets)


def _translate_buffer(buffer: TextBuffer, table: bytes) -> TextBuffer:
    return buffer._replace(
        data=np.frombuffer(bytearray(buffer.data).translate(table), np.uint8)
    )


def build_normalized_buffer(texts: pa.Array) -> TextBuffer:
    """Build a buffer of lowercased texts with punctuation and symbols replaced by spaces."""
    buffer = _translate_buffer(
        build_buffer(pc.utf8_lower(texts)), _PUNCTUATION_TO_SPACE_TABLE
    )
    for first_byte, second_byte, length in _MULTIBYTE_PUNCTUATION:
        positions = np.flatnonzero(buffer.data == first_byte)
        if second_byte is not None:
            positions = positions[buffer.data[positions + 1] == second_byte]
        buffer.data[positions[:, None] + np.arange(length)] = SPACE
    return buffer


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges eight bytes at a time."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_indices] - 1) // 8
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    remaining_bytes = (
        np.repeat(lengths[long_indices], tail_block_counts) - block_offsets
    )
    tail_blocks = (
        blocks[np.repeat(starts[long_indices], tail_block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        splitmix64(splitmix64(tail_blocks) + block_offsets.astype(np.uint64)),
        sizes_to_offsets(tail_block_counts)[:-1],
    )
    return hashes


def _tokenize_buffer(buffer: TextBuffer) -> TokenizedTexts:
    is_word_byte = buffer.data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        hash_byte_ranges(buffer.data, starts, ends - starts),
        starts,
        ends,
        starts.searchsorted(buffer.bounds),
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    return _tokenize_buffer(
        _translate_buffer(build_buffer(texts), _LOWERCASE_WHITESPACE_TABLE)
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of letters and digits."""
    return _tokenize_buffer(build_normalized_buffer(texts))


def tokenize_with_stems(
    texts: pa.Array, stem_bytes: int
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the ``tokenize_alphanumeric`` words and a hash of each ``stem_bytes`` prefix. Shorter words are their own stem."""
    buffer = build_normalized_buffer(texts)
    words = _tokenize_buffer(buffer)
    stems = words.hashes.copy()
    long_indices = np.flatnonzero(words.ends - words.starts >= stem_bytes)
    stems[long_indices] = splitmix64(
        hash_byte_ranges(
            buffer.data,
            words.starts[long_indices],
            np.full(len(long_indices), stem_bytes),
        )
    )
    return words, stems


def to_code_point_offsets(
    texts: pa.Array, rows: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert ``tokenize_alphanumeric`` byte offsets to code point offsets from the start of each given row's text."""
    buffer = build_buffer(pc.utf8_lower(texts))
    continuation_offsets = np.flatnonzero(buffer.data & 0xC0 == 0x80)
    text_starts = buffer.bounds[rows] + 1
    return (
        byte_offsets
        - text_starts
        - (
            np.searchsorted(continuation_offsets, byte_offsets)
            - np.searchsorted(continuation_offsets, text_starts)
        )
    )


def hash_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and byte length of every shingle of ``shingle_size`` words, and the per-text shingle offsets.

    A shorter text yields one shingle, and a text with no words yields none.
    """
    word_counts = np.diff(words.bounds)
    padded_offsets = sizes_to_offsets(word_counts + shingle_size)
    word_positions = concat_ranges(padded_offsets[:-1], word_counts)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_lengths = np.zeros(padded_offsets[-1] + shingle_size, np.int64)
    padded_hashes[word_positions], padded_lengths[word_positions] = (
        words.hashes,
        words.ends - words.starts,
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    byte_lengths = np.zeros(padded_offsets[-1], np.int64)
    for shift in range(shingle_size):
        hashes = hashes * _GOLDEN_RATIO_64 + padded_hashes[shift : shift - shingle_size]
        byte_lengths += padded_lengths[shift : shift - shingle_size]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingle_starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    return (
        splitmix64(hashes[shingle_starts]),
        byte_lengths[shingle_starts],
        sizes_to_offsets(shingle_counts),
    )
