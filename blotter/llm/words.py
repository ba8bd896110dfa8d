"""Vectorized tokenization and word hashing on the byte buffers of Arrow string columns."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from blotter.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix_hash,
    lengths_to_offsets,
    portions,
    concat_ranges,
    reduce_rows,
    to_binary,
    to_lists,
)

# Limit the batch size because intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 1 << 19
# Per-row overhead, which also limits the row count in batches of short texts.
ROW_BYTES = 128

BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Bases for the polynomial hash of word sequences. They are odd, so their powers are invertible.
SEQUENCE_BASES = (0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4B)

# Unicode character name prefixes for scripts that do not separate words with spaces.
IDEOGRAPHIC_SCRIPTS = ("CJK ", "IDEOGRAPHIC ", "YI ")
PHONETIC_SCRIPTS = (
    *(
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "THAI ",
        "LAO ",
        "KHMER",
    ),
    *("MYANMAR", "TAI ", "NEW TAI ", "JAVANESE", "BALINESE"),
)
LETTER, SEPARATOR, MARK, IDEOGRAPH, SOUND = range(5)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID."""
    return docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including per-row overhead, for sizing shuffles."""
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    return docs.agg(F.sum(row_size)).first()[0] or 0


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each holds about ``limit`` bytes of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[rows] for rows in portions(sizes + ROW_BYTES, limit))


def lowercase_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    texts = texts.cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        decoded = (
            raw.decode(errors="replace") for raw in texts.view(pa.binary()).to_pylist()
        )
        texts = pa.array(decoded, pa.string())
    return pc.utf8_lower(texts)


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in ``data``, grouped by source text through ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace (space and U+0009 to U+000D). Nulls yield no words."""
        data, text_offsets = _to_terminated_bytes(texts)
        return cls._runs(data, text_offsets, (data != 0x20) & (data - 0x09 > 4))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase runs of ASCII letters, digits and non-ASCII characters."""
        data, text_offsets = _to_terminated_bytes(lowercase_texts(texts))
        return cls._runs(data, text_offsets, _is_alphanumeric(data))

    @classmethod
    def in_any_script(cls, texts: pa.Array) -> Words:
        """Tokenize like ``alphanumeric``, also splitting on non-ASCII punctuation and spaces.

        In scripts without spaces, each character and its combining marks form one word.
        """
        data, text_offsets = _to_terminated_bytes(lowercase_texts(texts))
        in_word = _is_alphanumeric(data)
        is_boundary = np.zeros(len(data), bool)
        positions, sizes, classes = _find_multibyte_characters(data)
        in_word[
            concat_ranges(positions[classes == SEPARATOR], sizes[classes == SEPARATOR])
        ] = False
        standalone = (classes == IDEOGRAPH) | (classes == SOUND)
        if not standalone.any():
            return cls._runs(data, text_offsets, in_word)
        is_boundary[positions[standalone]] = is_boundary[
            positions[standalone] + sizes[standalone]
        ] = True
        is_boundary[positions[classes == MARK]] = False
        prev_in_word = np.append(False, in_word[:-1])
        starts = np.flatnonzero(in_word & (is_boundary | ~prev_in_word))
        ends = np.flatnonzero(prev_in_word & (is_boundary | ~in_word))
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> Words:
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def characters(self) -> np.ndarray:
        """Count the characters in the words of each text."""
        char_offsets = lengths_to_offsets(self.data & 0xC0 != 0x80)
        return reduce_rows(
            char_offsets[self.ends] - char_offsets[self.starts], self.offsets
        )

    def sounds(self) -> np.ndarray:
        """Count the words in each text that start with a ``PHONETIC_SCRIPTS`` character."""
        positions, _, classes = _find_multibyte_characters(self.data)
        return reduce_rows(
            np.isin(self.starts, positions[classes == SOUND]).astype(np.int64),
            self.offsets,
        )

    def stems(self, length: int) -> Words:
        """Return the ``length``-byte prefix of each word longer than ``length`` bytes."""
        long_indices = np.flatnonzero(self.ends - self.starts > length)
        starts = self.starts[long_indices]
        return Words(
            self.data,
            starts,
            starts + length,
            np.searchsorted(long_indices, self.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        heads = uint64_windows[self.starts] & BYTE_PREFIX_MASKS.take(
            lengths, mode="clip"
        )
        hashes = mix_hash(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) >> 3
        word_indices = np.repeat(long_indices, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tails = uint64_windows[self.starts[word_indices] + tail_offsets]
        tails &= BYTE_PREFIX_MASKS.take(
            lengths[word_indices] - tail_offsets, mode="clip"
        )
        hashes[long_indices] += reduce_rows(
            mix_hash(tails ^ mix_hash(tail_offsets)), lengths_to_offsets(tail_counts)
        )
        return hashes

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Extract the span from each ``first`` to each ``last`` word. Spans must be in text order."""
        boundaries = np.append(
            np.column_stack([self.starts[first], self.ends[last]]), len(self.data)
        )
        return (
            to_binary(self.data, boundaries)
            .take(np.arange(0, len(boundaries) - 1, 2))
            .view(pa.string())
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` with single spaces, giving one string per text."""
        indices = np.flatnonzero(mask)
        word_lists = to_lists(
            self.passages(indices, indices), np.searchsorted(indices, self.offsets)
        )
        return pc.binary_join(word_lists, " ")


def sequence_hashes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: int = SEQUENCE_BASES[0],
) -> np.ndarray:
    """Compute a rolling hash of each word sequence, at a cost independent of its length."""
    powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
    inverses = np.cumprod(np.full(len(word_hashes), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    return mix_hash(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 0x7F)


def _find_multibyte_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, byte length and class of each non-ASCII character in valid UTF-8."""
    positions = np.flatnonzero(data >= 0xC0)
    code_points = np.frombuffer(
        data[data > 0x7F].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse_indices = np.unique(code_points, return_inverse=True)
    classes = np.array(
        [_classify_character(chr(code)) for code in distinct.tolist()], np.uint8
    )
    return (
        positions,
        2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        classes[inverse_indices],
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    name = unicodedata.name(character, "")
    if category[0] in "PZ" or name == "ZERO WIDTH SPACE":
        return SEPARATOR
    if category[0] == "M":
        return MARK
    if name.startswith(IDEOGRAPHIC_SCRIPTS):
        return IDEOGRAPH
    return SOUND if name.startswith(PHONETIC_SCRIPTS) else LETTER


def _to_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text bytes and offsets, appending a newline to each text so no word spans two."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    return from_binary(terminated, np.uint8)
