"""Deduplicate long passages that appear in an earlier document, using fixed-block anchors.

1. *Index.* Split each text into non-overlapping blocks (anchors) of half the minimum repeat length.
   Any repeat fully contains an anchor of the earlier text, regardless of alignment.
2. *Probe.* Look up the block-length window at every word of every text in the anchor index.
3. *Extend.* Extend each hit to the minimum repeat length, trying every split of the extra words
   between left and right. Extensions that match one from an earlier document are merged into
   maximal spans.

Extensions are grouped by fingerprint rather than compared pairwise, so a passage shared by n
documents costs O(n), not O(n^2). The false positive probability per extension is below 1e-13.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.errors import SettingsError
from blotter.llm.arrays import (
    broadcast_row_reduction,
    from_lists,
    concat_ranges,
    offsets_to_row_indices,
    reduce_rows,
    run_offsets,
    to_lists,
)
from blotter.llm.exchange import broadcast_if_small, save_result, workspace
from blotter.llm.postings import LEADER, Postings, match_postings
from blotter.llm.rewriting import rewrite_texts
from blotter.llm.words import (
    SEQUENCE_BASES,
    Words,
    sequence_hashes,
    count_text_bytes,
    select_texts,
)

SPAN_SCHEMA = "doc_id long, starts array<int>, ends array<int>"
BYTES_PER_WORD = 6


def find_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each maximal span that repeats earlier text.

    A word is in a span if it falls in a window of ``min_words`` words that also appears in a
    document with a smaller id. Word positions are zero-based and ``end`` is exclusive. Nulls and
    duplicate ids are handled as in ``remove_repeated_spans``.
    """
    spans = _find_spans_by_document(select_texts(docs), min_words)
    return spans.selectExpr(
        "doc_id", "inline(arrays_zip(starts, ends)) AS (start, end)"
    )


def remove_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each document.

    ``text`` becomes the remaining words joined by single spaces, and ``n_words`` and ``n_removed``
    are added or replaced. Other columns pass through. Words are split on ASCII whitespace and not
    normalized. Windows are matched on the original input, and repeats within a document are kept.

    Null or blank text becomes empty, and long text is never truncated. Rows with a null id are
    dropped. Rows sharing an id count as one document: all are kept, with the same positions removed.
    """
    spans = _find_spans_by_document(select_texts(docs), min_words)
    return rewrite_texts(
        docs, spans, _remove_spans, "text string, n_words long, n_removed long"
    )


def _find_spans_by_document(texts: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise SettingsError("a repeat has at least one word")
    block = (min_words + 1) // 2
    estimated_words = count_text_bytes(texts) // BYTES_PER_WORD
    with workspace(texts.sparkSession) as save:
        # A window's first anchor starts less than one block after the start of the window.
        hits = match_postings(
            texts,
            estimated_words,
            post=partial(_build_rolling_postings, block=block),
            choose=partial(_select_anchor_hits, block=block),
            summarize=partial(_merge_spans, before=block - 1, after=1),
            schema=SPAN_SCHEMA,
        )
        spans = match_postings(
            texts.join(broadcast_if_small(save(hits)), "doc_id"),
            estimated_words,
            post=partial(_extend_hits, length=min_words),
            choose=_is_after_first_document,
            summarize=partial(_merge_spans, before=0, after=min_words),
            schema=SPAN_SCHEMA,
            check_type=np.uint64,
        )
        return save_result(spans)


def _build_rolling_postings(batch: pa.RecordBatch, block: int) -> Postings:
    """Build a probe at every word position. Probes at multiples of ``block`` are also anchors."""
    words = Words.between_spaces(batch["text"])
    counts = np.maximum(words.counts - block + 1, 0)
    keys = sequence_hashes(
        words.hashes(), concat_ranges(words.offsets[:-1], counts), block
    )
    return Postings(
        keys,
        keys,
        np.repeat(batch["doc_id"].to_numpy(), counts),
        concat_ranges(0, counts),
    )


def _select_anchor_hits(
    records: np.ndarray, runs: np.ndarray, block: int
) -> np.ndarray:
    """Return a mask of the anchors matched by a probe from another document, and of those probes.

    A leader posting represents followers in other documents, any of which may be an anchor.
    """
    docs = records["doc"]
    has_anchor = reduce_rows(records["place"] % block == 0, runs, np.logical_or)
    has_multiple_docs = reduce_rows(docs, runs, np.minimum) < reduce_rows(
        docs, runs, np.maximum
    )
    has_leader = reduce_rows(records["role"] == LEADER, runs, np.logical_or)
    return np.repeat(has_anchor & has_multiple_docs | has_leader, np.diff(runs))


def _extend_hits(batch: pa.RecordBatch, length: int) -> Postings:
    """Build postings for the ``length``-word windows that extend a hit and fit within the text."""
    words = Words.between_spaces(batch["text"])
    rows, positions = _positions_in_spans(
        batch, np.maximum(words.counts - length + 1, 0)
    )
    hashes = words.hashes()
    starts = words.offsets[rows] + positions
    keys, check_hashes = (
        sequence_hashes(hashes, starts, length, base) for base in SEQUENCE_BASES
    )
    return Postings(keys, check_hashes, batch["doc_id"].to_numpy()[rows], positions)


def _is_after_first_document(records: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return records["doc"] > broadcast_row_reduction(np.minimum, records["doc"], runs)


def _merge_spans(
    docs: np.ndarray, places: np.ndarray, before: int, after: int
) -> pa.RecordBatch:
    """Expand each position to a span, then merge overlapping or adjacent spans per document."""
    group_ids = np.cumsum(np.diff(places, prepend=places[:1]) > before + after)
    span_offsets = run_offsets(docs, group_ids)
    span_doc_ids = docs[span_offsets[:-1]]
    doc_offsets = run_offsets(span_doc_ids)
    return pa.record_batch(
        {
            "doc_id": span_doc_ids[doc_offsets[:-1]],
            "starts": to_lists(places[span_offsets[:-1]] - before, doc_offsets),
            "ends": to_lists(places[span_offsets[1:] - 1] + after, doc_offsets),
        }
    )


def _positions_in_spans(
    batch: pa.RecordBatch, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into row indices and word positions, clipped to ``[0, limit)`` for each row."""
    (starts, offsets), (ends, _) = from_lists(batch["starts"]), from_lists(
        batch["ends"]
    )
    rows = offsets_to_row_indices(offsets)
    starts = np.clip(starts, 0, limits[rows])
    ends = np.clip(ends, 0, limits[rows])
    return np.repeat(rows, ends - starts), concat_ranges(starts, ends - starts)


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words.between_spaces(batch["text"])
    rows, positions = _positions_in_spans(batch, words.counts)
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[words.offsets[rows] + positions] = False
    n_removed = np.bincount(rows, minlength=len(batch))
    return {
        "text": words.joined(keep_mask),
        "n_words": words.counts,
        "n_removed": n_removed,
    }
