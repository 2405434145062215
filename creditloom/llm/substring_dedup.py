"""Substring deduplication: remove lines and passages that occur earlier in the corpus.

Texts are split into units, which are normalized, hashed and grouped by digest across the corpus.
Every occurrence after the first is a duplicate. Only digests and positions are grouped; the text
is shuffled once, to join it with the positions of its duplicates.

Every line is a unit. A passage pasted into the middle of a line changes that line's digest, so
overlapping word windows are units too. Windows are sampled by content (mod-minimizers,
Groot Koerkamp and Pibiri, 2024), so all copies of a passage yield the same windows.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from creditloom.llm.tables import (
    IDENTITY_COLUMNS,
    identity_columns,
    unwrap_row,
    wrap_row,
)
from creditloom.llm.words import is_white_space, window_hashes, word_hashes
from creditloom.llm.workers import ship_library, slices
from creditloom.workspace import materialize

# Maximum words between window starts. A smaller stride is more precise but shuffles more data.
STRIDE = 10

# Size limit of the per-task digest cache, and the occurrences within one slice needed to be cached.
_MAX_CACHED_DIGESTS = 2**17
_FREQUENT_DIGEST_THRESHOLD = 4

_DIGEST_COLUMNS = ["digest_head", "digest_tail"]
_ORDER_COLUMNS = [*IDENTITY_COLUMNS, "first_word"]

# A unit's position is packed into one integer: first_word * _POSITION_MULTIPLIER + n_words.
_POSITION_MULTIPLIER = 2**32

_UNITS_SCHEMA = pa.schema(
    {
        "digest_head": pa.int64(),
        "digest_tail": pa.int32(),
        "doc_rank": pa.int64(),
        "doc_version": pa.int64(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
        "is_repeat": pa.bool_(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUPED_TEXT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})


def remove_repeats(
    documents: DataFrame,
    min_words: int = 20,
    passage_words: int = 50,
    min_documents: int = 5,
) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``removed`` and ``removed_chars``.

    Matching ignores case, Unicode compatibility form and whitespace between words. Occurrences are
    ordered by ``doc_id`` and then by position, so duplicates within one text are detected too.
    Lines of any length are matched in full. Passages of at least ``passage_words`` words are
    matched at any offset, missing fewer than ``STRIDE`` words at each end that falls mid-line.

    Adjacent or overlapping duplicates are merged into one span. A span is removed if it has at
    least ``min_words`` words, or if one of its lines or windows occurs in at least
    ``min_documents`` documents (an exact count across the corpus). Spans that are both rare and
    short are kept, because unrelated texts share a few words by chance. Setting either threshold
    to 1 removes every duplicate line. ``removed`` holds the ``start`` and ``end`` of each removed
    span as code point offsets into the original text, which is otherwise unchanged.

    Null and empty texts are preserved, and long texts are searched without truncation. Each input
    row produces one output row. Rows with the same id and text count as one document and get the
    same result; see ``tables.identity_columns`` for how other ties are broken. Other columns pass
    through unless they share a name with an output column.
    """
    if passage_words < 2 * STRIDE:
        raise ValueError(f"passage_words must be at least {2 * STRIDE}.")
    ship_library(documents.sparkSession)
    texts_df = documents.where(F.isnotnull("text")).select(
        *identity_columns(), F.col("text").alias("text")
    )
    units_df = texts_df.mapInArrow(
        partial(_extract_units, passage_words), from_arrow_schema(_UNITS_SCHEMA)
    )
    packed_position = F.col("first_word").cast("bigint") * _POSITION_MULTIPLIER + F.col(
        "n_words"
    )
    sorted_positions = F.sort_array(F.collect_set(packed_position)).alias("places")
    common_starts = F.collect_set(F.when(F.col("is_common"), F.col("first_word")))
    duplicates_df = _find_duplicates(units_df, min_words, min_documents)
    duplicates_df = duplicates_df.groupBy(*IDENTITY_COLUMNS).agg(
        sorted_positions, common_starts.alias("common_starts")
    )

    @F.arrow_udf(from_arrow_type(_DEDUPED_TEXT_TYPE))
    def deduplicate_texts(
        texts: pa.Array, position_lists: pa.Array, common_start_lists: pa.Array
    ) -> pa.Array:
        results = []
        for text, positions, starts in zip(texts, position_lists, common_start_lists):
            spans = []
            if positions.is_valid:
                spans = _merge_spans(
                    positions.values.to_numpy(), starts.values.to_numpy(), min_words
                )
            results.append(_remove_spans(text.as_py(), spans) if spans else (None, []))
        return pa.array(results, _DEDUPED_TEXT_TYPE)

    # Materialize first so Spark can split a skewed join when one row has many duplicates.
    df = documents.select(*identity_columns(), wrap_row())
    df = df.join(materialize(duplicates_df, "repeats"), IDENTITY_COLUMNS, "left")
    affected_text = F.when(F.isnotnull("places"), F.col("row.text"))
    dedup_expr = deduplicate_texts.asNondeterministic()(
        affected_text, "places", "common_starts"
    )
    df = df.withColumn("cut", dedup_expr)
    deduped = F.col("cut")
    span_lengths = F.transform(
        deduped["removed"], lambda span: span["end"] - span["start"]
    )
    output_columns = {
        "text": F.coalesce(deduped["text"], "row.text"),
        "removed": deduped["removed"],
        "removed_chars": F.aggregate(
            span_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ),
    }
    return unwrap_row(df.withColumns(output_columns), list(output_columns))


def _find_duplicates(
    units_df: DataFrame, min_words: int, min_documents: int
) -> DataFrame:
    """Return duplicate units, setting ``is_common`` on short ones that reach ``min_documents``."""
    is_short = F.col("n_words") < min_words
    units_df = materialize(
        _flag_duplicates(units_df).where(F.col("is_repeat") | is_short), "units"
    )
    doc_counts_df = (
        units_df.where(is_short)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.count_distinct(*IDENTITY_COLUMNS).alias("n"))
    )
    common_df = doc_counts_df.where(F.col("n") >= min_documents).select(
        *_DIGEST_COLUMNS
    )
    # Materialize first so Spark can split a skewed join when one line occurs in many documents.
    common_df = materialize(common_df, "common").withColumn("is_common", F.lit(True))
    return units_df.where("is_repeat").join(common_df, _DIGEST_COLUMNS, "left")


def _flag_duplicates(units_df: DataFrame) -> DataFrame:
    """Set ``is_repeat`` for all but the earliest occurrence of each digest.

    A task leaves a frequent unit unflagged only if it is the earliest the task has seen so far.
    The rest are known duplicates and are salted by document to avoid skew. As with map-side
    aggregation, even a line present in every text yields a group of only a few rows per task.
    """
    salt = F.when(F.col("is_repeat"), F.col("doc_version"))
    rank = F.rank().over(
        Window.partitionBy(*_DIGEST_COLUMNS, salt).orderBy(*_ORDER_COLUMNS)
    )
    return units_df.withColumn("is_repeat", F.col("is_repeat") | (rank > 1))


def _extract_units(
    passage_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    min_rank_by_digest: dict[bytes, int] = {}
    for batch in batches:
        for row_slice in slices(batch["text"]):
            doc_keys = np.rec.fromarrays(
                [batch[name][row_slice].to_numpy() for name in IDENTITY_COLUMNS]
            )
            unique_indices = np.unique(doc_keys, return_index=True)[1]
            yield _build_unit_batch(
                batch[row_slice].take(unique_indices), passage_words, min_rank_by_digest
            )


def _build_unit_batch(
    documents: pa.RecordBatch, passage_words: int, min_rank_by_digest: dict[bytes, int]
) -> pa.RecordBatch:
    """Extract units from distinct documents sorted by rank, flagging known duplicates."""
    lines = pc.split_pattern(documents["text"], "\n")
    hashes, line_bounds = word_hashes(lines.flatten(), _normalize)
    text_bounds = line_bounds[lines.offsets.to_numpy()]
    line_sizes = np.diff(line_bounds)
    window_size = passage_words - STRIDE + 1
    window_starts = _select_anchor_positions(hashes, text_bounds, passage_words)
    window_starts = window_starts[
        ~np.isin(window_starts, line_bounds[:-1][line_sizes == window_size])
    ]

    starts = np.concatenate([line_bounds[:-1][line_sizes > 0], window_starts])
    sizes = np.concatenate(
        [line_sizes[line_sizes > 0], np.full(len(window_starts), window_size)]
    )
    order = np.argsort(starts, kind="stable")
    starts, sizes = starts[order], sizes[order]

    hash_view = memoryview(hashes)
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(hash_view[start:end]) for start, end in spans]
    )

    doc_indices = np.searchsorted(text_bounds, starts, "right") - 1
    digest_parts = [
        np.frombuffer(digests, "<i8")[::2],
        np.frombuffer(digests, "<i4")[2::4],
    ]
    doc_keys = [documents[name].take(doc_indices) for name in IDENTITY_COLUMNS]
    positions = [starts - text_bounds[doc_indices], sizes]
    is_repeat = _known_duplicate_mask(
        np.frombuffer(digests, "S16"), doc_keys[0].to_numpy(), min_rank_by_digest
    )
    return pa.record_batch(
        [*digest_parts, *doc_keys, *positions, is_repeat], schema=_UNITS_SCHEMA
    )


def _known_duplicate_mask(
    digests: np.ndarray, ranks: np.ndarray, min_rank_by_digest: dict[bytes, int]
) -> np.ndarray:
    """Return a mask of units known to duplicate an earlier unit in this or a previous slice.

    Units must be sorted by rank. ``min_rank_by_digest`` caches the lowest rank seen for each
    frequent digest and is updated in place. Duplicates missed here are detected after the shuffle.
    """
    _, first_indices, counts = np.unique(digests, return_index=True, return_counts=True)
    is_repeat = np.ones(len(digests), bool)
    is_repeat[first_indices] = False
    frequent = first_indices[counts >= _FREQUENT_DIGEST_THRESHOLD]
    if len(min_rank_by_digest) + len(frequent) > _MAX_CACHED_DIGESTS:
        min_rank_by_digest.clear()
    for index, digest, rank in zip(
        frequent, digests[frequent].tolist(), ranks[frequent].tolist()
    ):
        min_rank_by_digest[digest] = min(min_rank_by_digest.get(digest, rank), rank)
        is_repeat[index] = min_rank_by_digest[digest] < rank
    return is_repeat


def _normalize(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))


def _select_anchor_positions(
    hashes: np.ndarray, text_bounds: np.ndarray, passage_words: int
) -> np.ndarray:
    """Select one of the first ``STRIDE`` positions in every run of ``passage_words`` words.

    The selection depends on content: it lies a multiple of ``STRIDE`` before the passage's smallest
    n-gram hash. Overlapping passages usually share this minimizer and so select the same position.
    """
    ngram_size = passage_words % STRIDE + 1
    ngram_hashes = window_hashes(hashes, ngram_size)
    minimizers = ngram_hashes << np.uint64(32) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    full_width = passage_words - ngram_size + 1
    while width < full_width:
        step = min(width, full_width - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    text_ends = np.repeat(text_bounds[1:], np.diff(text_bounds))
    passage_starts = np.flatnonzero(np.arange(len(hashes)) + passage_words <= text_ends)
    is_start = np.zeros(len(hashes), bool)
    is_start[
        passage_starts
        + (minimizers[passage_starts].astype(np.uint32) - passage_starts) % STRIDE
    ] = True
    return np.flatnonzero(is_start)


def _merge_spans(
    positions: np.ndarray, common_starts: np.ndarray, min_words: int
) -> list[list[int]]:
    """Merge sorted units that touch or overlap; return the [start, end) word spans to remove."""
    starts, sizes = np.divmod(positions, _POSITION_MULTIPLIER)
    max_ends = np.maximum.accumulate(starts + sizes)
    is_gap = starts[1:] > max_ends[:-1]
    spans = np.column_stack(
        [starts[np.append(True, is_gap)], max_ends[np.append(is_gap, True)]]
    )
    should_remove = spans[:, 1] - spans[:, 0] >= min_words
    should_remove[np.searchsorted(spans[:, 0], common_starts, "right") - 1] = True
    return spans[should_remove].tolist()


def _remove_spans(
    text: str, spans: Sequence[Sequence[int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove word spans, keeping the whitespace on whichever side has more newlines."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_bounds = np.flatnonzero(
        np.diff(is_white_space(code_points), prepend=True, append=True)
    )
    gaps = np.concatenate([[0], word_bounds, [len(text)]]).reshape(-1, 2)
    removed = []
    for start_word, end_word in spans:
        (leading_start, start), (end, trailing_end) = gaps[
            [start_word, end_word]
        ].tolist()
        is_prefix = start_word == 0
        is_suffix = end_word == len(gaps) - 1
        more_newlines_after = text.count("\n", end, trailing_end) > text.count(
            "\n", leading_start, start
        )
        if is_prefix and is_suffix:
            removed.append((0, len(text)))
        elif is_suffix or (more_newlines_after and not is_prefix):
            removed.append((leading_start, end))
        else:
            removed.append((start, trailing_end))
    bounds = [0, *chain.from_iterable(removed), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )
