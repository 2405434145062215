"""Main text extraction from web pages by maximum subsequence segmentation.

Words have positive scores and tags negative ones, so the best contiguous region has dense prose and
little markup (Pasternack and Roth, 2009). A token's weight is learned from how often tokens with
the same feature occur in the main text of labelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.markup import Token, iter_text_blocks, tokenize_page
from creditloom.llm.workers import ship_library, with_computed_columns

BLOCK_SEPARATOR = "\n\n"

Weights = Mapping[str, float]
"""The score of one word or tag, for every feature of ``markup.tokenize_page``."""

# Prior odds that a token of each kind is main text, and a multiplier for its position in the page.
_PRIOR_ODDS = {
    "word": {"text": 5, "heading": 5, "link": 0.02, "chrome": 0.001},
    "tag": {
        "inline": 10,
        "paragraph": 5,
        "heading": 3,
        "item": 1,
        "link": 0.02,
        "container": 0.1,
        "chrome": 0.3,
    },
}
_POSITION_FACTORS = {"story": 20, "unplaced": 1, "beside": 0.005}

# The prior's pseudocount, and the margin used to clip probabilities away from 0 and 1.
_PRIOR_TOKENS = 50
_MIN_PROBABILITY = 1e-3


def _compute_weights(
    main_counts: Mapping[str, int], total_counts: Mapping[str, int]
) -> Weights:
    """Weight words by their smoothed probability of being main text, and tags by its logarithm."""
    weights = {}
    for (token_type, odds_by_kind), (position, factor) in product(
        _PRIOR_ODDS.items(), _POSITION_FACTORS.items()
    ):
        for kind, odds in odds_by_kind.items():
            feature = f"{token_type} {position} {kind}"
            prior = 1 - 1 / (1 + odds * factor)
            smoothed_total = total_counts.get(feature, 0) + _PRIOR_TOKENS
            probability = (
                main_counts.get(feature, 0) + _PRIOR_TOKENS * prior
            ) / smoothed_total
            probability = min(max(probability, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
            weights[feature] = (
                probability if token_type == "word" else math.log(probability)
            )
    return weights


def _labelled_region(tokens: list[Token], main_text: str | None) -> list[Token]:
    """Return the tokens from the first to the last main text word, or ``[]`` if it is unknown."""
    if main_text is None:
        articles = {token.element for token in tokens if token.element.tag == "article"}
        if sum(not article.is_chrome for article in articles) != 1:
            return []
        main_tokens = [token for token in tokens if token.element.in_article]
    else:
        main_blocks = {
            " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
        }
        main_tokens = [
            token
            for text, span in iter_text_blocks(tokens)
            if text in main_blocks
            for token in span
        ]
    words = [token for token in main_tokens if token.is_visible_text and token.count]
    return tokens[tokens.index(words[0]) : tokens.index(words[-1]) + 1] if words else []


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    main_counts, total_counts = Counter(), Counter()
    for batch in batches:
        for page, main_text in zip(*batch.columns):
            tokens = tokenize_page(page.as_py())
            if region := _labelled_region(tokens, main_text.as_py()):
                for counts, span in ((main_counts, region), (total_counts, tokens)):
                    for token in span:
                        counts[token.feature] += token.count
    if total_counts:
        rows = [
            (feature, main_counts[feature], total)
            for feature, total in total_counts.items()
        ]
        yield pa.record_batch(list(zip(*rows)), ["feature", "inside", "everywhere"])


def fit_weights(pages: DataFrame, main_text: str | None = None) -> Weights:
    """Fit feature weights on all labelled pages in ``pages``.

    ``main_text`` optionally names a column with the ground truth for some pages. Any other page is
    labelled from its markup if it has exactly one ``<article>``. Rare features stay close to the
    built-in priors, so even empty input produces usable weights.
    """
    ship_library(pages.sparkSession)
    label = F.col(main_text) if main_text else F.lit(None).cast("string")
    labelled = pages.filter(F.isnotnull("html")).select(
        "html", label.alias("main_text")
    )
    partial_counts = labelled.mapInArrow(
        _count_features, "feature string, inside bigint, everywhere bigint"
    )
    totals = partial_counts.groupBy("feature").sum("inside", "everywhere").collect()
    return _compute_weights(
        {row[0]: row[1] for row in totals}, {row[0]: row[2] for row in totals}
    )


def max_score_region(scores: Sequence[float]) -> slice:
    """Find the maximum-sum slice in linear time (Kadane's algorithm), taking the first on ties."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, index + 1)
            best_sum = running_sum
    return best_region


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the text of the highest-scoring region, excluding nested ads and other boilerplate."""
    tokens = tokenize_page(page)
    region = max_score_region(
        [weights[token.feature] * token.count for token in tokens]
    )
    return BLOCK_SEPARATOR.join(text for text, _ in iter_text_blocks(tokens[region]))


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add the main ``text`` and its length ``n_chars``, parsing ``html`` without truncation.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Malformed markup is tolerated. Null, empty and boilerplate-only pages
    produce an empty string. Each input row, including duplicates, produces one output row. Other
    columns pass through unless their name matches an output column.
    """

    def extract_batch(html_batch: pa.Array) -> list[list]:
        texts = [extract_page_text(page, weights) for page in html_batch.to_pylist()]
        return [texts, list(map(len, texts))]

    return with_computed_columns(
        pages, "html", extract_batch, "text string, n_chars bigint"
    )
