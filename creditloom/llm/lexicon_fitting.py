"""Fit a toxicity lexicon on labelled documents.

Spark computes the document frequency of each word and stem in toxic and clean examples, and selects
those most strongly associated with toxicity. It then reduces each example to the context windows
around these candidates. Exceptions, terms, weights and the midpoint are fitted on those excerpts.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.toxicity import (
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
    count_words,
    pattern_of,
    normalized_variants,
)
from creditloom.llm.workers import slices, with_computed_columns
from creditloom.workspace import materialize, scratch_scope

_STEM_LENGTHS = range(3, 9)

# Minimum log-likelihood gain over the baseline (natural log) required to select a term.
_MIN_EVIDENCE = 4.0

# Learning rate. A term only partly explains an example, so co-occurring terms are learned too.
_TRUST = 0.15

# A context is an exception if it occurs in at least this many examples and has a low toxic rate.
_MIN_EXCEPTION_EXAMPLES = 3


class _Excerpt(NamedTuple):
    """An example reduced to its candidate matches, each as [previous word, word, next word]."""

    toxic: int
    n_words: int
    contexts: list[list[str]]


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Fit a lexicon that predicts ``labels.toxic`` from ``text``, joined on ``doc_id``.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by id hash,
    and selects at most ``max_terms`` terms. Null ids and labels other than 0 and 1 are ignored. An
    id with conflicting labels is treated as toxic, and an id with several texts is deduplicated to
    the first by code point. If either class is missing, the lexicon is empty and all scores are 0.
    """
    with scratch_scope(documents.sparkSession):
        examples = materialize(
            _sample_examples(documents, labels, max_examples), "examples"
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return Lexicon({})
        base_rate = class_counts[1] / (class_counts[0] + class_counts[1])
        candidates = _select_candidate_terms(examples, base_rate, max_terms)
        return _fit_on_excerpts(
            _collect_excerpts(examples, candidates), candidates, base_rate
        )


def _fit_on_excerpts(
    excerpts: Sequence[_Excerpt], candidates: Sequence[str], base_rate: float
) -> Lexicon:
    exceptions = _find_exceptions(excerpts, base_rate)
    matcher = LexiconMatcher(Lexicon(dict.fromkeys(candidates, 1.0)))
    hits = [
        matcher.hits([_filter_excepted_matches(excerpt, exceptions)])
        for excerpt in excerpts
    ]
    is_toxic = np.array([excerpt.toxic for excerpt in excerpts], bool)
    lexicon = Lexicon(_select_terms_greedily(hits, is_toxic, base_rate))
    densities = [
        lexicon.density(
            {term: counts[term] for term in counts if term in lexicon.weights}, n_words
        )
        for counts, (_, n_words, _) in zip(hits, excerpts)
    ]
    fitted_matcher = LexiconMatcher(lexicon)
    relevant_exceptions = sorted(
        phrase for phrase in exceptions if fitted_matcher.hits([f" {phrase} "])
    )
    return Lexicon(
        lexicon.weights,
        relevant_exceptions,
        _find_best_threshold(np.array(densities), is_toxic),
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample documents and return each one's label and normalized text (``reading``)."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("toxic").isin(0, 1))
    deduplicated = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    sampled = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    examples = labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def normalize_batch(texts: pa.Array) -> list[list[str]]:
        return [[variants[0] for variants in normalized_variants(texts)]]

    return with_computed_columns(
        examples, "text", normalize_batch, "reading string"
    ).select("toxic", "reading")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["reading"]):
            total_counts, toxic_counts = Counter(), Counter()
            for toxic, text in zip(*batch[row_slice].to_pydict().values()):
                words = set(text.split())
                stems = {
                    word[:n] for n in _STEM_LENGTHS for word in words if len(word) > n
                }
                terms = [*words, *(stem + STEM_WILDCARD for stem in stems)]
                total_counts.update(terms)
                toxic_counts.update(terms if toxic else ())
            if total_counts:
                toxic = [toxic_counts.get(term, 0) for term in total_counts]
                columns = [list(total_counts), list(total_counts.values()), toxic]
                yield pa.record_batch(columns, ["term", "examples", "toxic"])


def _toxic_rate_threshold(base_rate: float) -> float:
    """Return the toxic rate at which a phrase indicates toxicity: three times the base odds."""
    return 3 * base_rate / (1 + 2 * base_rate)


def _select_candidate_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    """Return the top words and stems by evidence, among those meeting the toxic rate threshold."""
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, examples bigint, toxic bigint"
    )
    terms = (
        partial_counts.groupBy("term")
        .sum("examples", "toxic")
        .toDF("term", "examples", "toxic")
    )
    toxic_rate = F.col("toxic") / F.col("examples")
    evidence = F.col("toxic") * F.ln(toxic_rate / base_rate)
    candidates = terms.filter(toxic_rate >= _toxic_rate_threshold(base_rate)).filter(
        "toxic > 1"
    )
    return [
        row.term for row in candidates.orderBy(F.desc(evidence), "term").take(max_terms)
    ]


def _collect_excerpts(examples: DataFrame, candidates: Sequence[str]) -> list[_Excerpt]:
    """Collect the excerpts that match a candidate, sorted to be independent of partitioning."""
    lexicon = Lexicon(dict.fromkeys(candidates, 1.0))
    matcher = examples.sparkSession.sparkContext.broadcast(LexiconMatcher(lexicon))

    def extract_contexts(text: str) -> list[list[str]]:
        words = text.split(" ")
        starts = sorted(dict(matcher.value.find(text)))
        word_indices = accumulate(
            text.count(" ", *span) for span in pairwise([0, *starts])
        )
        return [words[index : index + 3] for index in word_indices]

    def extract_excerpts(normalized_texts: pa.Array) -> list[list]:
        texts = normalized_texts.to_pylist()
        return [list(map(count_words, texts)), list(map(extract_contexts, texts))]

    schema = "n_words bigint, contexts array<array<string>>"
    excerpts = with_computed_columns(
        examples, "reading", extract_excerpts, schema
    ).select(*_Excerpt._fields)
    return sorted(_Excerpt(*row) for row in excerpts.collect() if row.contexts)


def _context_phrases(context: Sequence[str]) -> set[str]:
    """Return the matched word and the bigrams it forms with each neighbour."""
    before, word, after = context
    return {word, f"{before} {word}".strip(), f"{word} {after}".strip()}


def _find_exceptions(excerpts: Sequence[_Excerpt], base_rate: float) -> set[str]:
    """Return words and bigrams that match a candidate but fall below the toxic rate threshold."""
    labels_by_phrase = defaultdict(list)
    for excerpt in excerpts:
        for phrase in set().union(*map(_context_phrases, excerpt.contexts)):
            labels_by_phrase[phrase].append(excerpt.toxic)
    return {
        phrase
        for phrase, labels in labels_by_phrase.items()
        if len(labels) >= _MIN_EXCEPTION_EXAMPLES
        and fmean(labels) < _toxic_rate_threshold(base_rate)
    }


def _filter_excepted_matches(excerpt: _Excerpt, exceptions: set[str]) -> str:
    """Return the matched words not covered by an exception, joined as normalized text."""
    words = (
        context[1]
        for context in excerpt.contexts
        if exceptions.isdisjoint(_context_phrases(context))
    )
    return f" {' '.join(words)} "


def _select_terms_greedily(
    hits: Sequence[Counter], is_toxic: np.ndarray, base_rate: float
) -> dict:
    """Select terms greedily by marginal log-likelihood gain and return their weights.

    This excludes benign words that merely co-occur with toxic ones. A term's weight is the log odds
    ratio of its toxic rate to the base rate.
    """
    examples_by_term = defaultdict(list)
    for example_index, term_counts in enumerate(hits):
        for term in term_counts:
            examples_by_term[term].append(example_index)
    predictions = np.full(len(hits), base_rate)

    def toxic_rate(term: str) -> float:
        return (is_toxic[examples_by_term[term]].sum() + base_rate) / (
            len(examples_by_term[term]) + 1
        )

    def compute_priority(term: str) -> tuple[float, int, str]:
        labels = is_toxic[examples_by_term[term]]
        probabilities = predictions[examples_by_term[term]]
        gain = np.log(toxic_rate(term) / probabilities[labels]).clip(0).sum()
        loss = (~labels).sum() * math.log((1 - base_rate) / (1 - toxic_rate(term)))
        return loss - gain, -len(pattern_of(term)), term

    weights, patterns = {}, []
    queue = sorted(map(compute_priority, examples_by_term))
    while queue and -queue[0][0] >= _MIN_EVIDENCE:
        cached_priority = heapq.heappop(queue)
        term, pattern = cached_priority[-1], pattern_of(cached_priority[-1])
        if any(
            pattern.startswith(other) or other.startswith(pattern) for other in patterns
        ):
            continue
        if (current_priority := compute_priority(term)) != cached_priority:
            heapq.heappush(queue, current_priority)
            continue
        weights[term] = math.log(
            toxic_rate(term) / (1 - toxic_rate(term)) * (1 - base_rate) / base_rate
        )
        patterns.append(pattern)
        predictions[examples_by_term[term]] += _TRUST * (
            toxic_rate(term) - predictions[examples_by_term[term]]
        ).clip(0)
    return weights


def _find_best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the midpoint between adjacent densities that minimizes classification errors."""
    unique_densities, inverse_indices = np.unique(
        np.append(densities, 0.0), return_inverse=True
    )
    if len(unique_densities) < 2:
        return Lexicon.midpoint
    extra_errors = np.cumsum(
        np.bincount(
            inverse_indices[:-1], np.where(is_toxic, 1, -1), len(unique_densities)
        )
    )
    split_index = extra_errors[:-1].argmin()
    return float(unique_densities[split_index : split_index + 2].mean())
