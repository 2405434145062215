"""Flag low-quality documents using threshold rules on simple text metrics.

The rules compile to built-in column expressions, so the whole operator is one narrow transformation
on top of the scan, with no shuffle and no Python on the executors.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.tables import unwrap_row, wrap_row

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"

# The most common function words in each supported language.
STOP_WORDS = {
    "de": "der die das und in den von zu mit ist des sich nicht auf für ein eine dem im als",
    "en": "the of and to a in is that it was for with as be by this are from at on have or",
    "es": "de la que el en y a los del se las por un para con no una su al es",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec",
    "it": "di e il la che a in un per è non una del con della le si i",
    "nl": "de het een van en in is dat op te voor met zijn niet aan die",
    "pt": "de a o que e do da em um para com não uma os no se na por",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratio name -> (numerator, denominator). A ratio is 0 when its denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A quality rule: inclusive bounds on a metric from ``COUNTS`` or ``RATIOS``."""

    name: str
    measure: str
    at_least: float = 0
    at_most: float = float("inf")

    def is_broken(self) -> Column:
        """Return a predicate that is true when the metric column is out of bounds."""
        return ~F.col(self.measure).between(self.at_least, self.at_most)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_words", "repeat_word_ratio", at_most=0.5),
)

PROSE_RULES = (
    Rule("too_long", "n_words", at_most=100_000),
    Rule("odd_word_length", "mean_word_length", at_least=3, at_most=10),
    Rule("many_symbols", "symbols_per_word", at_most=0.1),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.04),
    Rule("few_letters", "letter_ratio", at_least=0.7),
    Rule("shouting", "capital_ratio", at_most=0.4),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.4),
    Rule("mostly_bullets", "bullet_line_ratio", at_most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", at_most=0.3),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Add ``COUNTS``, ``RATIOS``, ``base_failed``, ``failed_rules`` and ``kept`` to each row.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier one. ``n_repeat_words`` counts words covered by trigrams that occur
    more than once. ``BASE_RULES`` always apply and determine ``base_failed``; a text is ``kept`` if
    it passes both those and all of ``rules``.

    Null text is treated as empty: all metrics are 0 and it fails ``too_short``. Texts are never
    truncated, and bounds are inclusive. Each input row, including duplicates, produces one output
    row. Other columns pass through unless their names collide with an output column.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(
        F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    parsed = F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))
    # A single-row explode computes the counts once per text, regardless of downstream filters.
    counts_expr = F.explode(
        F.transform(F.array(parsed), lambda x: _compute_counts(x, stop_words))
    )
    with_counts = documents.select(wrap_row(), counts_expr.alias("counts"))

    counts = F.col("counts")
    metrics = {name: counts[name] for name in COUNTS} | {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    rule_results = {
        "base_failed": F.size(_violated_rules(BASE_RULES)) > 0,
        "failed_rules": _violated_rules([*BASE_RULES, *rules]),
        "kept": F.size(_violated_rules([*BASE_RULES, *rules])) == 0,
    }
    return unwrap_row(
        with_counts.withColumns(metrics).withColumns(rule_results),
        [*metrics, *rule_results],
    )


def _violated_rules(rules: Sequence[Rule]) -> Column:
    return F.array_compact(
        F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``func`` references it in nested lambdas."""
    return F.transform(F.array(value), func)[0]


def _compute_counts(parsed: Column, stop_words: Collection[str]) -> Column:
    text = parsed["text"]
    words = parsed["words"]
    lines = parsed["lines"]
    concatenated = F.concat_ws("", words)
    stop_word_forms = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(concatenated),
        "n_symbols": count_chars(_SYMBOLS),
        "n_letters": F.length(F.regexp_replace(concatenated, r"[^a-z\p{L}\p{M}]+", "")),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(sorted(stop_word_forms)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"\A\s*[-*•‣◦▪]"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, so each text costs O(n log n) rather than O(n^2).
    """
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))

    def build_trigram(first_word: Column, start: Column) -> Column:
        trigram_text = F.concat_ws(" ", first_word, words[start + 1], words[start + 2])
        return F.struct(trigram_text.alias("spelled"), start.alias("start"))

    def count_covered(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(trigrams, index + offset)["spelled"] for offset in (-1, 1)
            )
            return (trigram["spelled"] == prev_text) | (trigram["spelled"] == next_text)

        starts = F.filter(trigrams, is_repeated)["start"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return _let(
        F.sort_array(F.transform(F.slice(words, 1, num_trigrams), build_trigram)),
        count_covered,
    )
