"""Small test corpora. All texts are synthetic, and the edge cases are intentionally malformed."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from creditloom.sources.tables import create_small_df

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "two words",
    "Two  WORDS\x0b",
    "12345 67 !!!",
    "it's we'll they'd 'tis  \n\n  spaced   out  ",
    "no\u00a0break \u2003 wide\u3000 \x85 next\x1c \x1f separators\u2028 \u1680 end",
    "Ünïcödé İstanbul ß ﬁ e\u0301 日本語のテキスト 😀😀 \u200d 𐍈𐍈 a𐍈",
    "nul\x00inside <|endoftext|> and  <|endoftext|>\n▁mark",
    "a" * 3000,
    "ab " * 400,
    " " * 500 + "=" * 500,
]


def generate_text(
    num_words: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate a line of random words from a vocabulary large enough to avoid repeated phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum node ID in each node's component by naive relabelling (IDs start at 0)."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            min_label, max_label = sorted((labels[src], labels[dst]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
