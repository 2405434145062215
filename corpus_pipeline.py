"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Cheap filters run first to reduce the data shuffled by later stages. Every stage except the last
preserves its input columns. Each result is materialized in the shared checkpoint directory before
the next stage reads it, so losing an executor only reruns tasks of the current stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.language_id import fit_profiles, identify_languages
from creditloom.llm.lexicon_fitting import fit_lexicon
from creditloom.llm.minhash_dedup import drop_near_duplicates
from creditloom.llm.packing import pack_sequences
from creditloom.llm.queries import PACKING_TOKENIZER
from creditloom.llm.substring_dedup import remove_repeats
from creditloom.llm.tables import (
    read_corpus_table,
    tokenizer_file,
    unwrap_row,
    wrap_row,
)
from creditloom.llm.toxicity import score_toxicity
from creditloom.session import build_session
from creditloom.workspace import materialize_and_clean_up

# Texts below this score share too few n-grams with any language profile to count as a match.
# A shared alphabet alone scores 0.3 to 0.4, while even a few shared words usually score over 0.5.
MIN_LANGUAGE_SCORE = 0.45


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels table. Null texts are kept."""
    lexicon = fit_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(docs.select("text", wrap_row()), lexicon)
    return scored_df.filter("predicted = 0").select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no profile fitted from ``lang``.

    If no document has a ``lang`` label, no profiles can be fitted and all rows are kept.
    """
    profiles = fit_profiles(docs)
    if not profiles:
        return docs
    scored_df = identify_languages(docs.select("text", wrap_row()), profiles)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, update ``n_chars`` and drop texts that become empty."""
    deduped_df = remove_repeats(docs.select("doc_id", "text", wrap_row()))
    is_unchanged = F.col("removed_chars") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    result_df = deduped_df.filter(is_unchanged | (F.col("text") != "")).withColumn(
        "n_chars", n_chars
    )
    return unwrap_row(result_df, ["text", "n_chars"])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each chunk with its token ids."""
    packed_df = pack_sequences(docs, tokenizer_file(PACKING_TOKENIZER))
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new location for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
