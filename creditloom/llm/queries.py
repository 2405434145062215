"""Queries that run each operator with production parameters on a data directory's full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.byte_bpe import ID_BYTES, encode_and_decode, read_ranks
from creditloom.llm.embedding_dedup import near_duplicate_vectors
from creditloom.llm.html_extraction import extract_main_text, fit_weights
from creditloom.llm.language_id import fit_profiles, identify_languages
from creditloom.llm.lexicon_fitting import fit_lexicon
from creditloom.llm.minhash_dedup import near_duplicates
from creditloom.llm.packing import pack_sequences
from creditloom.llm.quality_rules import COUNTS, RATIOS, apply_quality_rules
from creditloom.llm.substring_dedup import remove_repeats
from creditloom.llm.tables import in_fold, read_corpus_table, tokenizer_file
from creditloom.llm.token_counts import UnigramVocabulary, count_tokens
from creditloom.llm.toxicity import score_toxicity

PACKING_TOKENIZER = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_PIECES = "piece_bpe_32k.model"


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.95) and its cluster."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and ``kept`` flag."""
    quality_df = apply_quality_rules(_texts(spark, data_dir))
    return quality_df.select(
        "doc_id", *COUNTS, "base_failed", "kept", "failed_rules", *RATIOS
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without duplicate lines and passages, plus the removed spans."""
    return remove_repeats(_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    documents = _texts(spark, data_dir)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_sequences(
        documents, tokenizer_path, sequence_length=1024, end_id=0
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with explicit article markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 of its token ids and decoded text."""
    ranks = read_ranks(tokenizer_file(BPE_RANKS))
    return encode_and_decode(_texts(spark, data_dir), ranks).select(
        "doc_id",
        (F.length("token_ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (three-word shingles, similarity >= 0.85)."""
    return near_duplicates(_texts(spark, data_dir), shingle_words=3, threshold=0.85)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, fitting the lexicon with one of five label folds held out."""
    documents = _texts(spark, data_dir)
    held_out = in_fold(0, folds=5)
    lexicon = fit_lexicon(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = score_toxicity(documents, lexicon)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "toxic_terms"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(tokenizer_file(COUNTING_PIECES))
    return count_tokens(_texts(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, fitting the profiles with one of four folds held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    profiles = fit_profiles(documents.filter(~held_out))
    predictions_df = identify_languages(documents.select("doc_id", "text"), profiles)
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
