"""Text corpus preprocessing for language model training.

=====================  ==========================================================================
Module                 What it does
=====================  ==========================================================================
``html_extraction``    Extracts the main text from web pages
``quality_rules``      Filters low-quality documents using a table of thresholds
``language_id``        Identifies the language of a text
``toxicity``           Scores texts with a weighted lexicon fitted by ``lexicon_fitting``
``minhash_dedup``      Groups near-duplicate documents by word shingle overlap
``embedding_dedup``    Groups near-duplicate embeddings by cosine similarity
``substring_dedup``    Removes lines and passages that appear in an earlier document
``token_counts``       Counts tokens using a unigram vocabulary
``byte_bpe``           Encodes texts to byte-level BPE ids and decodes them again
``packing``            Packs tokenized documents into fixed-length sequences
=====================  ==========================================================================

Operators take and return DataFrames; ``queries`` applies each to the tables of a data folder.
The rest of the library doesn't depend on this package.
"""
