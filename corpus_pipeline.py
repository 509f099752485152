"""Corpus preparation from raw documents to token ids, in stages.

Each stage takes the documents that the one before it kept, and its result
is written before the next one reads it, so a lost executor costs at most
the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm.exact_dedup import drop_exact_duplicates
from courtline.llm.jobs import PIECE_MODEL, tokenizer_file
from courtline.llm.language_id import drop_unidentified
from courtline.llm.simhash import drop_near_duplicates
from courtline.llm.source_mix import draw_mix
from courtline.llm.tokenized import encode_documents, read_model
from courtline.session import reliable_checkpoint


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be recognised.

    Null texts and texts without a letter go.  If no document has a language
    to learn from, all stay.
    """
    return drop_unidentified(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside: the one with the smallest id.

    Documents without an id stay.
    """
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Documents without an id stay.
    """
    return drop_near_duplicates(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the proportions wanted of their sources, some of them more than once.

    Documents without a source form a source of their own.
    """
    return draw_mix(docs)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix, repeats included; other columns go."""
    return encode_documents(docs, read_model(tokenizer_file(PIECE_MODEL)))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_distinct_texts),
    ("near deduplication", keep_one_of_near_copies),
    ("source mixing", mix_to_target_weights),
    ("sentencepiece encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the written result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs
