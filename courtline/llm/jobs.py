"""Whole jobs over a folder of document tables, each with its production settings.

``documents`` holds ``doc_id, text, lang, source``; ``labels`` holds
``doc_id, quality, toxic``; ``pages`` holds ``page_id, url, html``;
``embeddings`` holds ``vec_id, embedding``.  The
vocabulary files of the tokenizers lie in the folder that ``tokenizers``
names, by default the one in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.exact_dedup import exact_duplicates
from courtline.llm.host_rules import judge_documents
from courtline.llm.html_text import extract_pages
from courtline.llm.language_id import predict_languages
from courtline.llm.samples import fold_of
from courtline.llm.simhash import near_duplicates
from courtline.llm.source_mix import mixed_sizes
from courtline.llm.text_quality import score_quality
from courtline.llm.token_packing import pack_documents, read_ranks
from courtline.llm.tokenized import encode_documents, read_model
from courtline.llm.toxicity import score_toxicity
from courtline.llm.web_archive import archived_pages
from courtline.llm.whitening import whiten

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    return predict_languages(_table(spark, folder, "documents"), lambda i: fold_of(i, 4) != 2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of all sources of one and a half times their size."""
    return mixed_sizes(_table(spark, folder, "documents"))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, decoded again to prove that nothing is lost."""
    return encode_documents(_table(spark, folder, "documents"), read_model(tokenizer_file(PIECE_MODEL, tokenizers)))


def packed_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return pack_documents(_table(spark, folder, "documents"), read_ranks(tokenizer_file(BYTE_RANKS, tokenizers)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), lambda i: fold_of(i, 5) != 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_duplicates(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from learning."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), lambda i: fold_of(i, 3) != 1)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it is kept, its host considered."""
    return judge_documents(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding; a ``deviation`` too large for a long is null."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives and read back, equal pages as revisits."""
    return archived_pages(_table(spark, folder, "pages"))
