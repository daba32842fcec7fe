"""Full-table queries for each corpus operator. Each takes `(spark, data_dir)` and returns a DataFrame.

The data directory contains `documents.parquet` (doc_id, text, lang, source, n_chars),
`embeddings.parquet` (vec_id, embedding, label) and `pages.parquet` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, zeroifnull

from tripledger.llm.embedding_dedup import find_near_duplicate_vectors
from tripledger.llm.extraction import extract_main_text
from tripledger.llm.language import LanguageModel, with_language
from tripledger.llm.licenses import scan_licenses
from tripledger.llm.packing import pack_documents
from tripledger.llm.pitman_yor import score_documents
from tripledger.llm.quality import with_quality
from tripledger.llm.segments import read_vocabulary
from tripledger.llm.text_dedup import SimilarityConfig, find_near_duplicate_groups
from tripledger.llm.token_counts import count_tokens
from tripledger.llm.unigram import UnigramModel, encode_and_verify

BPE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
HELD_OUT_FOLD = 2
TOKEN_LIMIT = 512


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold of a deterministic split into `n_folds` folds."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(
        read_documents(spark, data_dir), read_vocabulary(BPE_VOCABULARY, tokenizer_dir)
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "relevance",
    )


def pitman_yor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 6/7 of the corpus."""
    return score_documents(read_documents(spark, data_dir), is_held_out(7))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group within its label, at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out(4).alias("held_out")
    )
    predictions = with_language(docs, LanguageModel.fit(docs.filter("NOT held_out")))
    return predictions.selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    model = UnigramModel.load(read_vocabulary(PIECE_VOCABULARY, tokenizer_dir))
    encoded = encode_and_verify(read_documents(spark, data_dir), model)
    return encoded.withColumn("n_tokens", zeroifnull(array_size("ids")).cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses it matches or declares."""
    return scan_licenses(read_documents(spark, data_dir))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at word-bigram Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, boilerplate counts and whether it passes the quality checks."""
    # Drop the field before expanding the struct; otherwise Spark cannot prune the text column.
    quality = col("quality").dropFields("clean_text").alias("verdict")
    return (
        with_quality(read_documents(spark, data_dir))
        .select("doc_id", quality)
        .select("doc_id", "verdict.*")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), read_vocabulary(BPE_VOCABULARY, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
