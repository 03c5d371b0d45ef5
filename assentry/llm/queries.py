"""Corpus operators with production settings, exposed as ``(spark, data_dir)`` query functions.

The dataset contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from assentry.llm import (
    embedding_dedup,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    perplexity,
    quality_rules,
    secret_scan,
    toxicity,
)
from assentry.llm.token_pieces import resolve_tokenizer_path
from assentry.operators.lookup import broadcast_if_small
from assentry.sources.dataset import read_table

TOKENIZER_FILENAME = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.3


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the vector to retain."""
    return embedding_dedup.find_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is retained."""
    return near_dedup.find_duplicate_clusters(_read_documents(spark, data_dir))


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify documents by perplexity, training on those labelled high quality."""
    docs = _read_documents(spark, data_dir)
    high_quality_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    return perplexity.classify_by_perplexity(
        docs, docs.join(broadcast_if_small(high_quality_ids), "doc_id", "semi")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    predictions_df = language_id.predict_language(
        docs, language_id.train(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus pattern match counts and digest."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = _read_documents(spark, data_dir)
    model = secret_scan.train(secret_scan.bootstrap_samples(docs))
    return secret_scan.scan_for_secrets(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights large sources."""
    return mixing.schedule_documents(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 25% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores_df = toxicity.score(docs, model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def stripped_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, whose template recurs across documents, from each document."""
    return line_dedup.strip_boilerplate(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a packed training sequence."""
    return pack_for_training(_read_documents(spark, data_dir), with_ids=False)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality flags for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality_rules.assess_quality(_read_documents(spark, data_dir))
    outliers = array_join("outliers", ",").alias("outliers")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", outliers)


def pack_for_training(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Pack documents with the production tokenizer and sequence length."""
    return packing.pack(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        with_ids,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
