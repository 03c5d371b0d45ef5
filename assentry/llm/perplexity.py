"""Perplexity-based quality filtering using language models trained on trusted text."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from assentry.llm import kneser_ney, quantile_sketch
from assentry.operators.lookup import lookup_join
from assentry.workspace import materialize, scratch_table

_WAVES = 2
_QUANTILE_LEVELS = {"head": 1 / 3, "median": 1 / 2, "middle": 2 / 3, "upper": 3 / 4}


def classify_by_perplexity(
    docs: DataFrame, trusted: DataFrame, spread: float = 5.0, min_factor: float = 1.5
) -> DataFrame:
    """Return (doc_id, lang, n_tokens, perplexity, threshold, tier, kept) per (doc_id, lang, text) row.

    Models are trained on the (lang, text) rows of ``trusted``; see ``cross_fitted_perplexity``.
    Quantiles are computed over all documents in each language. ``tier`` is the tercile: ``head``,
    ``middle`` or ``tail``. A document is ``kept`` unless its perplexity exceeds the outlier threshold
    ``Q3 * max((Q3 / median) ** spread, min_factor)``, where Q3 is the upper quartile. Unlike a fixed
    percentile cutoff, this removes almost nothing from a clean corpus.

    Null is treated as a separate language. Documents with a null id or no trusted text in their
    language have null perplexity and are kept. Null or empty text is scored on its end token alone,
    and long texts are not truncated. Rows with the same id share one perplexity. The threshold is
    inclusive. Other columns are ignored, and empty input returns an empty result.
    """
    scores = cross_fitted_perplexity(docs, trusted)
    scored = materialize(docs.select("doc_id", "lang").join(scores, "doc_id", "left"))
    sketches = quantile_sketch.build_sketch(scored, ["lang"], "perplexity")
    quantiles = quantile_sketch.estimate_quantiles(sketches, ["lang"], _QUANTILE_LEVELS)
    perplexity = col("perplexity")
    upper_quartile = col("upper")
    threshold = upper_quartile * greatest(
        F.pow(upper_quartile / col("median"), spread), lit(min_factor)
    )
    tier = (
        when(perplexity <= col("head"), "head")
        .when(perplexity <= col("middle"), "middle")
        .when(perplexity.isNotNull(), "tail")
    )
    return lookup_join(scored, quantiles, ["lang"], "left").select(
        *scored.columns,
        threshold.alias("threshold"),
        tier.alias("tier"),
        coalesce(perplexity <= threshold, lit(True)).alias("kept"),
    )


def cross_fitted_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return (doc_id, n_tokens, perplexity), scoring each text with a model not trained on it.

    Trusted texts often appear in the corpus, and this leakage would understate their perplexity.
    Texts are therefore hashed into two folds, and a model trained on each trusted fold scores the
    other corpus fold. Scoring runs in waves, each freeing its shuffle files before the next starts.
    """
    hash_bucket = pmod(xxhash64("text"), lit(2 * _WAVES))
    scores = []
    for fold in (0, 1):
        with ExitStack() as stack:
            model = kneser_ney.train(
                trusted.filter(hash_bucket % 2 != fold),
                store=lambda df: stack.enter_context(scratch_table(df)),
            )
            stack.callback(model.release)
            for wave in range(fold, 2 * _WAVES, 2):
                scores.append(
                    materialize(
                        kneser_ney.score(docs.filter(hash_bucket == wave), model)
                    )
                )
    cross_entropy = F.sum(col("n_tokens") * ln("perplexity")) / F.sum("n_tokens")
    scores_by_doc = reduce(DataFrame.union, scores).groupBy("doc_id")
    return scores_by_doc.agg(
        F.sum("n_tokens").alias("n_tokens"), exp(cross_entropy).alias("perplexity")
    )
