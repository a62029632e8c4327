"""Quality filtering by the likelihood ratio between trusted documents and the whole corpus.

Unigrams and bigrams are hashed into a fixed number of buckets. The bucket counts give one
multinomial for the trusted documents and one for the raw corpus, and a document's score is the
mean log ratio of its features (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Fitting shuffles the texts once to deduplicate them; scoring needs no shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmill.llm.corpus import WORD_PATTERN, text_or_empty, words
from shopmill.llm.expressions import total, unique_column_name
from shopmill.llm.sampling import bounded_sample
from shopmill.operators.columns import (
    array_constant,
    evaluate_once,
    with_column_no_pushdown,
)

BUCKETS = 2**16
MAX_TRUSTED = 1_000_000
PRIOR_COUNT = 20
# In nats per feature. Zero means a text is equally likely under both models; good text scores
# lower if the corpus contains many untrusted near-duplicates of it.
MIN_SCORE = -0.3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Runs of punctuation are separate tokens, so noise is scored independently of the adjoining word.
_TOKEN_PATTERN = r"\p{javaLetterOrDigit}+|[^\p{javaLetterOrDigit}\s]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WORDS = 3
# Log ratios are stored as fixed-point integers with this scale, so their sums are exact.
_UNITS_PER_NAT = 10_000


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents with at least one good label and no bad or toxic labels."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    max_trusted: int = MAX_TRUSTED,
    prior_count: float = PRIOR_COUNT,
) -> list[int]:
    """Return the log ratio of each bucket's probability in trusted text to that in all text.

    Both models use deduplicated texts, so a text is not penalised for its exact duplicates. The
    raw model counts every text. The target model counts those with a `doc_id` in `trusted`, of
    which at most `max_trusted` are sampled by hash and broadcast. The raw counts are scaled to the
    target's size and both are smoothed by adding `prior_count` to each bucket, so very rare
    features have negligible weight. Without trusted text, all log ratios are zero.
    """
    sample = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), max_trusted, "doc_id"
    )
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(sample.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )
    distinct_texts = flagged.groupBy("text").agg(F.max("trusted").alias("trusted"))
    tokenised = distinct_texts.select("trusted", _tokens().alias("tokens"))
    # posexplode_outer stops the optimizer from tokenising a second time to filter out empty texts.
    tokens = tokenised.select("*", F.posexplode_outer("tokens").alias("place", "token"))
    bucket_ids = F.array(
        *_feature_buckets(F.col("token"), F.get("tokens", F.col("place") + 1), buckets)
    )
    features = tokens.filter("place >= 0").select(
        "trusted", F.explode(bucket_ids).alias("bucket")
    )
    counts = features.groupBy("bucket").agg(F.count("trusted"), F.count("*")).collect()
    scale = sum(target for _, target, _ in counts) / max(
        sum(raw for _, _, raw in counts), 1
    )
    log_ratios = [0] * buckets
    for bucket, target, raw in counts:
        ratio = (target + prior_count) / (raw * scale + prior_count)
        log_ratios[bucket] = round(math.log(ratio) * _UNITS_PER_NAT)
    return log_ratios


def assess_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return quality metrics and a filter decision per row, including duplicates and null ids.

    The columns are `doc_id`, `n_words`, `word_chars` (code points in words), `n_symbols`,
    `n_dup_lines` (lines that contain a word and duplicate an earlier line), `n_repeat_words` (words
    in a repeated trigram), `base_failed` (too short or too repetitive), `kept` (passes both checks
    and scores at least `min_score`) and `score`. A null or empty text has zero for every metric
    and is not kept. Other input columns are ignored.
    """
    assessment = F.array(_verdict(log_ratios, min_score))
    return docs.select(F.col("doc_id").cast("long"), F.inline(assessment))


def filter_by_quality(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, with all columns unchanged."""
    flag_col = unique_column_name(docs, "kept")
    flagged = with_column_no_pushdown(
        docs, flag_col, _verdict(log_ratios, min_score)["kept"]
    )
    return flagged.filter(F.col(flag_col)).drop(flag_col)


def _verdict(log_ratios: Sequence[int], min_score: float) -> Column:
    def compute_metrics(text_words: Column) -> Column:
        return F.struct(
            F.size(text_words).cast("long").alias("n_words"),
            F.char_length(F.concat_ws("", text_words)).cast("long").alias("word_chars"),
            F.regexp_count(text_or_empty(), F.lit(_SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines().cast("long").alias("n_dup_lines"),
            _count_repeated_words(text_words).alias("n_repeat_words"),
            _score(log_ratios).alias("score"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        return (
            metrics.dropFields("score")
            .withField("base_failed", failed)
            .withField("kept", ~failed & (metrics["score"] >= min_score))
            .withField("score", metrics["score"])
        )

    return evaluate_once(evaluate_once(words(), compute_metrics), apply_thresholds)


def _tokens() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0)


def _feature_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    """Return a token's unigram and bigram buckets. `next_token` is null for the last token."""
    return [
        F.pmod(F.hash(*ngram), F.lit(buckets))
        for ngram in ([token], [token, next_token])
    ]


def _score(log_ratios: Sequence[int]) -> Column:
    ratios = array_constant(log_ratios, "long")

    def score_token(token: Column, next_token: Column) -> Column:
        unigram_bucket, bigram_bucket = _feature_buckets(
            token, next_token, len(log_ratios)
        )
        return ratios[unigram_bucket] + ratios[bigram_bucket]

    def mean_log_ratio(tokens: Column) -> Column:
        scores = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), score_token)
        return total(scores) / F.greatest(2 * F.size(tokens), F.lit(1)) / _UNITS_PER_NAT

    return evaluate_once(_tokens(), mean_log_ratio)


def _count_duplicate_lines() -> Column:
    word_lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        word_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n) however repetitive the text is.

    The n-grams are first sorted as integers, with a hash in the high bits and the start index in
    the low bits. Only those that share a hash are then sorted by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [text_words[start + offset] for offset in range(_REPEAT_WORDS)]

    def find_duplicates(
        values: Column, equals: Callable[[Column, Column], Column]
    ) -> Column:
        def filter_sorted(ordered: Column) -> Column:
            def is_duplicate(value: Column, i: Column) -> Column:
                return equals(value, F.get(ordered, i - 1)) | equals(
                    value, F.get(ordered, i + 1)
                )

            return F.filter(ordered, is_duplicate)

        return evaluate_once(F.sort_array(values), filter_sorted)

    def encode_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start

    def decode_ngram(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_until_next(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(_REPEAT_WORDS))

        return total(F.transform(starts, count_until_next))

    ngram_count = F.greatest(F.size(text_words) - (_REPEAT_WORDS - 1), F.lit(0))
    keys = F.transform(F.slice(text_words, 1, ngram_count), encode_ngram)
    candidates = find_duplicates(
        keys, lambda a, b: F.shiftrightunsigned(a.bitwiseXOR(b), 32) == 0
    )
    repeated = find_duplicates(
        F.transform(candidates, decode_ngram), lambda a, b: a["words"] == b["words"]
    )
    return evaluate_once(F.sort_array(repeated["start"]), count_covered_words)
