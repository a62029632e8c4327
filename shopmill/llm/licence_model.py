"""A paragraph classifier for licence families: logistic regression on sparse word n-grams.

It is trained on notices generated from templates, augmented with word dropout and ordinary
paragraphs as context, and on a bounded sample of corpus paragraphs. In addition to the licence
families, it has one class for unknown licences and one for text that is not a notice.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm import licence_texts as texts
from shopmill.llm.corpus import text_or_empty
from shopmill.llm.expressions import map_adjacent_pairs
from shopmill.llm.sampling import bounded_sample
from shopmill.operators.columns import (
    array_constant,
    evaluate_once,
    with_column_no_pushdown,
)

NO_NOTICE, UNKNOWN = "none", "unknown"
CLASSES = (NO_NOTICE, UNKNOWN, *texts.NAMES)
MAX_SAMPLE = 1_000

# A blank line, or a line break after a sentence. A sentence wrapped over lines is not split.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"
# Paragraphs with these keywords might be notices, so they are not used as negative examples.
_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|\bcc[ -]by"
_SAMPLE_CHARS = 2_000
_VARIANTS = 3
_WORD_DROPOUT_RATE = 0.1
_REGULARISATION = 0.0003
_TEMPERATURES = [0.25 * 1.25**step for step in range(13)]
# Fraction of held-out negative and unknown-licence examples that may be accepted as a known family.
_FALSE_ACCEPT_RATE = 0.02
_TABLE_SLOTS = 8192

_Example = tuple[str, str]
_NOTICES = [
    (family, template.format(name))
    for family, names in texts.NAMES.items()
    for name in names
    for template in texts.NOTICE_TEMPLATES
]
_CLAUSES = [
    (family, clause) for family, clauses in texts.CLAUSES.items() for clause in clauses
]


def paragraphs() -> Column:
    """Split a document's text into paragraphs."""
    return F.split(text_or_empty(), _PARAGRAPH_BREAK)


def ngrams(text: Column) -> Column:
    """Return lowercase word unigrams and bigrams, normalising "licence" to "license"."""
    normalised = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))

    def append_bigrams(words: Column) -> Column:
        return F.concat(
            words, map_adjacent_pairs(words, lambda a, b: F.concat_ws(" ", a, b))
        )

    return evaluate_once(
        F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0), append_bigrams
    )


@dataclass(frozen=True)
class LicenceModel:
    """Per-class weights in a hash table keyed by n-gram, plus calibration parameters.

    The vocabulary comes from the reference licence texts, so the model size is fixed.
    """

    table: list[dict[str, list[float]]]
    intercepts: list[float]
    temperature: float = 1.0
    min_confidence: float = 0.5

    def logits(self, terms: Column) -> Column:
        """Return each class's logit: its intercept plus the weights of the n-grams present."""
        table = array_constant(self.table, "map<string, array<double>>")

        def get_weights(term: Column) -> Column:
            return table[_hash_slot(term)][term]

        def add_weights(sums: Column, term: Column) -> Column:
            return F.zip_with(sums, get_weights(term), lambda acc, weight: acc + weight)

        known_terms = F.array_distinct(
            F.filter(terms, lambda term: get_weights(term).isNotNull())
        )
        return F.aggregate(
            known_terms, array_constant(self.intercepts, "double"), add_weights
        )

    def probabilities(self, terms: Column) -> Column:
        """Return the calibrated probability of each class in `CLASSES`."""
        return evaluate_once(
            self.logits(terms), lambda logits: _softmax(logits, F.lit(self.temperature))
        )


def fit_licence_model(
    docs: DataFrame, max_sample: int = MAX_SAMPLE, seed: int = 0
) -> LicenceModel:
    """Train and calibrate the classifier, using at most `max_sample` corpus paragraphs.

    A third of the unknown licences, negative paragraphs and notices is held out to calibrate the
    softmax temperature and the confidence threshold below which a family is treated as unknown.
    """
    spark = docs.sparkSession
    rng = random.Random(seed)
    negatives = _sample_negative_paragraphs(docs, max_sample, seed)
    notices = rng.sample(_NOTICES, len(_NOTICES))
    train_df, holdout_df = (
        _examples_to_df(spark, list(_generate_examples(*split, rng)))
        for split in zip(
            *map(
                _train_holdout_split, (notices, texts.UNKNOWN_LICENCE_NAMES, negatives)
            )
        )
    )
    return _calibrate_model(_train_model(train_df), holdout_df)


def _sample_negative_paragraphs(docs: DataFrame, count: int, seed: int) -> list[str]:
    """Pick one paragraph per sampled document, dropping long paragraphs and possible notices."""
    sample_key = F.xxhash64(F.lit(seed), "doc_id", "text").alias("luck")
    sampled_docs = bounded_sample(docs.select(sample_key, "text"), count, "luck")
    paragraph = evaluate_once(
        paragraphs(),
        lambda arr: arr[F.pmod(F.xxhash64("luck"), F.size(arr)).cast("int")],
    )
    candidates = sampled_docs.select("luck", paragraph.alias("text"))
    negatives = candidates.filter(
        (F.length("text") <= _SAMPLE_CHARS) & ~F.col("text").rlike(_KEYWORD_PATTERN)
    )
    return [text for _, text in sorted(negatives.collect())]


def _train_holdout_split(values: Sequence) -> tuple[list, list]:
    return [value for index, value in enumerate(values) if index % 3], list(values[::3])


def _generate_examples(
    notices: list[_Example],
    unknown_names: list[str],
    negatives: list[str],
    rng: random.Random,
) -> Iterator[_Example]:
    unknown = [
        (UNKNOWN, template.format(name))
        for name in unknown_names
        for template in texts.NOTICE_TEMPLATES
    ]
    hard_negatives = [(NO_NOTICE, text) for text in texts.HARD_NEGATIVES]
    yield from ((NO_NOTICE, text) for text in ["", *negatives])
    for label, text in notices + unknown + (_CLAUSES + hard_negatives) * _VARIANTS:
        yield label, text
        yield label, " ".join(
            word for word in text.split() if rng.random() > _WORD_DROPOUT_RATE
        )
        yield label, f"{rng.choice(negatives + texts.HARD_NEGATIVES)} {text}"


def _examples_to_df(spark: SparkSession, examples: list[_Example]) -> DataFrame:
    rows = [{"label": CLASSES.index(label), "text": text} for label, text in examples]
    rows_literal = array_constant(rows, "struct<label int, text string>")
    df = spark.range(0, 1, 1, 1).select(F.inline(rows_literal))
    return df.select("label", ngrams(F.col("text")).alias("grams"))


def _train_model(train_df: DataFrame) -> LicenceModel:
    reference_df = _examples_to_df(train_df.sparkSession, _NOTICES + _CLAUSES)
    vocabulary = reference_df.select(F.explode("grams").alias("gram")).distinct()
    slots = dict(sorted(vocabulary.select("gram", _hash_slot(F.col("gram"))).collect()))
    vectoriser = CountVectorizerModel.from_vocabulary(
        list(slots), "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=60,
    )
    lr_model = estimator.fit(vectoriser.transform(train_df))
    table = [{} for _ in range(_TABLE_SLOTS)]
    for (term, slot), weights in zip(
        slots.items(), lr_model.coefficientMatrix.toArray().T
    ):
        table[slot][term] = weights.round(3).tolist()
    return LicenceModel(table, lr_model.interceptVector.toArray().round(3).tolist())


def _calibrate_model(model: LicenceModel, holdout_df: DataFrame) -> LicenceModel:
    scored = with_column_no_pushdown(holdout_df, "logits", model.logits(F.col("grams")))
    grid = scored.withColumn(
        "temperature", F.explode(array_constant(_TEMPERATURES, "double"))
    )
    predictions = grid.withColumn(
        "chances", _softmax(F.col("logits"), F.col("temperature"))
    )
    max_family_prob = F.array_max(F.slice("chances", 3, len(texts.NAMES)))
    no_known_family = F.col("label") <= CLASSES.index(UNKNOWN)
    results = predictions.groupBy("temperature").agg(
        F.avg(-F.log(F.col("chances")[F.col("label")] + 1e-12)).alias("loss"),
        F.percentile(
            F.when(no_known_family, max_family_prob), 1 - _FALSE_ACCEPT_RATE
        ).alias("cut"),
    )
    best = min(results.collect(), key=lambda result: result["loss"])
    threshold = max(best["cut"], model.min_confidence)
    return replace(model, temperature=best["temperature"], min_confidence=threshold)


def _softmax(logits: Column, temperature: Column) -> Column:
    def normalise(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return evaluate_once(
            total, lambda total: F.transform(weights, lambda weight: weight / total)
        )

    def exponentiate(max_logit: Column) -> Column:
        return F.transform(
            logits, lambda logit: F.exp((logit - max_logit) / temperature)
        )

    return evaluate_once(evaluate_once(F.array_max(logits), exponentiate), normalise)


def _hash_slot(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(_TABLE_SLOTS))
