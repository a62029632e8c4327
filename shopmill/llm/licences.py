"""Detect licence notices by classifying every paragraph and confirming predictions with templates.

The model and templates are literals in the query plan, so a scan is a single pass with no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.llm import licence_texts as texts
from shopmill.llm.licence_model import (
    CLASSES,
    NO_NOTICE,
    UNKNOWN,
    LicenceModel,
    ngrams,
    paragraphs,
)
from shopmill.operators.columns import array_constant, evaluate_once

MIN_SIMILARITY = 0.8


def find_licences(
    docs: DataFrame, model: LicenceModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id` and `notices`: paragraphs with a notice probability above 0.5.

    Each notice has a zero-based `paragraph` index, the `predicted` class with its `confidence`, and
    a `similarity`: the fraction of n-grams it contains from that class's best-matching template.
    Its `family` is the predicted class if both scores meet their thresholds, otherwise `unknown`.

    Null or empty text has no notices. Duplicate rows and rows with null ids are scanned as usual,
    and other columns are ignored.
    """
    templates = array_constant(
        _build_template_ngrams(docs.sparkSession), "array<array<string>>"
    )
    classes = array_constant(CLASSES, "string")

    def detect_notice(index: Column, terms: Column, probs: Column) -> Column:
        licence_probs = F.slice(probs, 2, len(CLASSES) - 1)
        confidence = F.array_max(licence_probs)
        best_class = F.array_position(licence_probs, confidence).cast("int")

        def compute_containment(template: Column) -> Column:
            return F.size(F.array_intersect(terms, template)) / F.size(template)

        def build_notice(similarity: Column) -> Column:
            is_confirmed = (confidence >= model.min_confidence) & (
                similarity >= min_similarity
            )
            return F.struct(
                index.alias("paragraph"),
                F.when(is_confirmed, classes[best_class])
                .otherwise(UNKNOWN)
                .alias("family"),
                classes[best_class].alias("predicted"),
                confidence.alias("confidence"),
                similarity.alias("similarity"),
            )

        similarity = F.coalesce(
            F.array_max(F.transform(templates[best_class], compute_containment)),
            F.lit(0.0),
        )
        return F.when(
            probs[CLASSES.index(NO_NOTICE)] < 0.5,
            evaluate_once(similarity, build_notice),
        )

    def classify_paragraph(paragraph: Column, index: Column) -> Column:
        def classify_terms(terms: Column) -> Column:
            notice = evaluate_once(
                model.probabilities(terms),
                lambda probs: detect_notice(index, terms, probs),
            )
            return F.when(F.size(terms) > 0, notice)

        return evaluate_once(ngrams(paragraph), classify_terms)

    notices = F.array_compact(F.transform(paragraphs(), classify_paragraph))
    # Explode a single-element array so a downstream filter does not re-evaluate the expression.
    return docs.select(
        F.col("doc_id").cast("long"), F.explode(F.array(notices)).alias("notices")
    )


def _build_template_ngrams(spark: SparkSession) -> list[list[list[str]]]:
    """Return the distinct n-grams of each class's names and clauses, ignoring leading articles."""

    def extract_ngrams(text: Column) -> Column:
        return F.array_distinct(ngrams(F.regexp_replace(text, "^(the|an?) ", "")))

    templates = [
        texts.NAMES.get(name, []) + texts.CLAUSES.get(name, []) for name in CLASSES
    ]
    templates_literal = array_constant(templates, "array<string>")
    ngrams_by_class = F.transform(
        templates_literal, lambda arr: F.transform(arr, extract_ngrams)
    )
    return spark.range(0, 1, 1, 1).select(ngrams_by_class).first()[0]
