"""Detect licences in documents using the Dice coefficient over word bigrams.

A notice is usually a small part of its document, so templates are compared with each sentence, line
and paragraph as well as the whole text. Two sets of a and b bigrams cannot score more than
2 min(a, b) / (a + b), so templates are pruned by size before computing intersections. The whole
operation is one projection of built-in functions: a single scan and no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripledger.llm.license_templates import TEMPLATES, Template

# Templates are embedded in the query plan, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 10_000_000

# Spelling variants mapped to their canonical form.
_TEXT_REPLACEMENTS = {"licenc": "licens", "https:": "http:", " & ": " and "}
# Matches a copyright statement to the end of its sentence; these vary between copies of a licence.
_COPYRIGHT_PATTERN = r"copyright +(?:\(c\)|©|\d{4})(?:(?!all rights|\. )[^\n])*+"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# Sentence, line and paragraph delimiters.
_PASSAGE_DELIMITERS = (r"[.!?]\s|\n\s*\n", r"\n", r"\n\s*\n")


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licences declared in each ``doc_id, text`` row.

    Case, punctuation, line wrapping and copyright statements are ignored. A passage matches its
    most similar template if the score reaches ``threshold``. A document's matches are ranked by
    shared bigram count, so a full licence outranks a brief mention, then by Dice score and name.

    Produces one row per input row, even for null or duplicate IDs; empty input returns no rows.
    Texts are never truncated, and null or empty text has no licence. Templates with fewer than two
    words match nothing. Other columns are ignored.

    Returns:
        ``doc_id``; the best match's ``license`` and ``dice``, both null if there is none; and all
        ``licenses`` found, best first.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    min_dice = Fraction(threshold).limit_denominator()
    template_bigrams = _collect_template_bigrams(docs_df.sparkSession, templates)
    candidates = _typed_literal(
        template_bigrams, "array<struct<license: string, bigrams: array<string>>>"
    )
    anchors = {
        anchor
        for template in template_bigrams
        for anchor in _select_anchor_bigrams(template["bigrams"], min_dice)
    }

    def has_anchor(bigrams: Column) -> Column:
        return F.exists(bigrams, lambda bigram: bigram.isin(sorted(anchors)))

    def find_best_match(bigrams: Column) -> Column:
        return _best_match(bigrams, candidates, min_dice)

    text = F.col("text")
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            *[F.split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS],
        )
    )
    matches = F.array_compact(
        F.transform(F.filter(_bigram_sets(passages), has_anchor), find_best_match)
    )
    doc_has_anchor = F.exists(_bigram_lists(F.array(text)), has_anchor)
    sort_key_expr = "struct(-m.shared, -m.dice, m.license, m.dice)"
    return (
        docs_df.select("doc_id", _normalise_text(text).alias("text"))
        .select(
            "doc_id",
            F.when(doc_has_anchor, matches).otherwise(F.array()).alias("matches"),
        )
        .selectExpr(
            "doc_id", f"sort_array(transform(matches, m -> {sort_key_expr})) AS matches"
        )
        .selectExpr(
            "doc_id",
            "get(matches, 0).license AS license",
            "get(matches, 0).dice AS dice",
            "array_distinct(matches.license) AS licenses",
        )
    )


def _normalise_text(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _TEXT_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, _COPYRIGHT_PATTERN, " ")


def _bigram_lists(passages: Column) -> Column:
    """Return the word bigrams of each passage as space-joined strings."""

    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))

    words = F.transform(
        passages, lambda text: F.array_remove(F.split(text, _NON_WORD_PATTERN), "")
    )
    return F.transform(words, to_bigrams)


def _bigram_sets(passages: Column) -> Column:
    return F.transform(
        _bigram_lists(passages), lambda bigrams: F.array_distinct(bigrams)
    )


def _best_match(bigrams: Column, templates: Column, min_dice: Fraction) -> Column:
    """Return ``license, dice, shared`` for the best template, or null if none reaches ``min_dice``."""

    def sum_sizes(template: Column) -> Column:
        return F.size(bigrams).cast("long") + F.size(template["bigrams"])

    def meets_threshold(shared: Column, total: Column) -> Column:
        return (
            shared.cast("long") * (2 * min_dice.denominator)
            >= total * min_dice.numerator
        )

    def passes_size_filter(template: Column) -> Column:
        return meets_threshold(
            F.least(F.size(bigrams), F.size(template["bigrams"])), sum_sizes(template)
        )

    def compute_overlap(template: Column) -> Column:
        return F.struct(
            template["license"].alias("license"),
            F.size(F.array_intersect(bigrams, template["bigrams"])).alias("shared"),
            sum_sizes(template).alias("total"),
        )

    def add_sort_key(match: Column) -> Column:
        dice = 2 * match["shared"] / match["total"]
        fields = [match["license"].alias("license"), match["shared"].alias("shared")]
        return F.struct(-dice, *fields, dice.alias("dice"))

    overlaps = F.transform(F.filter(templates, passes_size_filter), compute_overlap)
    matches = F.filter(
        overlaps, lambda match: meets_threshold(match["shared"], match["total"])
    )
    return F.array_min(F.transform(matches, add_sort_key))


def _select_anchor_bigrams(bigrams: list[str], min_dice: Fraction) -> list[str]:
    """Select enough template bigrams that any match must contain one, preferring longer (rarer) ones."""
    min_overlap = math.ceil(len(bigrams) * min_dice / (2 - min_dice))
    return sorted(bigrams, key=len, reverse=True)[: len(bigrams) - min_overlap + 1]


def _collect_template_bigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> list[dict]:
    """Collect each template's ``license`` and ``bigrams``, using the same expressions as for documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARACTERS} characters.")
    records = [template._asdict() for template in templates]
    rows = F.inline(
        _typed_literal(records, "array<struct<license: string, text: string>>")
    )
    bigrams = _bigram_sets(F.array(_normalise_text(F.col("text"))))[0].alias("bigrams")
    templates_df = (
        spark.range(1, numPartitions=1).select(rows).select("license", bigrams)
    )
    return [row.asDict() for row in templates_df.collect()]


def _typed_literal(value: list[dict], data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
