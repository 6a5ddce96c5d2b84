"""Suggest a cost centre for lines that lack one.

The number of cost centres, travellers and projects grows with the data, so the model is a lookup
table rather than a classifier with one weight per class. It maps each traveller and project to a
cost centre by weighted vote over their lines. Recent travel has a higher weight, because people
change departments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import FeedLines
from tripledger.functions.aggregates import row_count
from tripledger.functions.text import folded, trim_to_null
from tripledger.operators.rows import lookup_join
from tripledger.sinks.tables import write_table
from tripledger.sources.tables import typed_lines

_FEATURES = ("traveller", "project")

# Vote weights decay exponentially with age, for at most _MAX_HALF_LIVES half-lives.
_HALF_LIFE_DAYS = 30
_MAX_HALF_LIVES = 24


def _lines(tables: FeedLines) -> DataFrame:
    fields = ("feed", "line_id", "posting_date", "travel_date", "traveller")
    return typed_lines(tables, *fields, "project_no", "cost_centre").select(
        *fields,
        folded("project_no").alias("project"),
        trim_to_null("cost_centre").alias("actual"),
    )


def _fit(training: DataFrame, as_of: date) -> DataFrame:
    half_lives = f"datediff(DATE'{as_of}', travel_date) DIV {_HALF_LIFE_DAYS}"
    decay_exponent = f"int(greatest(least({half_lives}, {_MAX_HALF_LIVES}), 0))"
    stack_args = ", ".join(f"'{feature}', {feature}" for feature in _FEATURES)
    votes = (
        training.selectExpr(
            "actual",
            f"decimal(shiftleft(1, {_MAX_HALF_LIVES} - {decay_exponent})) AS weight",
            f"stack({len(_FEATURES) + 1}, {stack_args}, 'any', '') AS (kind, clue)",
        )
        .filter("clue IS NOT NULL")
        .groupBy("kind", "clue", "actual")
        .agg(F.expr("double(sum(weight)) AS weight"), row_count("lines"))
    )
    # Confidence is the top cost centre's share of the weight, discounted for small samples.
    return votes.groupBy("kind", "clue").agg(
        F.expr("min(struct(-weight, actual)).actual AS suggested"),
        F.expr(
            "max(weight) / sum(weight) * sum(lines) / (sum(lines) + 0.1D) AS confidence"
        ),
    )


def _predict(lines: DataFrame, model: DataFrame) -> DataFrame:
    vote_sql = "struct(confidence, suggested)"
    for feature in _FEATURES:
        votes = (
            model.filter(f"kind = '{feature}'")
            .selectExpr("clue", vote_sql)
            .toDF(feature, f"by_{feature}")
        )
        lines = lookup_join(lines, votes, [feature], "left")
    best_vote = F.greatest(*[f"by_{feature}" for feature in _FEATURES])
    fallback_vote = model.filter("kind = 'any'").selectExpr(vote_sql).scalar()
    return lines.withColumn("vote", F.coalesce(best_vote, fallback_vote))


def suggest_cost_centres(
    tables: FeedLines, holdout_start: date, model_path: str
) -> DataFrame:
    """Train on coded lines, save the model, and suggest cost centres for holdout and uncoded lines.

    Lines posted on or after ``holdout_start`` are excluded from training. Each line gets the
    traveller or project suggestion with the higher confidence, falling back to the top cost centre
    overall.
    """
    lines = _lines(tables)
    needs_prediction = (
        f"actual IS NULL OR (posting_date >= DATE'{holdout_start}') IS TRUE"
    )
    model = write_table(
        _fit(lines.filter(f"NOT ({needs_prediction})"), holdout_start), model_path
    )
    return _predict(lines.filter(needs_prediction), model).selectExpr(
        "feed",
        "line_id",
        "IF(actual IS NULL, 'missing', 'test') AS role",
        "actual",
        "vote.suggested",
        "vote.confidence",
    )
