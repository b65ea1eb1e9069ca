"""Predict whether and in which round an athlete is drafted, from position and test results.

One multinomial logistic regression over eight outcomes (undrafted, rounds 1
to 7) answers both questions: the probability of being drafted is one minus
the probability of the undrafted outcome, and the likeliest outcome is the
prediction. As rounds are ordered, the median of their probabilities also tells
in which round an athlete goes if drafted at all. Training is Spark ML: missing measurements are filled with the training
rows' median (one distributed quantile-sketch aggregate; 0 for a column
with no value at all) and flagged, each test is also compared with the
median of the athlete's position, the position is one-hot encoded, and the
optimizer aggregates gradients across partitions, so the fit scales with
the table.

Rows are split into training and held-out rows by a hash of the athlete's
name and draft year, so an athlete's repeated rows fall on one side and the
split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.draft import UNDRAFTED, draft_round_number, strip_id_suffix
from sprintlake.functions.numbers import MISSING_TOKEN, to_double
from sprintlake.functions.text import trim_ctl
from sprintlake.sources.workspace import checkpointed

# Test results used as features.
FEATURES = (
    "age",
    "height",
    "weight",
    "sprint_40yd",
    "vertical_jump",
    "bench_press_reps",
    "broad_jump",
    "agility_3cone",
    "shuttle",
    "bmi",
)

# Test results also measured against the median of the athlete's position,
# since a good time for a lineman is a poor one for a receiver.
RELATIVE_FEATURES = (
    "sprint_40yd",
    "weight",
    "height",
    "vertical_jump",
    "broad_jump",
    "bench_press_reps",
    "agility_3cone",
    "shuttle",
)

# One row in this many is held out for evaluation.
HOLDOUT_EVERY = 5


def model_frame(raw: DataFrame) -> DataFrame:
    """Features, outcome label and split of every historical row.

    ``outcome`` is 0 for an ``NA`` draft field, the round 1 to 7 for a
    well-formed one, and NULL otherwise (malformed or supplemental picks are
    scored but not trained on).
    """
    draft = trim_ctl("drafted_tm_rnd_yr")
    round_no = draft_round_number("drafted_tm_rnd_yr")
    outcome = F.when(draft == MISSING_TOKEN, F.lit(0.0)).when(round_no.between(1, 7), round_no.cast("double"))
    player = strip_id_suffix("player")
    year = trim_ctl("year")
    held_out = F.pmod(F.xxhash64(player, year), F.lit(HOLDOUT_EVERY)) == 0
    return raw.select(
        player.alias("player"),
        trim_ctl("position").alias("position"),
        F.upper(trim_ctl("position")).alias("position_code"),
        year.alias("year"),
        *[to_double(c).alias(c) for c in FEATURES],
        *[to_double(c).isNull().cast("double").alias(f"{c}_missing") for c in FEATURES],
        outcome.alias("outcome"),
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def outcome_pipeline(reg_param: float = 0.001, max_iter: int = 50) -> Pipeline:
    """Encoding, feature assembly and the multinomial model as one Spark ML pipeline.

    Expects the ``<feature>_imputed`` and ``<feature>_vs_position`` columns
    made by ``fill_missing`` and ``add_position_relative``.
    """
    imputed = [f"{c}_imputed" for c in FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCol="position_code", outputCol="position_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["position_index"], outputCols=["position_vector"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[
                    *imputed,
                    *[f"{c}_missing" for c in FEATURES],
                    *[f"{c}_vs_position" for c in RELATIVE_FEATURES],
                    "position_vector",
                ],
                outputCol="features",
            ),
            LogisticRegression(
                featuresCol="features",
                labelCol="outcome",
                family="multinomial",
                regParam=reg_param,
                maxIter=max_iter,
            ),
        ]
    )


def training_rows(frame: DataFrame) -> DataFrame:
    """Rows of the training split with a known outcome."""
    return frame.filter((F.col("split") == "train") & F.col("outcome").isNotNull())


def fill_missing(frame: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``<feature>_imputed``: the value, or the reference rows' approximate median when missing.

    The medians are one aggregate over ``reference`` (one number per
    feature, 0.0 for a feature with no value).
    """
    medians = reference.agg(*[F.percentile_approx(c, 0.5, 1000).alias(c) for c in FEATURES]).first()
    return frame.select(
        "*",
        *[
            F.coalesce(F.col(c), F.lit(float(medians[c]) if medians[c] is not None else 0.0)).alias(f"{c}_imputed")
            for c in FEATURES
        ],
    )


def add_position_relative(frame: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``<feature>_vs_position``: the value minus the median of its position in ``reference``.

    The medians are one aggregate per position code (a few dozen rows),
    sent to all tasks, so that athletes stay where they are and a common
    position doesn't fill one task; a missing value or an unseen position gives 0.
    """
    medians = reference.groupBy("position_code").agg(
        *[F.percentile_approx(c, 0.5, 1000).alias(f"{c}_position_median") for c in RELATIVE_FEATURES]
    )
    joined = frame.join(F.broadcast(medians), "position_code", "left")
    return joined.select(
        *frame.columns,
        *[
            F.coalesce(F.col(c) - F.col(f"{c}_position_median"), F.lit(0.0)).alias(f"{c}_vs_position")
            for c in RELATIVE_FEATURES
        ],
    )


def fit_outcome_model(frame: DataFrame) -> PipelineModel:
    """Fit the pipeline on the training rows that have a known outcome (``frame`` already filled)."""
    return outcome_pipeline().fit(training_rows(frame))


def score_athletes(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Every row with its predicted outcome and probability of being drafted.

    Columns: player, position, year, split, actual, predicted, p_drafted,
    round_if_drafted, where actual and predicted are ``Undrafted`` or the round
    as text, and round_if_drafted is the round by which half of the probability
    of being drafted is reached.
    """

    def label(c: str):
        return F.when(F.col(c) == 0, F.lit(UNDRAFTED)).otherwise(F.col(c).cast("int").cast("string"))

    scored = model.transform(frame).withColumn("p", vector_to_array("probability"))
    by_round = F.transform(F.sequence(F.lit(1), F.size("p") - 1), lambda r: F.aggregate(F.slice("p", 2, r), F.lit(0.0), lambda a, x: a + x))
    half = (1.0 - F.get("p", F.lit(0))) / 2
    return scored.select(
        "player",
        "position",
        "year",
        "split",
        label("outcome").alias("actual"),
        label("prediction").alias("predicted"),
        (1.0 - F.get("p", F.lit(0))).alias("p_drafted"),
        F.least(1 + F.size(F.filter(by_round, lambda upto: upto < half)), F.size("p") - 1).alias("round_if_drafted"),
    )


def draft_outcome_scores(raw: DataFrame) -> DataFrame:
    """Fit on the training rows of the historical feed and score every row."""
    frame = checkpointed(model_frame(raw))
    train = training_rows(frame)
    prepared = add_position_relative(fill_missing(frame, train), train)
    return score_athletes(fit_outcome_model(prepared), prepared)
