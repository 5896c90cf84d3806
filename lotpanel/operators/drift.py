"""How far the features of held-out semesters have moved from the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotpanel.functions.periods import TEST_CODES, VALIDATION_CODES
from lotpanel.operators.features import FEATURE_COLUMNS
from lotpanel.session import stage

HELD_OUT = VALIDATION_CODES + TEST_CODES
DRIFT_FEATURES = ["grade_level", "credits"] + FEATURE_COLUMNS[FEATURE_COLUMNS.index("cutoff_weight") + 1:]
TRAIN = "train"


def feature_drift(features: DataFrame) -> DataFrame:
    """Per held-out semester and feature: share of missing values, shift of the mean and share of unseen values.

    Training rows are those with a weight outside the held-out semesters. ``shift`` is in standard
    deviations of the training rows, for numbers; ``unseen_share`` is for text: values that no
    training row has, which a saved model treats as missing.
    """
    texts = [c for c in DRIFT_FEATURES if isinstance(features.schema[c].dataType, StringType)]
    code = F.col("semester_code")
    group = F.when(code.isin(HELD_OUT), code).when(F.col("cutoff_weight").isNotNull(), TRAIN)
    rows = stage(features.select(group.alias("grp"), *DRIFT_FEATURES).where("grp IS NOT NULL"), "feature_drift")

    none = F.lit(None).cast("double")
    shares = [F.struct(
        F.lit(c).alias("feature"), (F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias("null_share"),
        (none if c in texts else F.avg(c)).alias("mean"), (none if c in texts else F.stddev_samp(c)).alias("deviation"))
        for c in DRIFT_FEATURES]
    stats = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.array(*shares).alias("s")).select(
        "grp", "n", F.inline("s"))

    values = rows.select("grp", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in texts])))
    per_value = values.where("value IS NOT NULL").groupBy("feature", "value").agg(
        F.count_if(F.col("grp") == TRAIN).alias("seen"),
        F.array(*[F.struct(F.lit(c).alias("grp"), F.count_if(F.col("grp") == c).alias("times")) for c in HELD_OUT]).alias("held"))
    unseen = per_value.where("seen = 0").select("feature", F.inline("held")).groupBy("grp", "feature").agg(
        F.sum("times").alias("unseen"))

    train = stats.where(F.col("grp") == TRAIN).select(
        "feature", F.col("null_share").alias("train_null_share"), F.col("mean").alias("train_mean"),
        F.col("deviation").alias("train_deviation"))
    return (stats.where(F.col("grp") != TRAIN).join(train, "feature", "left").join(unseen, ["grp", "feature"], "left")
            .select(F.col("grp").alias("semester_code"), "feature", "null_share", "train_null_share",
                    ((F.col("mean") - F.col("train_mean")) / F.nullif("train_deviation", F.lit(0.0))).alias("shift"),
                    F.when(F.col("feature").isin(texts), F.coalesce("unseen", F.lit(0)) / F.col("n")).alias("unseen_share")))
