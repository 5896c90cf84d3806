"""Expected weights of offerings without a history of their own, from related earlier offerings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotpanel.functions.periods import CALENDAR
from lotpanel.session import materialize


def estimate_new_offerings(features: DataFrame) -> DataFrame:
    """First-time offerings with the weight to expect and what it is based on.

    ``estimate`` is the mean weight of earlier offerings of the same course, else the
    instructor's mean so far, else the median of all earlier weights (``overall``); ``basis``
    says which. Only earlier semesters count, and an offering's own weight never does. Both
    are NULL where nothing is known yet.

    Earlier weights are summed up per course and semester, and counted per weight and semester,
    so a course or a weight that fills much of the table stays small.
    """
    rows = materialize(features.select("semester_code", "course_key", "semester_ordinal", "course_id",
                                       "semesters_offered", "instructor_avg_cutoff", "cutoff_weight"))
    earlier = Window.partitionBy("course_id").orderBy("semester_ordinal").rowsBetween(Window.unboundedPreceding, -1)
    of_course = (rows.groupBy("course_id", "semester_ordinal")
                 .agg(F.sum("cutoff_weight").alias("total"), F.count("cutoff_weight").alias("known"))
                 .select("course_id", "semester_ordinal",
                         F.try_divide(F.sum("total").over(earlier), F.sum("known").over(earlier)).alias("of_course")))
    later = F.sequence(F.col("semester_ordinal") + 1, F.lit(len(CALENDAR)))
    overall = (rows.where(F.col("cutoff_weight").isNotNull() & (F.col("semester_ordinal") < len(CALENDAR)))
               .groupBy("semester_ordinal", "cutoff_weight").count()
               .select(F.explode(later).alias("semester_ordinal"), "cutoff_weight", "count")
               .groupBy("semester_ordinal").agg(F.percentile("cutoff_weight", F.lit(0.5), F.col("count")).alias("overall")))
    basis = (F.when(F.col("of_course").isNotNull(), "course").when(F.col("instructor_avg_cutoff").isNotNull(), "instructor")
             .when(F.col("overall").isNotNull(), "overall"))
    return (rows.where("semesters_offered = 1").join(of_course, ["course_id", "semester_ordinal"], "left")
            .join(overall, "semester_ordinal", "left")
            .select("semester_code", "course_key", F.coalesce("of_course", "instructor_avg_cutoff", "overall").alias("estimate"),
                    basis.alias("basis"), "cutoff_weight", "overall"))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """Per basis: offerings with a known weight, mean absolute error, and that of the overall median on the same rows."""
    error = lambda column: F.avg(F.abs(F.col(column) - F.col("cutoff_weight")))
    return estimates.where("basis is not null and cutoff_weight is not null").groupBy("basis").agg(
        F.count(F.lit(1)).alias("n"), error("estimate").alias("mae"), error("overall").alias("overall_mae"))
