"""Labels and bands used by the daily ETL and the experiment segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age band labels: under 25, 25 to 34, and the rest (unknown age included).
AGE_UNDER_25 = "25-"
AGE_25_TO_34 = "25-35"
AGE_35_PLUS = "35+"


def gender_label(col: str = "gender") -> Column:
    """0 is 'male'; any other code is 'female'."""
    return F.when(F.col(col) == 0, F.lit("male")).otherwise(F.lit("female"))


def age_band(col: str = "age") -> Column:
    """'25-' under 25, '25-35' from 25 to 34, '35+' otherwise, NULL age included."""
    age = F.col(col)
    return (F.when(age < 25, F.lit(AGE_UNDER_25))
            .when(age < 35, F.lit(AGE_25_TO_34))
            .otherwise(F.lit(AGE_35_PLUS)))


def ctr_segment(ctr: Column, threshold: float) -> Column:
    """'high_ctr' strictly above the threshold, 'low_ctr' otherwise (NULL included)."""
    return F.when(ctr > F.lit(float(threshold)), F.lit("high_ctr")).otherwise(F.lit("low_ctr"))


def is_view(col: str = "action") -> Column:
    return F.col(col) == F.lit("view")


def is_like(col: str = "action") -> Column:
    return F.col(col) == F.lit("like")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
