"""Column functions and p-value helpers against known values."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.functions import draws, timecols
from feedpulse.functions.distributions import normal_two_sided, student_t_two_sided
from feedpulse.functions.hashing import md5_bucket
from feedpulse.functions.labels import age_band, gender_label
from feedpulse.plans.reports import ctr_percent


def test_student_t_tails():
    t = [1.0, 2.228139, 2.0, 1.414214, 1.968390, 1.566699]
    dof = [1.0, 10.0, 998.0, 5.515763, 4.926068, 4.270588]
    want = [0.5, 0.05, 0.045771, 0.211183, 0.107002, 0.187767]
    got = student_t_two_sided(t, dof)
    assert np.allclose(got, want, atol=1e-6)


def test_student_t_extremes():
    # Tiny tails keep their precision; huge dof approaches the normal tail.
    assert 0 < student_t_two_sided([40.0], [50.0])[0] < 1e-30
    assert abs(student_t_two_sided([1.96], [1e7])[0] - normal_two_sided([1.96])[0]) < 1e-6
    assert np.isnan(student_t_two_sided([np.nan], [3.0])[0])


def test_normal_tail_with_continuity():
    assert abs(normal_two_sided([1.168697])[0] - 0.242526) < 1e-6
    # A negative corrected z caps the p-value at 1.
    assert normal_two_sided([-0.2])[0] == 1.0


def test_md5_buckets_match_the_full_digest(spark):
    ids = [0, 1, 2, 3, 42, 1000, 123456]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = {r.user_id: r.b for r in df.select("user_id", md5_bucket(F.col("user_id"), "exp_mess_1", 100).alias("b")).collect()}
    assert [got[i] for i in ids] == [10, 92, 18, 51, 71, 83, 1]


def test_md5_buckets_against_python(spark):
    import hashlib
    ids = list(range(0, 5000, 7)) + [2**40 + 3, 10**15]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    for n in (7, 100, 2**31 - 1):
        got = {r.user_id: r.b for r in df.select("user_id", md5_bucket(F.col("user_id"), "salt-x", n).alias("b")).collect()}
        for i in ids:
            assert got[i] == int(hashlib.md5(f"{i}-salt-x".encode()).hexdigest(), 16) % n


def test_age_bands_and_gender_labels(spark):
    df = spark.createDataFrame([(24, 0), (25, 1), (34, 1), (35, 0), (None, 2)], "age int, gender int")
    rows = df.select(age_band().alias("a"), gender_label().alias("g")).collect()
    assert [r.a for r in rows] == ["25-", "25-35", "25-35", "35+", "35+"]
    assert [r.g for r in rows] == ["male", "female", "female", "male", "female"]


def test_ctr_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.15949,), (0.00125,), (0.5,), (None,)], "c double")
    got = [r.p for r in df.select(ctr_percent(F.col("c")).alias("p")).collect()]
    assert got == ["15.9%", "0.1%", "50.0%", None]


def test_poisson_draws_have_unit_mean_and_variance(spark):
    df = (spark.range(200).withColumnRenamed("id", "user")
          .withColumn("r", F.explode(F.sequence(F.lit(0), F.lit(999))))
          .select(draws.poisson1(F.lit(42), F.col("user"), F.col("r")).alias("w")))
    m = df.agg(F.avg("w").alias("m"), F.var_pop("w").alias("v")).first()
    assert abs(m.m - 1) < 0.01 and abs(m.v - 1) < 0.02


def test_poisson_cdf():
    c = draws.poisson_cdf(1.0, 3)
    assert c[0] == pytest.approx(np.exp(-1)) and c[3] == pytest.approx(np.exp(-1) * (1 + 1 + 0.5 + 1 / 6))


def test_slots_and_clock():
    assert timecols.last_completed_slot("2024-04-25 14:50:00") == dt.datetime(2024, 4, 25, 14, 30)
    assert timecols.last_completed_slot("2024-04-25 00:05:00") == dt.datetime(2024, 4, 24, 23, 45)
    assert timecols.floor_to_slot("2024-04-25 14:45:00") == dt.datetime(2024, 4, 25, 14, 45)
