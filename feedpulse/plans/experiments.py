"""Experiment analysis: units, CTR transforms, tests, histograms and segments.

An experiment is one row of the registry (arms, period, hashing salt and
bucket count). Its row is read once as control metadata; the feed is then
filtered by the experiment's period (pushed into the scan) and arms.
"""

from __future__ import annotations

from dataclasses import dataclass
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import ts_lit
from feedpulse.operators import experiments as X
from feedpulse.operators import histogram, ranks, segments, significance
from feedpulse.plans import defaults as D
from feedpulse.sources.logs import read_experiments, read_feed, where_days
from feedpulse.sources.stage import materialize

ARM = X.ARM
SEGMENT_ATTRIBUTES = ["country", "os", "source", "age", "gender"]


@dataclass(frozen=True)
class Experiment:
    exp_id: int
    name: str
    kind: str
    start_date: dt.date
    end_date: dt.date
    control: int
    treatment: int
    salt: str
    n_buckets: int

    @property
    def arms(self) -> list[int]:
        return [self.control, self.treatment]


def load_experiment(spark: SparkSession, data_dir: str, exp_id: int) -> Experiment:
    """Read one registry row (a handful of scalars) to parametrize the plans."""
    rows = read_experiments(spark, data_dir).where(F.col("exp_id") == F.lit(int(exp_id))).collect()
    if not rows:
        raise KeyError(f"experiment {exp_id} is not in the registry")
    r = rows[0]
    return Experiment(r["exp_id"], r["name"], r["kind"], r["start_date"], r["end_date"],
                      r["control_group"], r["treatment_group"], r["salt"], r["n_buckets"])


def experiment_units(spark: SparkSession, data_dir: str, exp: Experiment,
                     attributes=()) -> DataFrame:
    """Units (per user and arm: likes, views, ctr) of the experiment's two arms and period.

    The analyses read the units from several branches (pooled rates, moments,
    rank counts, pools), so they are materialized once: the feed's period is
    scanned and aggregated a single time per experiment.
    """
    rows = X.experiment_rows(read_feed(spark, data_dir), exp.start_date, exp.end_date, exp.arms)
    return materialize(X.user_ctr(rows, attributes))


# ------------------------------------------------------------------ units and transforms

def active_users(spark: SparkSession, data_dir: str, start=D.AA_PERIOD[0],
                 end=D.AA_PERIOD[1]) -> DataFrame:
    """Distinct users with any feed row in [start, end]."""
    return X.active_users(X.experiment_rows(read_feed(spark, data_dir), start, end))


ACTIVE_USERS_SQL = """
SELECT DISTINCT user_id FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2024-04-15' AND DATE '2024-04-21'
"""


def user_ctr(spark: SparkSession, data_dir: str, start=D.AB_PERIOD[0], end=D.AB_PERIOD[1],
             arms=None) -> DataFrame:
    """Per user and arm over [start, end]: likes, views and ctr; optionally chosen arms only."""
    return X.user_ctr(X.experiment_rows(read_feed(spark, data_dir), start, end, arms))


_UNITS_SQL = """
SELECT user_id, exp_group, count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views,
       count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' {arms}
GROUP BY 1, 2
"""

USER_CTR_SQL = _UNITS_SQL.format(start="2024-04-22", end="2024-04-28", arms="")


def user_ctr_attributes(spark: SparkSession, data_dir: str, start=D.AB_PERIOD[0],
                        end=D.AB_PERIOD[1], arm: int = D.SEGMENT_ARM) -> DataFrame:
    """Units of one arm per user and attribute set (country, os, source, age, gender)."""
    rows = X.experiment_rows(read_feed(spark, data_dir), start, end, [arm])
    return X.user_ctr(rows, SEGMENT_ATTRIBUTES)


USER_CTR_ATTRIBUTES_SQL = """
SELECT user_id, exp_group, country, os, source, age, gender,
       count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views,
       count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-04-22' AND DATE '2024-04-28' AND exp_group = 2
GROUP BY ALL
"""


def ctr_summary_by_arm(spark: SparkSession, data_dir: str, start=D.AA_PERIOD[0],
                       end=D.AA_PERIOD[1]) -> DataFrame:
    """Per arm: count, mean, std, min, quartiles and max of user CTR."""
    units = materialize(user_ctr(spark, data_dir, start, end))
    return ranks.describe(units, "ctr", [ARM])


_DESCRIBE_SQL = """
SELECT exp_group, count({counted})::BIGINT AS n, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min,
       quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q75,
       max({v}) AS max
FROM ({units}) GROUP BY 1
"""

CTR_SUMMARY_BY_ARM_SQL = _DESCRIBE_SQL.format(
    v="ctr", counted="ctr", units=_UNITS_SQL.format(start="2024-04-15", end="2024-04-21", arms=""))


def boundary_ctr_counts(spark: SparkSession, data_dir: str, start=D.AA_PERIOD[0],
                        end=D.AA_PERIOD[1]) -> DataFrame:
    """Per arm: units, and units with CTR exactly 0, exactly 1, or none."""
    return X.boundary_counts(user_ctr(spark, data_dir, start, end))


BOUNDARY_CTR_COUNTS_SQL = """
SELECT exp_group, count(*)::BIGINT AS n_users, count_if(ctr = 0)::BIGINT AS n_zero,
       count_if(ctr = 1)::BIGINT AS n_one, count_if(ctr IS NULL)::BIGINT AS n_null
FROM (""" + _UNITS_SQL.format(start="2024-04-15", end="2024-04-21", arms="") + """) GROUP BY 1
"""


def arm_global_ctr(spark: SparkSession, data_dir: str, start=D.AB_PERIOD[0],
                   end=D.AB_PERIOD[1]) -> DataFrame:
    """Pooled CTR per arm: total likes over total views."""
    return X.pooled_ctr(user_ctr(spark, data_dir, start, end))


ARM_GLOBAL_CTR_SQL = """
SELECT exp_group, count(DISTINCT user_id)::BIGINT AS n_users, count_if(action = 'like')::BIGINT AS likes,
       count_if(action = 'view')::BIGINT AS views,
       count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS global_ctr
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-04-22' AND DATE '2024-04-28' GROUP BY 1
"""


def _ab_units_sql(exp_id: int = D.AB_EXPERIMENT) -> str:
    return f"""
SELECT user_id, exp_group, count_if(action = 'like')::BIGINT AS likes, count_if(action = 'view')::BIGINT AS views,
       count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions f JOIN experiments e ON e.exp_id = {exp_id}
 AND CAST(f.time AS DATE) BETWEEN e.start_date AND e.end_date
 AND f.exp_group IN (e.control_group, e.treatment_group)
GROUP BY 1, 2
"""


def smoothed_ctr(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                 alpha: float = D.SMOOTHING_ALPHA) -> DataFrame:
    """Per unit of the experiment: ctr smoothed toward the unit's own arm's pooled CTR."""
    exp = load_experiment(spark, data_dir, exp_id)
    return X.smoothed_ctr(experiment_units(spark, data_dir, exp), alpha).select(
        "user_id", ARM, "likes", "views", "ctr", "smoothed_ctr")


SMOOTHED_CTR_SQL = f"""
WITH u AS ({_ab_units_sql()}),
g AS (SELECT exp_group, sum(likes) / NULLIF(sum(views), 0) AS g FROM u GROUP BY 1)
SELECT user_id, u.exp_group, likes, views, ctr, (likes + 5 * g) / (views + 5) AS smoothed_ctr
FROM u JOIN g USING (exp_group)
"""


def linearized_likes(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT) -> DataFrame:
    """Per unit: likes minus the control arm's pooled CTR times views."""
    exp = load_experiment(spark, data_dir, exp_id)
    return X.linearized_likes(experiment_units(spark, data_dir, exp), exp.control).select(
        "user_id", ARM, "likes", "views", "linearized_likes")


LINEARIZED_LIKES_SQL = f"""
WITH u AS ({_ab_units_sql()}),
gc AS (SELECT sum(likes) / NULLIF(sum(views), 0) AS g FROM u
       WHERE exp_group = (SELECT control_group FROM experiments WHERE exp_id = 5102))
SELECT user_id, exp_group, likes, views, likes - (SELECT g FROM gc) * views AS linearized_likes FROM u
"""


def hash_buckets(spark: SparkSession, data_dir: str, salt: str = D.SALT,
                 n_buckets: int = D.N_BUCKETS) -> DataFrame:
    """Each distinct user's bucket: MD5 of '<user_id>-<salt>' as a 128-bit integer, modulo n_buckets."""
    users = read_feed(spark, data_dir).select("user_id").distinct()
    return X.hash_buckets(users, salt, n_buckets).select("user_id", "bucket")


def _md5_bucket_sql(id_expr: str, salt_expr: str, n_expr: str) -> str:
    h = f"md5(CAST({id_expr} AS VARCHAR) || '-' || {salt_expr})"
    acc = "0::HUGEINT"
    for i in range(4):
        word = f"('0x' || substr({h}, {8 * i + 1}, 8))::HUGEINT"
        acc = f"(({acc}) * 4294967296 + {word}) % {n_expr}"
    return f"CAST({acc} AS INTEGER)"


HASH_BUCKETS_SQL = f"""
SELECT user_id, {_md5_bucket_sql('user_id', "'exp_mess_1'", '100')} AS bucket
FROM (SELECT DISTINCT user_id FROM feed_actions)
"""


def bucket_ctr(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT) -> DataFrame:
    """Per arm and non-empty hash bucket: units, likes, views and pooled bucket CTR."""
    exp = load_experiment(spark, data_dir, exp_id)
    return X.bucket_ctr(experiment_units(spark, data_dir, exp), exp.salt, exp.n_buckets)


BUCKET_CTR_SQL = f"""
WITH u AS ({_ab_units_sql()}),
b AS (SELECT u.*, {_md5_bucket_sql('user_id', "(SELECT salt FROM experiments WHERE exp_id = 5102)",
                                   "(SELECT n_buckets FROM experiments WHERE exp_id = 5102)")} AS bucket FROM u)
SELECT exp_group, bucket, count(*)::BIGINT AS n_users, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / NULLIF(sum(views), 0) AS bucket_ctr
FROM b GROUP BY 1, 2
"""


# ------------------------------------------------------------------ tests

def welch_ttest(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT) -> DataFrame:
    """Welch t-test of user CTR, treatment minus control."""
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp)
    return significance.welch_ttest(units, "ctr", ARM, exp.treatment, exp.control)


def mann_whitney_test(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT) -> DataFrame:
    """Mann-Whitney rank test of user CTR with tie and continuity corrections."""
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp)
    return significance.mann_whitney(units, "ctr", ARM, exp.treatment, exp.control)


def prob_superiority(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT) -> DataFrame:
    """P(random treatment user's CTR > random control user's), exact over all pairs, and P(tie)."""
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp)
    return significance.prob_superiority(units, "ctr", ARM, exp.treatment, exp.control)


PROB_SUPERIORITY_SQL = f"""
WITH u AS ({_ab_units_sql()}), e AS (SELECT * FROM experiments WHERE exp_id = 5102),
t AS (SELECT ctr FROM u, e WHERE exp_group = treatment_group AND ctr IS NOT NULL),
c AS (SELECT ctr FROM u, e WHERE exp_group = control_group AND ctr IS NOT NULL)
SELECT (SELECT count(*) FROM t)::BIGINT AS n_treatment, (SELECT count(*) FROM c)::BIGINT AS n_control,
       sum(CASE WHEN t.ctr > c.ctr THEN 1 ELSE 0 END) / count(*) AS p_greater,
       sum(CASE WHEN t.ctr = c.ctr THEN 1 ELSE 0 END) / count(*) AS p_tie
FROM t, c
"""


def welch_ttest_by_segment(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                           by: str = "os") -> DataFrame:
    """Welch t-test of user CTR within each value of os, source or country, in one pass."""
    if by not in ("os", "source", "country"):
        raise ValueError("by must be one of os, source, country")
    exp = load_experiment(spark, data_dir, exp_id)
    units = experiment_units(spark, data_dir, exp, attributes=[by])
    return (significance.welch_ttest(units, "ctr", ARM, exp.treatment, exp.control, by=[by])
            .withColumn("segment", F.col(by).cast("string"))
            .select("segment", "n_treatment", "n_control", "t", "dof", "p_value"))


def method_metrics(units: DataFrame, exp: Experiment, alpha: float = D.SMOOTHING_ALPHA) -> DataFrame:
    """The compared metrics in long format: (metric, exp_group, value).

    ctr, smoothed and linearized have one value per user; bucketed has one
    value per (arm, hash bucket).
    """
    smoothed = X.smoothed_ctr(units, alpha)
    lin = X.linearized_likes(smoothed, exp.control)
    per_user = lin.select(ARM, F.explode(F.array(
        F.struct(F.lit("ctr").alias("metric"), F.col("ctr").alias("value")),
        F.struct(F.lit("smoothed").alias("metric"), F.col("smoothed_ctr").alias("value")),
        F.struct(F.lit("linearized").alias("metric"), F.col("linearized_likes").alias("value")),
    )).alias("m")).select("m.metric", ARM, "m.value")
    buckets = X.bucket_ctr(units, exp.salt, exp.n_buckets).select(
        F.lit("bucketed").alias("metric"), ARM, F.col("bucket_ctr").alias("value"))
    return per_user.unionByName(buckets)


def compare_methods(long: DataFrame, exp: Experiment, welch_metrics, mw_metrics) -> DataFrame:
    """Welch and Mann-Whitney rows per metric: method, metric, n_treatment, n_control, statistic, p_value."""
    w = (significance.welch_ttest(long.where(F.col("metric").isin(*welch_metrics)), "value", ARM,
                                  exp.treatment, exp.control, by=["metric"])
         .select(F.lit("welch").alias("method"), "metric", "n_treatment", "n_control",
                 F.col("t").alias("statistic"), "p_value"))
    m = (significance.mann_whitney(long.where(F.col("metric").isin(*mw_metrics)), "value", ARM,
                                   exp.treatment, exp.control, by=["metric"])
         .select(F.lit("mann_whitney").alias("method"), "metric", "n_treatment", "n_control",
                 F.col("u").alias("statistic"), "p_value"))
    return w.unionByName(m)


def method_comparison(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT) -> DataFrame:
    """Welch on raw, smoothed, bucketed and linearized CTR; Mann-Whitney on the first three."""
    exp = load_experiment(spark, data_dir, exp_id)
    long = method_metrics(experiment_units(spark, data_dir, exp), exp)
    return compare_methods(long, exp, ["ctr", "smoothed", "bucketed", "linearized"],
                           ["ctr", "smoothed", "bucketed"])


# ------------------------------------------------------------------ distributions and segments

def ctr_histogram(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                  bins: int = 70) -> DataFrame:
    """Equal-width histogram of user CTR per arm, edges shared by both arms."""
    exp = load_experiment(spark, data_dir, exp_id)
    return histogram.equal_width_histogram(experiment_units(spark, data_dir, exp), "ctr", ARM, bins)


def ctr_histogram_auto(spark: SparkSession, data_dir: str,
                       exp_id: int = D.AB_EXPERIMENT) -> DataFrame:
    """Histogram of user CTR per arm with an automatic bin count: the smaller of the
    Freedman-Diaconis and Sturges widths over both arms' CTRs, edges shared by both arms."""
    exp = load_experiment(spark, data_dir, exp_id)
    return histogram.equal_width_histogram(experiment_units(spark, data_dir, exp), "ctr", ARM, "auto")


_HISTOGRAM_SQL = """
WITH u AS ({units}), b AS (SELECT min({v}) AS lo, max({v}) AS hi FROM u),
e AS (SELECT lo, hi, CASE WHEN hi > lo THEN {bins} ELSE 1 END AS nb FROM b WHERE lo IS NOT NULL),
g AS (SELECT DISTINCT exp_group FROM u),
grid AS (SELECT exp_group, i AS bin, lo, hi, nb, (hi - lo) / nb AS w
         FROM g, e, range(0, (SELECT nb FROM e)) r(i)),
c AS (SELECT exp_group, CAST(CASE WHEN e.hi > e.lo THEN least(greatest(floor(({v} - e.lo) / ((e.hi - e.lo) / e.nb)), 0), e.nb - 1)
                          ELSE 0 END AS INTEGER) AS bin, count(*) AS n
      FROM u, e WHERE {v} IS NOT NULL GROUP BY 1, 2)
SELECT grid.exp_group, CAST(grid.bin AS INTEGER) AS bin, lo + grid.bin * w AS lo,
       CASE WHEN grid.bin = nb - 1 THEN hi ELSE lo + (grid.bin + 1) * w END AS hi, coalesce(c.n, 0)::BIGINT AS n
FROM grid LEFT JOIN c ON c.exp_group = grid.exp_group AND c.bin = grid.bin
"""

CTR_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(units=_ab_units_sql(), v="ctr", bins=70)


def linearized_likes_histogram(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                               bins: int = 70) -> DataFrame:
    """Equal-width histogram of linearized likes per arm, edges shared by both arms."""
    exp = load_experiment(spark, data_dir, exp_id)
    lin = X.linearized_likes(experiment_units(spark, data_dir, exp), exp.control)
    return histogram.equal_width_histogram(lin, "linearized_likes", ARM, bins)


LINEARIZED_LIKES_HISTOGRAM_SQL = _HISTOGRAM_SQL.format(units=LINEARIZED_LIKES_SQL, v="linearized_likes", bins=70)


def _segment_units(spark, data_dir, start, end, arm):
    rows = X.experiment_rows(read_feed(spark, data_dir), start, end, [arm])
    return X.user_ctr(rows, SEGMENT_ATTRIBUTES)


def segment_profile(spark: SparkSession, data_dir: str, start=D.AB_PERIOD[0], end=D.AB_PERIOD[1],
                    arm: int = D.SEGMENT_ARM, threshold: float = D.SEGMENT_THRESHOLD) -> DataFrame:
    """High and low CTR segments of one arm's units, with mean likes, views, ctr, age and gender."""
    return segments.segment_profile(_segment_units(spark, data_dir, start, end, arm), threshold)


SEGMENT_PROFILE_SQL = """
WITH u AS (
  SELECT user_id, country, os, source, age, gender, count_if(action = 'like') AS likes,
         count_if(action = 'view') AS views, count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) AS ctr
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-04-22' AND DATE '2024-04-28' AND exp_group = 2
  GROUP BY ALL
)
SELECT CASE WHEN ctr > 0.2 THEN 'high_ctr' ELSE 'low_ctr' END AS segment, count(*)::BIGINT AS n_units,
       avg(likes) AS likes, avg(views) AS views, avg(ctr) AS ctr, avg(age) AS age, avg(gender) AS gender
FROM u GROUP BY 1
"""


def segment_crosstab(spark: SparkSession, data_dir: str, start=D.AB_PERIOD[0], end=D.AB_PERIOD[1],
                     arm: int = D.SEGMENT_ARM, threshold: float = D.SEGMENT_THRESHOLD) -> DataFrame:
    """Unit counts by CTR segment and os, source or country, zero-filled, with All margins."""
    return segments.segment_crosstab(_segment_units(spark, data_dir, start, end, arm),
                                     ("os", "source", "country"), threshold)


SEGMENT_CROSSTAB_SQL = """
WITH u AS (
  SELECT user_id, country, os, source, age, gender,
         CASE WHEN count_if(action = 'like') / NULLIF(count_if(action = 'view'), 0) > 0.2
              THEN 'high_ctr' ELSE 'low_ctr' END AS segment
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2024-04-22' AND DATE '2024-04-28' AND exp_group = 2
  GROUP BY user_id, country, os, source, age, gender
), l AS (
  SELECT 'os' AS attribute, segment, os AS value FROM u WHERE os IS NOT NULL
  UNION ALL SELECT 'source', segment, source FROM u WHERE source IS NOT NULL
  UNION ALL SELECT 'country', segment, country FROM u WHERE country IS NOT NULL
), s AS (SELECT DISTINCT attribute, segment FROM l UNION ALL SELECT DISTINCT attribute, 'All' FROM l),
v AS (SELECT DISTINCT attribute, value FROM l UNION ALL SELECT DISTINCT attribute, 'All' FROM l)
SELECT s.attribute, s.segment, v.value,
       (SELECT count(*) FROM l WHERE l.attribute = s.attribute
          AND (s.segment = 'All' OR l.segment = s.segment) AND (v.value = 'All' OR l.value = v.value))::BIGINT AS n_units
FROM s JOIN v ON s.attribute = v.attribute
"""


def smoothed_ctr_summary(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                         alpha: float = D.SMOOTHING_ALPHA) -> DataFrame:
    """Per arm: units, and mean, std, min, quartiles and max of smoothed user CTR.

    An arm without any view has no CTR to smooth toward: its units count, its statistics are NULL.
    """
    exp = load_experiment(spark, data_dir, exp_id)
    sm = X.smoothed_ctr(experiment_units(spark, data_dir, exp), alpha)
    summary = ranks.describe(sm, "smoothed_ctr", [ARM])
    sizes = sm.groupBy(ARM).agg(F.count(F.lit(1)).alias("n"))
    return summary.drop("n").join(sizes, ARM).select(summary.columns)


SMOOTHED_CTR_SUMMARY_SQL = _DESCRIBE_SQL.format(v="smoothed_ctr", counted="*", units=SMOOTHED_CTR_SQL)


def smoothed_ctr_histogram(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                           alpha: float = D.SMOOTHING_ALPHA) -> DataFrame:
    """Histogram of smoothed user CTR per arm, with an automatic number of bins shared by both arms.

    Beside the histogram of the raw CTR it shows what smoothing does to the distributions. An
    arm without any view has nothing to smooth toward and is left out.
    """
    exp = load_experiment(spark, data_dir, exp_id)
    smoothed = X.smoothed_ctr(experiment_units(spark, data_dir, exp), alpha).where("smoothed_ctr IS NOT NULL")
    return histogram.equal_width_histogram(smoothed, "smoothed_ctr", ARM, "auto")


SMOOTHED_CTR_HISTOGRAM_SQL = f"""
WITH u AS (SELECT exp_group, smoothed_ctr AS x FROM ({SMOOTHED_CTR_SQL}) WHERE smoothed_ctr IS NOT NULL),
b AS (
  SELECT min(x) AS lo, max(x) AS hi, count(*) AS n,
         quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM u
), e AS (
  SELECT lo, hi, CASE WHEN hi = lo THEN 1
                      ELSE ceil(greatest(log2(n) + 1, (hi - lo) * cbrt(n) / (2 * NULLIF(iqr, 0)))) END::INTEGER AS nb
  FROM b WHERE n > 0
), grid AS (
  SELECT exp_group, i::INTEGER AS bin, lo + i * (hi - lo) / nb AS lo,
         CASE WHEN i = nb - 1 THEN hi ELSE lo + (i + 1) * (hi - lo) / nb END AS hi
  FROM (SELECT DISTINCT exp_group FROM u), e, range(0, (SELECT nb FROM e)) r(i)
), c AS (
  SELECT exp_group, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / ((hi - lo) / nb)), nb - 1) END AS bin, count(*) AS n
  FROM u, e GROUP BY 1, 2
)
SELECT g.exp_group, g.bin, g.lo, g.hi, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN c ON c.exp_group = g.exp_group AND c.bin = g.bin
"""


def treatment_response_job(spark: SparkSession, data_dir: str, exp_id: int = D.AB_EXPERIMENT,
                           threshold: float = D.SEGMENT_THRESHOLD) -> DataFrame:
    """Whom an experiment helped or hurt: its users' moves between low and high CTR.

    Each arm's users are counted by their CTR segment in the period before the experiment, as
    long as the experiment itself, and in the experiment; in all and per os, source and country.
    Comparing the arms' moves shows which users the treatment changed.
    """
    exp = load_experiment(spark, data_dir, exp_id)
    before = exp.start_date - (exp.end_date - exp.start_date) - dt.timedelta(days=1)
    rows = where_days(read_feed(spark, data_dir), before, exp.end_date)
    rows = rows.where((F.col("time") < ts_lit(exp.start_date)) | F.col(ARM).isin(exp.arms))
    return segments.segment_moves(rows, exp.start_date, threshold=threshold)


TREATMENT_RESPONSE_SQL = """
WITH e AS (SELECT * FROM experiments WHERE exp_id = 5102),
rows AS (
  SELECT f.*, CAST(time AS DATE) >= e.start_date AS during FROM feed_actions f, e
  WHERE CAST(time AS DATE) BETWEEN e.start_date - (e.end_date - e.start_date + 1)::INTEGER AND e.end_date
    AND (CAST(time AS DATE) < e.start_date OR exp_group IN (e.control_group, e.treatment_group))
), segments AS (
  SELECT user_id, during, CASE WHEN during THEN exp_group END AS arm, count_if(action = 'view') AS views,
         CASE WHEN count_if(action = 'view') = 0 THEN 'no_views'
              WHEN count_if(action = 'like') / count_if(action = 'view') > 0.2 THEN 'high_ctr' ELSE 'low_ctr' END AS segment
  FROM rows GROUP BY ALL
), units AS (
  SELECT d.user_id, d.arm, d.views, d.segment, coalesce(b.segment, 'no_views') AS segment_before
  FROM segments d LEFT JOIN segments b ON b.user_id = d.user_id AND NOT b.during WHERE d.during
), named AS (
  SELECT DISTINCT user_id, exp_group AS arm, 'all' AS variable, 'all' AS value FROM rows WHERE during
  UNION SELECT user_id, exp_group, 'os', os FROM rows WHERE during AND os IS NOT NULL
  UNION SELECT user_id, exp_group, 'source', source FROM rows WHERE during AND source IS NOT NULL
  UNION SELECT user_id, exp_group, 'country', country FROM rows WHERE during AND country IS NOT NULL
)
SELECT arm AS exp_group, variable, value, segment_before, segment, count(*) AS n_users, avg(views) AS mean_views
FROM units JOIN named USING (user_id, arm) GROUP BY ALL
"""
