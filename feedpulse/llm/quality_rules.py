"""Quality rules for documents, with a corpus-wide language score.

Simple counts fail texts that are too short or repeat themselves. The rest is judged by a
log-likelihood ratio: how much more likely a text's words and word pairs are in trusted
text than in the raw corpus. Trusted texts are those without any symbol, repeated line or
repeated run of words. Every distinct n-gram has its own counts, so the evidence about a
rare one stays as clear in a large corpus as in a small one. A text is judged by what the
other texts say: its own n-grams are left out of the counts, and those found nowhere else
say nothing. The ratio is averaged over the text's n-grams, so long and short texts meet
the same threshold.

Everything is built from SQL functions. A text sends each distinct n-gram once, with its
count, to where the n-gram's counts are added up, and gets back one sum per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.sql_words import SPACES, split_words, with_run_hashes
from feedpulse.llm.storage import written

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Length of the runs that count as repeated; the hashes of eight words are built by doubling.
REPEAT_WINDOW = 8
#: Texts whose n-grams have a lower average log ratio are dropped.
LEAST_RATIO = -0.15
#: Trusted occurrences that every n-gram has in advance, so that one or two copies of a text decide little.
PRIOR = 5
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, hashes of words and word pairs, and the rule counts of every row.

    Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    texts = documents.select("doc_id", F.xxhash64(text).alias("text_key"), split_words(text, SPACES).alias("words"),
                                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                                F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                                (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    counted = (with_run_hashes(texts, 3)
               # Only texts with a repeated run sort their runs; equal ones then stand side by side.
               .withColumn("ordered", F.when(
                   F.size(F.array_distinct("runs_8")) < F.size("runs_8"),
                   F.array_sort(F.transform("runs_8", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
               .withColumn("starts", F.array_sort(F.array_distinct(F.flatten(F.zip_with(
                   "ordered", F.slice("ordered", 2, F.size("ordered")), _both_if_equal))))))
    repeated = F.aggregate(
        "starts", F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(REPEAT_WINDOW), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"])
    return counted.select(
        "doc_id", "text_key", F.col("hashes").alias("words"), F.col("runs_2").alias("pairs"), F.size("hashes").cast("long").alias("n_words"),
        "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"))


def _both_if_equal(run: Column, following: Column) -> Column:
    return (F.when(run["h"] == following["h"], F.array(run["at"], following["at"]))
            .otherwise(F.array().cast("array<int>")))


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def trusted() -> Column:
    return ~base_failed() & (F.col("n_symbols") == 0) & (F.col("n_dup_lines") == 0) & (F.col("n_repeat_words") == 0)


def text_grams(counts: DataFrame) -> DataFrame:
    """One row per text and distinct n-gram, with its count ``n``; the text's first row has the rule counts.

    A text without words has one row with a count of 0.
    """
    ordered = counts.withColumn("trusted", trusted()).withColumn("ordered", F.sort_array(F.concat("words", "pairs")))
    starts = ordered.drop("words", "pairs").withColumn("starts", F.filter(
        F.transform("ordered", lambda h, i: F.when((i == 0) | (F.get("ordered", i - 1) != h), i)), F.isnotnull))
    grams = F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda at, end: F.struct(
        F.get("ordered", at).alias("gram"), (F.coalesce(end, F.size("ordered")) - at).alias("n")))
    none = F.array(F.struct(F.xxhash64("doc_id", "text_key").alias("gram"), F.lit(0).alias("n")))
    return (starts.select("doc_id", "text_key", "trusted", *COUNTS,
                          F.posexplode(F.when(F.size("starts") > 0, grams).otherwise(none)).alias("at", "of"))
            .select("doc_id", "text_key", "trusted", "of.gram", "of.n",
                    *(F.when(F.col("at") == 0, F.col(c)).alias(c) for c in COUNTS)))


def text_scores(counts: DataFrame) -> DataFrame:
    """Rule counts of each distinct row, its number of ``copies``, and what other texts say of its n-grams.

    ``n_known`` n-grams occur in other texts, and ``log_odds`` is the sum of the logs of
    the trusted part of those occurrences, smoothed by ``PRIOR``.
    """
    everywhere = Window.partitionBy("gram")
    others = F.sum("n").over(everywhere) - F.col("n")
    others_trusted = F.sum(F.when(F.col("trusted"), F.col("n")).otherwise(0)).over(everywhere) - F.when(
        F.col("trusted"), F.col("n")).otherwise(0)
    known = (text_grams(counts).withColumn("others", others).withColumn("others_trusted", others_trusted)
             .where((F.col("others") > 0) | F.col("n_words").isNotNull()))
    return known.groupBy("doc_id", "text_key").agg(
        *(F.max(c).alias(c) for c in COUNTS), F.count("n_words").alias("copies"),
        F.sum(F.when(F.col("others") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("n") * F.log((F.col("others_trusted") + PRIOR) / (F.col("others") + PRIOR))).alias("log_odds"))


def judge(documents: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Counts, ``base_failed``, ``ratio`` and ``kept`` for every row of ``documents``.

    A text without words has ratio 0 and fails for its length. Repeated rows each give a row.
    """
    scores = written(text_scores(text_counts(documents)))
    n_grams = F.greatest(2 * F.col("n_words") - 1, F.lit(0))
    total = scores.agg(F.coalesce(F.sum(F.col("copies") * n_grams), F.lit(0)).alias("all_raw"),
                       F.coalesce(F.sum(F.when(trusted(), F.col("copies") * n_grams)), F.lit(0)).alias("all_trusted"))
    usual = F.log((F.col("all_trusted") + 1) / (F.col("all_raw") + 1))
    # Sums over a text's copies, so they are shared out again.
    ratio = F.try_divide(F.col("log_odds") - F.col("n_known") * usual, F.col("copies") * n_grams)
    scored = (scores.crossJoin(F.broadcast(total)).withColumn("ratio", F.coalesce(ratio, F.lit(0.0)))
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return scored.select(
        "doc_id", *COUNTS, base_failed().alias("base_failed"),
        (~base_failed() & (F.col("ratio") >= least_ratio)).alias("kept"), "ratio")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the figures behind each verdict."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
