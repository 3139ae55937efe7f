"""Profiling jobs over the prepared cutoffs: the training reshape,
distributions, counts, name variants and selectivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.text import strip_ws
from rankwise.operators import prepare as prep
from rankwise.operators.recommend import long_cutoffs
from rankwise.operators.stats import dense_rank_values, equal_width_histogram, exact_medians
from rankwise.plans.cutoffs import prepared
from rankwise.sources.sheets import CATEGORY_CODES, KEY_COLUMNS, OFFER_COLUMNS, read_cutoff_sheet

TRAINING_COLUMNS = ("Rank", "branch", "location", "Category", "college", "cet_code")


def to_training_rows(prepared_df: DataFrame) -> DataFrame:
    """One row per prepared row and rank column with a value: Rank, branch,
    location, Category (the column name), college (stripped) and cet_code."""
    rank_cols = [c for c in prepared_df.columns if c not in KEY_COLUMNS]
    long = prepared_df.unpivot(list(KEY_COLUMNS), rank_cols, "Category", "Rank")
    return long.where(F.col("Rank").isNotNull()).select(
        F.col("Rank").cast("double"), "branch", "location", "Category", strip_ws("college").alias("college"), "cet_code"
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared cutoffs reshaped to one row per code and rank column."""
    return to_training_rows(prepared(spark, data_dir))


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training ranks in 50 equal-width bins."""
    return equal_width_histogram(training_rows(spark, data_dir), [], "Rank")


def category_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's cutoffs in 50 equal-width bins over its own range."""
    long = long_cutoffs(prepared(spark, data_dir))
    return equal_width_histogram(long, ["category"], "cutoff")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per category column."""
    return training_rows(spark, data_dir).groupBy("Category").agg(F.count(F.lit(1)).alias("rows"))


def branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per branch, largest first. The ranking window runs over
    one row per distinct branch."""
    counts = training_rows(spark, data_dir).groupBy("branch").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("branch"))
    return counts.withColumn("position", F.row_number().over(w).cast("bigint"))


def branch_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared course-code rows per branch."""
    return prepared(spark, data_dir).groupBy("branch").agg(F.count(F.lit(1)).alias("rows"))


def college_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colleges printed under several spellings that differ only in
    surrounding white space."""
    p = prepared(spark, data_dir).select(strip_ws("college").alias("stripped"), F.col("college").alias("raw"))
    return (
        p.groupBy("stripped")
        .agg(F.countDistinct("raw").alias("spellings"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("spellings") > 1)
        .select(F.col("stripped").alias("college"), "spellings", "rows")
    )


def duplicate_offer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers that carry more than one course code, with the sorted codes."""
    return (
        prepared(spark, data_dir)
        .groupBy(*OFFER_COLUMNS)
        .agg(F.array_sort(F.collect_set("cet_code")).alias("code_list"))
        .where(F.size("code_list") >= 2)
        .select(*OFFER_COLUMNS, F.size("code_list").cast("bigint").alias("codes"), "code_list")
    )


def selectivity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers ranked by their best general-merit cutoff (dense rank, 1 is
    the most selective)."""
    offers = (
        prepared(spark, data_dir)
        .where(F.col("cutoff_gm").isNotNull())
        .groupBy(*OFFER_COLUMNS)
        .agg(F.min("cutoff_gm").alias("cutoff_gm"))
    )
    ranks = dense_rank_values(offers, "cutoff_gm")
    return offers.join(ranks, offers["cutoff_gm"] == ranks["value"]).select(
        *OFFER_COLUMNS, "cutoff_gm", F.col("dense_rank").alias("selectivity")
    )


def branch_cutoff_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ordered by their exact median general-merit cutoff."""
    p = prepared(spark, data_dir)
    rows = p.groupBy("branch").agg(F.count(F.lit(1)).alias("rows"))
    med = exact_medians(p, ["branch"], "cutoff_gm").withColumnRenamed("median", "median_gm")
    w = Window.orderBy(F.col("median_gm").asc_nulls_last(), F.col("branch"))
    return rows.join(med, "branch").withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "branch", "rows", "median_gm", "position"
    )


def _averaged_long(spark: SparkSession, data_dir: str) -> DataFrame:
    averaged = prep.average_cutoffs(read_cutoff_sheet(spark, data_dir))
    return long_cutoffs(averaged, CATEGORY_CODES)


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median cutoff per category (rank error about 0.01%)."""
    return _averaged_long(spark, data_dir).groupBy("category").agg(
        F.percentile_approx("cutoff", 0.5, 10000).alias("median")
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_cutoff_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each category's cutoffs."""
    qs = _averaged_long(spark, data_dir).groupBy("category").agg(
        F.percentile_approx("cutoff", DECILES, 10000).alias("vals")
    )
    return qs.select(
        "category",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("vals").alias("value"))).alias("z"),
    ).select("category", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_colleges_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct colleges (white space stripped) per location. The
    sketch is exact up to 16,384 colleges and within a few percent beyond."""
    sketch = F.theta_sketch_agg(strip_ws("college"), 14)
    return prepared(spark, data_dir).groupBy("location").agg(F.theta_sketch_estimate(sketch).alias("colleges"))

