"""Jobs over the cutoff sheets: preparing, auditing and profiling them.

Every job takes (spark, data_dir), where data_dir holds the tables as
Parquet (cutoff_sheet, rank_requests, category_codes), and returns a
DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankwise.functions.text import clean_offer_text as clean_text_expr
from rankwise.functions.text import parse_cutoff, strip_ws
from rankwise.operators import forecast, sheet_faults
from rankwise.operators import prepare as prep
from rankwise.session import kept, materialize, new_path, stored
from rankwise.sources.sheets import CATEGORY_CODES, KEY_COLUMNS, rank_column, read_cutoff_sheet, read_yearly_sheets


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned cutoffs table of the sheets in ``data_dir``.

    Many jobs start from it, so within one application it is worked out once
    for each state of the sheets and kept as Parquet in the shared folder. Jobs then
    read only the columns that they need.
    """

    def prepare() -> DataFrame:
        return stored(prep.prepare_cutoffs(read_cutoff_sheet(spark, data_dir)), new_path(spark, "prepared"))

    return kept(spark, "prepared", data_dir, ["cutoff_sheet"], prepare)


def prepare_cutoffs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One row per (college, branch, location, cet_code): mean cutoff of every
    rank column across all yearly lines, gaps filled with column medians.
    Stored as Parquet at ``path``, or in a new folder of the shared one."""
    return stored(prep.prepare_cutoffs(read_cutoff_sheet(spark, data_dir)), path or new_path(spark, "cutoffs"))


def prepare_from_files(spark: SparkSession, sheets: Mapping[str, str], path: str | None = None) -> DataFrame:
    """The same table from comma-separated files, one registered for each year
    (year -> path); see ``read_yearly_sheets``. A category column that no file has is
    all null."""
    columns = [*KEY_COLUMNS, *map(rank_column, CATEGORY_CODES), "district"]
    return stored(prep.prepare_cutoffs(read_yearly_sheets(spark, sheets, columns=columns)), path or new_path(spark, "cutoffs"))


def average_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cutoffs per course code before any gap filling."""
    return prep.average_cutoffs(read_cutoff_sheet(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rank column: the median that fills its gaps and how many it fills."""
    raw = read_cutoff_sheet(spark, data_dir)
    cols = prep.output_rank_order(prep.detect_rank_columns(raw.columns))
    return prep.column_medians(prep.average_cutoffs(raw), cols)


def detect_category_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet columns holding ranks, numbered from 1 in table order."""
    raw = read_cutoff_sheet(spark, data_dir)
    found = prep.detect_rank_columns(raw.columns)
    return spark.createDataFrame(
        [(c, i) for i, c in enumerate(found, start=1)], "column_name string, column_index bigint"
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of prepared rows and the detected rank columns."""
    raw = read_cutoff_sheet(spark, data_dir)
    found = prep.detect_rank_columns(raw.columns)
    return prep.prepare_cutoffs(raw, found).agg(F.count(F.lit(1)).alias("rows")).select(
        "rows",
        F.lit(len(found)).cast("bigint").alias("categories"),
        F.lit(", ".join(found)).alias("category_list"),
    )


def _category_cells(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(extra..., category, raw) for every line and category column."""
    present = [c for c in CATEGORY_CODES if rank_column(c) in raw.columns]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(rank_column(c)).alias("raw")) for c in present]))
    return raw.select(*extra, cells.alias("cell")).select(*extra, "cell.category", "cell.raw")


def parse_cutoff_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw cutoff text and the number it is read as (or null)."""
    raw = read_cutoff_sheet(spark, data_dir)
    texts = _category_cells(raw).where(F.col("raw").isNotNull()).select("raw").distinct()
    return texts.select("raw", parse_cutoff("raw").alias("value"))


def clean_offer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw branch and location text and its cleaned form."""
    raw = read_cutoff_sheet(spark, data_dir)
    pairs = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("branch").alias("column_name"), F.col("branch").alias("raw")),
                F.struct(F.lit("location").alias("column_name"), F.col("location").alias("raw")),
            )
        ).alias("p")
    ).select("p.column_name", "p.raw").distinct()
    return pairs.select("column_name", "raw", clean_text_expr("raw").alias("cleaned"))


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: lines, distinct codes, distinct colleges, and the category
    columns with no value at all in that year. A year without a sheet between
    the first and the last year raises ValueError."""
    raw = read_cutoff_sheet(spark, data_dir)
    years = sorted(int(r["year"]) for r in raw.select("year").distinct().collect())
    if missing := sorted({*range(years[0], years[-1] + 1)} - {*years} if years else ()):
        raise ValueError(f"no sheet for {', '.join(map(str, missing))}")
    present = [c for c in CATEGORY_CODES if rank_column(c) in raw.columns]
    counts = raw.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("cet_code").alias("codes"),
        F.countDistinct("college").alias("colleges"),
        *[F.count(rank_column(c)).alias(f"__n_{c}") for c in present],
    )
    absent = F.concat_ws(",", *[F.when(F.col(f"__n_{c}") == 0, F.lit(c)) for c in present])
    return counts.select(
        "year",
        F.col("lines").cast("bigint"),
        F.col("codes").cast("bigint"),
        F.col("colleges").cast("bigint"),
        absent.alias("absent_categories"),
    )


def rejected_sheet_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Lines dropped before averaging, counted per year and reason. The lines
    themselves are kept as Parquet at ``path``, or in a new folder of the
    shared one."""
    rejected = prep.rejected_lines(read_cutoff_sheet(spark, data_dir))
    return stored(rejected, path or new_path(spark, "rejected-lines")).groupBy("year", "reason").agg(F.count(F.lit(1)).alias("lines"))


def cutoff_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and category: filled cells, parsed ones, rejected ones."""
    raw = read_cutoff_sheet(spark, data_dir)
    present = [c for c in CATEGORY_CODES if rank_column(c) in raw.columns]
    aggs = []
    for c in present:
        cell = F.col(rank_column(c))
        filled = cell.isNotNull() & (strip_ws(cell) != "")
        aggs.append(F.count(F.when(filled, 1)).alias(f"__f_{c}"))
        aggs.append(F.count(F.when(filled & parse_cutoff(cell).isNotNull(), 1)).alias(f"__p_{c}"))
    per_year = raw.groupBy("year").agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"__f_{c}").alias("filled"), F.col(f"__p_{c}").alias("parsed")) for c in present])
    )
    return per_year.select("year", rows.alias("r")).select(
        "year",
        "r.category",
        F.col("r.filled").cast("bigint").alias("filled"),
        F.col("r.parsed").cast("bigint").alias("parsed"),
        (F.col("r.filled") - F.col("r.parsed")).cast("bigint").alias("rejected"),
    )


def cutoff_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each course code's general-merit cutoff moves between sheet years."""
    raw = read_cutoff_sheet(spark, data_dir)
    lines = prep.clean_lines(raw, ["cutoff_gm"]).where(prep.reject_reason().isNull())
    per_year = lines.groupBy(*KEY_COLUMNS, "year").agg(F.avg("cutoff_gm").alias("gm")).where(F.col("gm").isNotNull())
    w = Window.partitionBy(*KEY_COLUMNS).orderBy("year")
    return (
        per_year.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("prev_gm", F.lag("gm").over(w))
        .where(F.col("prev_year").isNotNull())
        .select(*KEY_COLUMNS, "year", "prev_year", "gm", (F.col("gm") - F.col("prev_gm")).alias("change"))
    )


def _kept_lines(spark: SparkSession, data_dir: str, rank_cols: list[str]) -> DataFrame:
    """Cleaned and parsed lines that name a college and a course code."""
    return prep.clean_lines(read_cutoff_sheet(spark, data_dir), rank_cols).where(prep.reject_reason().isNull())


def category_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seat category and sheet year: number of courses with a cutoff, their
    median cutoff, and its change since the category's year before."""
    present = read_cutoff_sheet(spark, data_dir).columns
    codes = {c: rank_column(c) for c in CATEGORY_CODES if rank_column(c) in present}
    lines = _kept_lines(spark, data_dir, list(codes.values()))
    yearly = lines.groupBy(*KEY_COLUMNS, "year").agg(*[F.avg(col).alias(code) for code, col in codes.items()])
    cutoffs = yearly.unpivot("year", list(codes), "category", "cutoff").where(F.col("cutoff").isNotNull())
    medians = cutoffs.groupBy("category", "year").agg(F.count("cutoff").alias("courses"), F.median("cutoff").alias("median"))
    earlier = Window.partitionBy("category").orderBy("year")
    return medians.withColumn("change", F.col("median") - F.lag("median").over(earlier))


def offer_availability_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer: the years whose sheets list it, the first and the last one."""
    lines = _kept_lines(spark, data_dir, []).withColumn("college", strip_ws("college"))
    offers = lines.groupBy("college", "branch", "location").agg(F.sort_array(F.collect_set("year")).alias("years"))
    return offers.withColumns({"first_year": F.col("years")[0], "last_year": F.element_at("years", -1)})


def repair_sheet_lines(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Restore colleges, branches and locations that lines lack from other lines of
    the same course code. The repaired sheet, every line kept, is stored as Parquet
    at ``path``, or in a new folder of the shared one. Returns what was missing and
    what was known of it."""
    raw = read_cutoff_sheet(spark, data_dir)
    missing = materialize(sheet_faults.missing_names(raw))
    stored(sheet_faults.repair_lines(raw, missing), path or new_path(spark, "repaired-sheet"))
    return missing


def suspect_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutoffs that look mistyped beside the same course's other years."""
    return sheet_faults.suspect_cutoffs(read_cutoff_sheet(spark, data_dir))


def forecast_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every course's cutoffs: for the latest year of the sheets, from
    the years before it alone (horizon 'test'), and for the year after it ('next')."""
    raw = read_cutoff_sheet(spark, data_dir)
    latest = raw.agg(F.max("year")).first()[0]
    horizons = [("test", raw.where(F.col("year") < latest)), ("next", raw)]
    test, coming = [forecast.forecast_cutoffs(lines).select(F.lit(name).alias("horizon"), "*") for name, lines in horizons]
    return test.unionByName(coming)
