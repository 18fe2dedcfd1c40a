"""The ratings report: six ``name:value`` lines written once, in order, to one
text result file, which is read back as ``(line_no, line)``.

Line 1 profiles the inputs (rows and partitions), line 2 counts distinct
movies and users, line 3 the good ratings, line 4 the mean gap between rating
and tagging, line 5 the mean of user means, line 6 the model's RMSE. The
current report uses the in-sample model and short number forms; the older
held-out report uses the held-out model and fixed decimals. Undefined values
are written as ``null``, never replaced by a constant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.functions import format as fmt
from skerry.operators import ratings as rt
from skerry.plans import model as mdl
from skerry.session import join_path, work_dir
from skerry.sources import files, tables


def _stats(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    ratings, tags = tables.movie_ratings(spark, base), tables.movie_tags(spark, base)
    joined = rt.rating_tag_join(ratings, tags)
    return {
        "profile": rt.table_profile({"ratings": ratings, "tags": tags}),
        "unique": rt.unique_counts(ratings),
        "good": rt.good_ratings(ratings),
        "gap": rt.tag_rating_time_gap(joined),
        "mean": rt.mean_of_user_means(ratings),
    }


def metric_format(spark: SparkSession, base: str) -> DataFrame:
    """The report's count and mean metrics as ``(metric, text)``."""
    s = _stats(spark, base)
    rows = [
        s["unique"].select(F.lit("filmsUnique").alias("metric"), fmt.integer_text(F.col("films_unique")).alias("v")),
        s["unique"].select(F.lit("usersUnique").alias("metric"), fmt.integer_text(F.col("users_unique")).alias("v")),
        s["good"].select(F.lit("goodRating").alias("metric"), fmt.integer_text(F.col("good_ratings")).alias("v")),
        s["gap"].select(F.lit("timeDifference").alias("metric"),
                        fmt.rounded_integer_text(F.col("mean_gap_seconds")).alias("v")),
        s["mean"].select(F.lit("avgRating").alias("metric"), fmt.short_decimal_text(F.col("avg_rating"), 5).alias("v")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("metric", F.concat(F.col("metric"), F.lit(":"), F.col("v")).alias("text"))


def _profile_line(profile: DataFrame) -> DataFrame:
    part = F.format_string("%s rows=%d partitions=%d", F.col("table_name"), F.col("row_count"),
                           F.col("partition_count"))
    return profile.agg(F.concat_ws("; ", F.sort_array(F.collect_list(part))).alias("line"))


def report_lines(spark: SparkSession, base: str, holdout: bool = False) -> DataFrame:
    s = _stats(spark, base)
    if holdout:
        gap = fmt.fixed_decimal_text(F.col("mean_gap_seconds"), 2)
        mean = fmt.fixed_decimal_text(F.col("avg_rating"), 4)
        score = mdl.holdout_model(spark, base).rmse
        rmse_text = fmt.fixed_decimal_text(F.lit(score).cast("double"), 4)
    else:
        gap = fmt.rounded_integer_text(F.col("mean_gap_seconds"))
        mean = fmt.short_decimal_text(F.col("avg_rating"), 5)
        score = mdl.rmse_in_sample(spark, base).first()["rmse"]
        rmse_text = fmt.short_decimal_text(F.lit(score).cast("double"), 4)
    lines = [
        _profile_line(s["profile"]),
        s["unique"].select(F.concat(fmt.metric_line("filmsUnique", fmt.integer_text(F.col("films_unique"))),
                                    F.lit(" "),
                                    fmt.metric_line("usersUnique", fmt.integer_text(F.col("users_unique"))))
                           .alias("line")),
        s["good"].select(fmt.metric_line("goodRating", fmt.integer_text(F.col("good_ratings"))).alias("line")),
        s["gap"].select(fmt.metric_line("timeDifference", gap).alias("line")),
        s["mean"].select(fmt.metric_line("avgRating", mean).alias("line")),
        spark.range(1).select(fmt.metric_line("rmse", rmse_text).alias("line")),
    ]
    out = lines[0].select(F.lit(1).alias("line_no"), "line")
    for i, df in enumerate(lines[1:], start=2):
        out = out.unionByName(df.select(F.lit(i).alias("line_no"), "line"))
    return out


def write_report(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the lines, in order, as one text file (replacing an earlier run)
    and read it back with line numbers in file order."""
    files.write_lines(lines, path, "line_no", "line")
    back = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    return back.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"),
                       F.col("value").alias("line"))


def ratings_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or join_path(work_dir(spark, "ratings-report"), "report")
    return write_report(spark, report_lines(spark, base), out)


def ratings_report_holdout(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or join_path(work_dir(spark, "ratings-report-holdout"), "report")
    return write_report(spark, report_lines(spark, base, holdout=True), out)


def report_sink(spark: SparkSession, base: str) -> DataFrame:
    """The report written through the sink, rewritten once more to show a
    rerun replaces the file, and read back."""
    out = join_path(work_dir(spark, "report-sink"), "report")
    lines = report_lines(spark, base)
    write_report(spark, lines, out)
    return write_report(spark, lines, out)
