"""Records of large CSV files, read by several tasks per file.

A quoted field may hold line breaks, so a task that starts within a file cannot know
whether its first line starts a record. But a line starts one exactly if the number of
quotes before it in the file is even. Quotes are counted per block of a file first; the
sums over earlier blocks then tell every line where its record starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skerry.session import stored

BLOCK = ["file", "block"]


def counted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its number of quotes and, for both cases of the quotes before its
    block, the line of the block in which its record starts (null: in an earlier block).

    The lines are stored once: a second scan could split the files at other places."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), quotes.cast("long").alias("quotes"), "value")
    in_block = Window.partitionBy(*BLOCK).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_odd = F.pmod(F.sum("quotes").over(in_block) - F.col("quotes"), F.lit(2)) == 1
    located = lines.withColumn("is_odd", is_odd).select(
        *BLOCK, "line", "quotes", "value",
        F.max(F.when(~F.col("is_odd"), F.col("line"))).over(in_block).alias("start_if_even"),
        F.max(F.when(F.col("is_odd"), F.col("line"))).over(in_block).alias("start_if_odd"))
    return stored(spark, located, "csv-lines")


def block_starts(lines: DataFrame) -> DataFrame:
    """One row per block: whether it starts within quotes, the line of an earlier block in
    which the record at its start began, and whether the quotes of its file are balanced."""
    blocks = lines.groupBy(*BLOCK).agg(F.sum("quotes").alias("quotes"), F.max("start_if_even").alias("even"),
                                       F.max("start_if_odd").alias("odd"))
    of_file = Window.partitionBy("file")
    earlier = of_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = blocks.withColumn("within", F.pmod(F.coalesce(F.sum("quotes").over(earlier), F.lit(0)), F.lit(2)) == 1)
    latest = opened.withColumn("latest", F.when(F.col("within"), F.col("odd")).otherwise(F.col("even")))
    return latest.select(*BLOCK, "within", F.last("latest", ignorenulls=True).over(earlier).alias("carried"),
                         (F.pmod(F.sum("quotes").over(of_file), F.lit(2)) == 0).alias("balanced"))


def records(spark: SparkSession, path: str) -> DataFrame | None:
    """``value``: the text of each record, without its line end, and ``is_header`` for the
    first one of each file. Blank lines between records are left out. None if a file has an
    odd number of quotes, which tells nothing about where records start.

    Only records of several lines are gathered, each in a group of its own."""
    lines = counted_lines(spark, path)
    blocks = stored(spark, block_starts(lines), "csv-blocks")
    if not blocks.where(~F.col("balanced")).isEmpty():
        return None
    begin = F.coalesce(F.when(F.col("within"), F.col("start_if_odd")).otherwise(F.col("start_if_even")), F.col("carried"))
    placed = lines.join(blocks, BLOCK).select(*BLOCK, "line", "value", "quotes", begin.alias("begin"))
    whole = (F.col("begin") == F.col("line")) & (F.pmod("quotes", F.lit(2)) == 0)
    single = placed.where(whole).select("file", "block", "line", "value")
    # Ids of lines rise within a block only, so lines are put in order by block first.
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.where(~whole).groupBy("file", "begin").agg(parts.alias("parts")).select(
        "file", F.get("parts", F.lit(0))["block"].alias("block"), F.col("begin").alias("line"),
        F.array_join(F.transform("parts", lambda p: p["value"]), "\n").alias("value"))
    first = lines.where("block = 0").groupBy("file").agg(F.min("line").alias("first"))
    text = F.regexp_replace("value", "\r\\z", "")
    return single.unionByName(joined).join(first, "file").select(
        text.alias("value"), ((F.col("block") == 0) & (F.col("line") == F.col("first"))).alias("is_header")).where("value != ''")
