"""Jobs over the per-person number lists, and the R greeting script."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import load_table
from rollcall.functions.text import add_constant, array_length, array_to_text, format_message, number_text
from rollcall.operators.join import join_dimension


def number_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One list of numbers per person."""
    return load_table(spark, tables_dir, "number_lists")


def number_list_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list as space-separated text (NULL elements as NA) and its length."""
    lists = number_lists(spark, tables_dir)
    return lists.select("id", array_to_text("numbers").alias("rendered"),
                        array_length("numbers").cast("int").alias("n"))


def number_list_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, min, max and mean of each list's non-missing elements,
    computed with higher-order array functions (no explode, no shuffle)."""
    lists = number_lists(spark, tables_dir)
    present = F.filter(F.coalesce(F.col("numbers"), F.array().cast("array<double>")), lambda x: x.isNotNull())
    count = F.size(present)
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    some = count > 0
    return lists.select(
        "id", count.cast("int").alias("values"),
        F.when(some, total).alias("total"),
        F.when(some, F.array_min(present)).alias("smallest"),
        F.when(some, F.array_max(present)).alias("largest"),
        F.when(some, total / count).alias("mean"))


NUMBER_LIST_STATS_SQL = """
SELECT id, CAST(len(list_filter(coalesce(numbers, []), lambda x: x IS NOT NULL)) AS INT) AS "values",
  list_sum(list_filter(numbers, lambda x: x IS NOT NULL)) AS total,
  list_min(list_filter(numbers, lambda x: x IS NOT NULL)) AS smallest,
  list_max(list_filter(numbers, lambda x: x IS NOT NULL)) AS largest,
  list_avg(list_filter(numbers, lambda x: x IS NOT NULL)) AS mean
FROM number_lists
"""


def person_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greeting script per roster person: name, age in ten years, their
    number list and its length, each as one line of text (NULL written NA).

    Number lists are attached with a size-checked join on the unique id.
    """
    people = load_table(spark, tables_dir, "roster").select("id", "name", "age")
    lists = number_lists(spark, tables_dir).select(F.col("id").alias("_list_id"), "numbers")
    joined = join_dimension(people, lists, "id", "_list_id", "left")
    future = add_constant(F.col("age"), 10)
    items = F.transform(F.col("numbers"), lambda e: F.coalesce(number_text(e), F.lit("NA")))
    numbers_line = F.when(F.col("numbers").isNull(), F.lit("My favorite numbers are: NA")).otherwise(
        F.array_join(F.concat(F.array(F.lit("My favorite numbers are:")), items), " "))
    return joined.select(
        "id", future.alias("future_age"),
        format_message("My name is", F.col("name")).alias("name_line"),
        format_message("In 10 years, I will be", future, "years old.").alias("age_line"),
        numbers_line.alias("numbers_line"),
        format_message("The vector has", array_length("numbers"), "elements.").alias("length_line"))


# DuckDB: a whole number as an integer, anything else as DuckDB's shortest text.
_NUMBER_TEXT_SQL = (
    "CASE WHEN x IS NULL THEN 'NA' WHEN x = floor(x) THEN CAST(CAST(x AS HUGEINT) AS VARCHAR) "
    "ELSE CAST(x AS VARCHAR) END"
)

NUMBER_LIST_RENDER_SQL = (
    f"SELECT id, array_to_string(list_transform(numbers, lambda x: {_NUMBER_TEXT_SQL}), ' ') AS rendered, "
    "CAST(len(numbers) AS INT) AS n FROM number_lists"
)

PERSON_MESSAGES_SQL = f"""
SELECT r.id, r.age + 10 AS future_age,
  concat_ws(' ', 'My name is', coalesce(r.name, 'NA')) AS name_line,
  concat_ws(' ', 'In 10 years, I will be', coalesce(CAST(r.age + 10 AS VARCHAR), 'NA'), 'years old.') AS age_line,
  CASE WHEN l.numbers IS NULL THEN 'My favorite numbers are: NA'
       WHEN len(l.numbers) = 0 THEN 'My favorite numbers are:'
       ELSE concat_ws(' ', 'My favorite numbers are:',
                      array_to_string(list_transform(l.numbers, lambda x: {_NUMBER_TEXT_SQL}), ' ')) END AS numbers_line,
  concat_ws(' ', 'The vector has', coalesce(CAST(len(l.numbers) AS VARCHAR), 'NA'), 'elements.') AS length_line
FROM roster r LEFT JOIN number_lists l ON l.id = r.id
"""
