"""Jobs over the people roster: exploration, the R report, renders and checks."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.config import load_table
from rollcall.functions.text import add_constant, format_message, make_array
from rollcall.operators import aggregate, basic
from rollcall.operators.positions import ordinal_positions


# Executors run this module's Python helpers; pickling them by value means
# the package need not be installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people roster: id, name, age."""
    return load_table(spark, tables_dir, "roster")


def age_counts_over_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many roster people of each age are older than 30.

    The filter is pushed into the Parquet scan; the count is a partial and a
    final aggregate around one exchange.
    """
    people = basic.select_columns(roster(spark, tables_dir), "age")
    return aggregate.count_by(basic.filter_rows(people, F.col("age") > 30), "age")


AGE_COUNTS_OVER_30_SQL = "SELECT age, count(*) AS count FROM roster WHERE age > 30 GROUP BY age"


def explore_table(df: DataFrame, cols, predicate, key: str) -> dict[str, DataFrame]:
    """Four views of one table, each over the unfiltered input."""
    return {
        "all": df,
        "selected": basic.select_columns(df, *cols),
        "filtered": basic.filter_rows(df, predicate),
        "counts": aggregate.count_by(df, key),
    }


def explore_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The explore job over the roster, its four views stacked by section."""
    views = explore_table(roster(spark, tables_dir), ["name", "age"], F.col("age") > 30, "age")
    nul_long = F.lit(None).cast("bigint")
    nul_str = F.lit(None).cast("string")
    return (
        views["all"].select(F.lit("all").alias("section"), "id", "name", "age", nul_long.alias("n"))
        .unionByName(views["selected"].select(
            F.lit("selected").alias("section"), nul_long.alias("id"), "name", "age", nul_long.alias("n")))
        .unionByName(views["filtered"].select(
            F.lit("filtered").alias("section"), "id", "name", "age", nul_long.alias("n")))
        .unionByName(views["counts"].select(
            F.lit("counts").alias("section"), nul_long.alias("id"), nul_str.alias("name"), "age",
            F.col("count").alias("n")))
    )


EXPLORE_PEOPLE_SQL = """
SELECT 'all' AS section, id, name, age, CAST(NULL AS BIGINT) AS n FROM roster
UNION ALL SELECT 'selected', NULL, name, age, NULL FROM roster
UNION ALL SELECT 'filtered', id, name, age, NULL FROM roster WHERE age > 30
UNION ALL SELECT 'counts', NULL, NULL, age, count(*) FROM roster GROUP BY age
"""


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` roster rows in ascending id order (a top-n, not a sort)."""
    return basic.preview(roster(spark, tables_dir).select("id", "name", "age"), n, "id")


PREVIEW_SQL = "SELECT id, name, age FROM roster ORDER BY id LIMIT 20"


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total age per name as stored: the bar heights of the report's chart."""
    return aggregate.category_totals(roster(spark, tables_dir), "name", "age")


CATEGORY_TOTALS_SQL = "SELECT name, CAST(sum(age) AS BIGINT) AS total FROM roster GROUP BY name"


def cast_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster column as text; NULL stays NULL."""
    return basic.cast_to_string(roster(spark, tables_dir).select("id", "name", "age"))


CAST_TO_STRING_SQL = "SELECT CAST(id AS VARCHAR) AS id, name, CAST(age AS VARCHAR) AS age FROM roster"


def make_array_of_id_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-element vector [id, age] per roster row; a NULL age stays an element."""
    return roster(spark, tables_dir).select("id", make_array("id", "age").alias("numbers"))


MAKE_ARRAY_OF_ID_AND_AGE_SQL = "SELECT id, list_value(id, age) AS numbers FROM roster"


def select_name_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster projected to name and age; repeated pairs stay."""
    return basic.select_columns(roster(spark, tables_dir), "name", "age")


SELECT_NAME_AND_AGE_SQL = "SELECT name, age FROM roster"


def people_over_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows with age strictly over 30 (a NULL age is not)."""
    return basic.filter_rows(roster(spark, tables_dir), F.col("age") > 30)


PEOPLE_OVER_30_SQL = "SELECT * FROM roster WHERE age > 30"


def rename_name_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster with its second column renamed, as the R report renames a count."""
    return basic.rename_column(roster(spark, tables_dir).select("id", "name", "age"), 2, "full_name")


RENAME_NAME_COLUMN_SQL = "SELECT id, name AS full_name, age FROM roster"


def age_in_ten_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's age plus ten; NULL stays NULL."""
    return roster(spark, tables_dir).select("id", add_constant("age", 10).alias("future_age"))


AGE_IN_TEN_YEARS_SQL = "SELECT id, age + 10 AS future_age FROM roster"


def name_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sentence per person: name, 'is', age, NULL written as NA."""
    return roster(spark, tables_dir).select(
        "id", format_message(F.col("name"), "is", F.col("age")).alias("message"))


NAME_MESSAGES_SQL = (
    "SELECT id, concat_ws(' ', coalesce(name, 'NA'), 'is', coalesce(CAST(age AS VARCHAR), 'NA')) AS message "
    "FROM roster"
)


def people_report_r(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The R report: selection, people over 30, complete-case counts per age with
    their position in age order, and total age per name.

    Positions in age order are assigned by range partitioning the per-age
    counts (see ``ordinal_positions``), never by a single-task window.
    """
    people = roster(spark, tables_dir)
    nl, ns, ni = F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(None).cast("int")
    counts = aggregate.count_by(people.dropna(subset=["age", "id"]), "age")
    selected = people.select(F.lit("selected").alias("section"), nl.alias("id"), "name", "age",
                             nl.alias("count"), ni.alias("pos"), nl.alias("total"))
    filtered = people.where(F.col("age") > 30).select(
        F.lit("filtered").alias("section"), "id", "name", "age", nl.alias("count"), ni.alias("pos"),
        nl.alias("total"))
    age_counts = ordinal_positions(counts, "age").select(
        F.lit("age_counts").alias("section"), nl.alias("id"), ns.alias("name"), "age", "count",
        "pos", nl.alias("total"))
    totals = aggregate.category_totals(people, "name", "age").select(
        F.lit("name_totals").alias("section"), nl.alias("id"), "name", nl.alias("age"), nl.alias("count"),
        ni.alias("pos"), "total")
    return selected.unionByName(filtered).unionByName(age_counts).unionByName(totals)


PEOPLE_REPORT_R_SQL = """
SELECT 'selected' AS section, CAST(NULL AS BIGINT) AS id, name, age, CAST(NULL AS BIGINT) AS count,
       CAST(NULL AS INT) AS pos, CAST(NULL AS BIGINT) AS total FROM roster
UNION ALL SELECT 'filtered', id, name, age, NULL, NULL, NULL FROM roster WHERE age > 30
UNION ALL SELECT 'age_counts', NULL, NULL, age, count(*), CAST(row_number() OVER (ORDER BY age) AS INT), NULL
  FROM roster WHERE id IS NOT NULL AND age IS NOT NULL GROUP BY age
UNION ALL SELECT 'name_totals', NULL, name, NULL, NULL, NULL, CAST(sum(age) AS BIGINT) FROM roster GROUP BY name
"""


def name_key_of(name: str | None) -> str | None:
    """NFC form, trimmed, inner white space collapsed, then fully case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_of, na_action="ignore")


def duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster names shared by several people once case, spacing and Unicode form
    are ignored, with the people's ids in ascending order.

    Spark has no Unicode normalisation or full case folding built in, so the
    key is computed by a vectorised (Arrow) pandas UDF; grouping stays in Spark.
    """
    people = roster(spark, tables_dir).where(F.col("name").isNotNull())
    keyed = people.select(_name_key(F.col("name")).alias("name_key"), "id")
    return (
        keyed.groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("people"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("people") >= 2)
    )
