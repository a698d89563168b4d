"""Replacing, versioning and exporting tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulltime.plans import folders

# CSV settings that read back exactly what was written: doubled quotes, no trimming, NULL as an
# empty field and '' as a quoted empty field, fields with line breaks quoted.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": '""', "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# On reading, an unquoted empty field stands for NULL and a quoted one for ''. The reader maps a
# field to NULL when it equals ``nullValue``, and it substitutes ``nullValue`` only for unquoted
# empty fields, so a marker no real text uses keeps the two apart.
NULL_MARKER = "\u0000fulltime:null\u0000"
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "emptyValue": "",
    "nullValue": NULL_MARKER, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def replace_table(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``root`` by ``df`` in full and return the stored rows.

    The rows go to a new committed version folder; readers of the table see the newest committed
    version, so the replacement is all-or-nothing and nothing older is deleted.
    """
    table = VersionedTable(df.sparkSession, root)
    table.commit({"rows": df}, partition_by={"rows": partition_by} if partition_by else None)
    # Read back with the schema written, so no session setting can retype a column on the way.
    return table.read_part("rows", df.schema)


def export_csv(df: DataFrame, path: str) -> None:
    """Write any result as CSV files with one header row each (a folder of parts) at a new path."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def write_staged_matches(staged: DataFrame, root: str) -> DataFrame:
    """Replace the staged matches table, stored by the year of match_date so date-range marts read
    only the years they need (see :func:`read_staged_matches`)."""
    from pyspark.sql import functions as F

    replace_table(staged.withColumn("match_year", F.year("match_date")), root, ("match_year",))
    return read_staged_matches(staged.sparkSession, root)


def read_staged_matches(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The current staged matches, optionally limited to a date range; the year predicate prunes
    whole partitions before any file is opened, the date predicate then applies to the rows."""
    from pyspark.sql import functions as F

    from fulltime.operators.staging import STAGED_COLUMNS, STAGED_SCHEMA

    df = VersionedTable(spark, root).read_part("rows", STAGED_SCHEMA + ", match_year INT")
    if start is not None and end is not None:
        lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
        df = df.where(F.col("match_year").between(F.year(lo), F.year(hi)) & F.col("match_date").between(lo, hi))
    return df.select(*STAGED_COLUMNS)


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text: dates yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss plus six fractional
    digits only when they are not zero, numbers as plain digits."""
    out = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif dtype.startswith("timestamp"):
            micros = F.date_format(c, "SSSSSS")
            c = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"),
                         F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")))
        else:
            c = c.cast("string")
        out.append(c.alias(name))
    return df.select(*out)


class VersionedTable:
    """A table whose every state is a committed version folder; the highest version is current.

    Each version may carry named parts (for example ``kpis`` and ``loads``); a new version is
    visible only after all its parts are written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[tuple[int, str]]:
        return folders.committed_versions(self.spark, self.root)

    def current_path(self) -> str | None:
        versions = self.versions()
        return versions[-1][1] if versions else None

    def read_part(self, part: str, schema=None) -> DataFrame:
        path = self.current_path()
        if schema is None:
            if path is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.read.parquet(f"{path}/{part}")
        return folders.read_parquet_or_empty(self.spark, [f"{path}/{part}"] if path else [], schema)

    def read_all(self, part: str, schema: str) -> DataFrame:
        """The part of every committed version, unioned (for ledgers kept per version)."""
        paths = [f"{p}/{part}" for _, p in self.versions() if folders.exists(self.spark, f"{p}/{part}")]
        return folders.read_parquet_or_empty(self.spark, paths, schema)

    def commit(self, parts: dict[str, DataFrame], partition_by: dict[str, tuple[str, ...]] | None = None,
               csv_parts: tuple[str, ...] = ()) -> str:
        """Write a new version from ``parts`` (Parquet; also CSV for names in ``csv_parts``)."""
        versions = self.versions()
        number = versions[-1][0] + 1 if versions else 0
        path = f"{self.root}/{folders.version_folder_name(number)}"
        for name, df in parts.items():
            columns = (partition_by or {}).get(name, ())
            if columns:  # few files of even size per value, not one from every task; large values are split
                df = df.hint("rebalance", *map(F.col, columns))
            writer = df.write.mode("errorifexists")
            (writer.partitionBy(*columns) if columns else writer).parquet(f"{path}/{name}")
        for name in csv_parts:
            export_csv(self.spark.read.parquet(f"{path}/{name}"), f"{path}/{name}_csv")
        folders.mark_committed(self.spark, path)
        return path


def run_sql(spark: SparkSession, statement: str, views: dict[str, DataFrame], **params) -> DataFrame:
    """Run a SQL statement over the given frames, registered as temporary views under their keys,
    with named parameters bound by Spark (``:start``, ``:end``...) rather than pasted into the text.

    The views go once the statement is analysed, so none hides a table of its name later.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(statement, args=params)
    finally:
        for name in views:
            spark.catalog.dropTempView(name)


# The league table written in SQL over a staged-matches view, with bound date parameters.
STANDINGS_SPARK_SQL = """
WITH sides AS (
  SELECT s.team, s.goals_for, s.goals_against,
         CASE WHEN s.goals_for > s.goals_against THEN 3 WHEN s.goals_for = s.goals_against THEN 1 ELSE 0 END
           AS points
  FROM staged_matches
  LATERAL VIEW inline(array(
      named_struct('team', home_team, 'goals_for', home_goals, 'goals_against', away_goals),
      named_struct('team', away_team, 'goals_for', away_goals, 'goals_against', home_goals))) s
  WHERE match_date BETWEEN :start AND :end
)
SELECT team, count(*) AS matches, CAST(sum(points) AS BIGINT) AS points, sum(goals_for) AS goals_for,
       sum(goals_against) AS goals_against, sum(goals_for) - sum(goals_against) AS goal_diff,
       try_divide(CAST(sum(points) AS DOUBLE), CAST(count(*) AS DOUBLE)) AS points_per_game
FROM sides GROUP BY team
"""
