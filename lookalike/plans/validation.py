"""Data quality checks to run on the input tables before a job."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.plans.linking import ACCOUNT_NUMBER_COLUMNS, read_links
from lookalike.session import session_settings
from lookalike.sources.folders import resolve_output_folder
from lookalike.sources.tables import read_table, write_table

# Shuffled keys take only a few bytes each, so the default partition size would put many millions in one task.
_SMALL_PARTITION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


def input_key_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the inputs for null, duplicate and orphan keys, counting the rows that joins would drop or fan out.

    Writes the keys that fail each check, as JSON with their row counts, to ``offending_keys``.
    """
    table_names = (
        "known_buyers",
        "dim_customer",
        "firmographics",
        "prospects",
        "fact_sales",
    )
    tables = {name: read_table(spark, data_dir, name) for name in table_names} | {
        "crosswalk": read_links(spark, data_dir)
    }
    violations = {}
    for name, key in (
        ("known_buyers", ACCOUNT_NUMBER_COLUMNS),
        ("dim_customer", ACCOUNT_NUMBER_COLUMNS),
        ("crosswalk", ["customer_key"]),
        ("firmographics", ["enterprise_key"]),
    ):
        violations[name, ("null_key", "repeated_key")] = _find_null_and_duplicate_keys(
            tables[name], key
        )
    for name, check, key, parent in (
        ("crosswalk", "unknown_account", "customer_key", "dim_customer"),
        ("prospects", "unknown_account", "customer_key", "dim_customer"),
        ("fact_sales", "unknown_account", "customer_key", "dim_customer"),
        ("crosswalk", "unknown_enterprise", "enterprise_key", "firmographics"),
    ):
        violations[name, (check,)] = _find_orphan_keys(
            tables[name], tables[parent], key, check
        )

    violation_dfs = (
        df.withColumn("table_name", F.lit(name)) for (name, _), df in violations.items()
    )
    path = f"{resolve_output_folder(spark, output_dir)}/offending_keys"
    with session_settings(spark, _SMALL_PARTITION_SETTINGS):
        offending_keys_df = write_table(
            reduce(DataFrame.unionByName, violation_dfs), path
        )
    row_count_dfs = (
        tables[name]
        .groupBy()
        .count()
        .select(
            F.lit(name).alias("table_name"),
            F.explode(F.lit(list(checks))).alias("check_name"),
            "count",
        )
        for name, checks in violations
    )
    return (
        reduce(DataFrame.unionByName, row_count_dfs)
        .unionByName(offending_keys_df, allowMissingColumns=True)
        .groupBy("table_name", "check_name")
        .agg(
            F.max("count").alias("total_rows"),
            F.expr("coalesce(sum(bad_rows), 0) AS bad_rows"),
        )
        .withColumn("passed", F.col("bad_rows") == 0)
    )


def _find_null_and_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    key_checks_df = (
        df.groupBy(*key)
        .count()
        .selectExpr(
            f"if({has_null}, 'null_key', 'repeated_key') AS check_name",
            f"to_json(struct({', '.join(key)})) AS key",
            f"if({has_null}, count, count - 1) AS bad_rows",
        )
    )
    return key_checks_df.filter("bad_rows > 0")


def _find_orphan_keys(
    df: DataFrame, parent: DataFrame, key: str, check: str
) -> DataFrame:
    """Return the non-null keys of ``df`` that are missing from ``parent``, with their row counts.

    Aggregates a union of both tables' keys, because Spark would push an anti-join below the
    aggregation and sort every row.
    """
    keys_df = (
        df.selectExpr(key, "false AS known")
        .union(parent.selectExpr(key, "true AS known"))
        .dropna(subset=key)
    )
    key_counts_df = keys_df.groupBy(key).agg(
        F.count(F.lit(1)).alias("bad_rows"), F.bool_or("known").alias("known")
    )
    return key_counts_df.filter("NOT known").selectExpr(
        f"'{check}' AS check_name", f"to_json(struct({key})) AS key", "bad_rows"
    )
