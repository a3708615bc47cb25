"""Employee data from both sites, stored as four catalog tables that join without a shuffle.

Employee records, the two surveys and attendance come from different systems, and most queries
join several of them. Bucketing them identically on the join keys incurs the shuffle only once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit

from tallyforge.plans.attrition.attendance import Timesheet
from tallyforge.sources.catalog import (
    register_tables,
    choose_bucket_count,
    read_catalog_table,
    write_bucketed,
)
from tallyforge.sources.reports import publish_report
from tallyforge.sources.tables import read_attendance, read_table, with_missing_as_null

JOIN_KEYS = ["site", "employee_id"]
# Source tables for the second site. The first site has all of these columns in `employees`.
SOURCES = {
    "staff_records": "personnel",
    "staff_own_answers": "employee_survey",
    "staff_manager_answers": "manager_survey",
}
PRESENCE_TABLE = "staff_presence"


def load_staff_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "default",
) -> str:
    """Publish and register the four tables (one row per employee) and return the output path."""
    first_site = read_table(spark, data_dir, "employees").withColumn("site", lit(1))
    attendance = read_attendance(spark, data_dir)
    tables = {}
    for name, source in SOURCES.items():
        second_site = (
            read_table(spark, data_dir, source).distinct().withColumn("site", lit(2))
        )
        both_sites = first_site.select(second_site.columns).union(second_site)
        tables[name] = with_missing_as_null(both_sites)
    num_buckets = choose_bucket_count(tables["staff_records"])
    with publish_report(spark, "load_staff_tables", output_dir) as report:
        for name, df in tables.items():
            report.start(
                write_bucketed, df, f"{report.path}/{name}", JOIN_KEYS, num_buckets
            )
        presence = Timesheet.of(attendance).presence().withColumn("site", lit(1))
        write_bucketed(
            presence, f"{report.path}/{PRESENCE_TABLE}", JOIN_KEYS, num_buckets
        )
    register_tables(spark, report.path, database)
    return report.path


def join_staff_tables(spark: SparkSession, database: str = "default") -> DataFrame:
    """Left join employee records with their survey responses and attendance metrics."""
    staff, *other_tables = (
        read_catalog_table(spark, database, name) for name in (*SOURCES, PRESENCE_TABLE)
    )
    for table in other_tables:
        staff = staff.join(table, JOIN_KEYS, "left")
    return staff


def staff_warehouse_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "default",
) -> DataFrame:
    """Load both sites' employees into catalog tables and aggregate them by site and department.

    Reports headcount, leavers, and mean job satisfaction, job involvement and daily hours.
    """
    load_staff_tables(spark, data_dir, output_dir, database)
    by_department = join_staff_tables(spark, database).groupBy("site", "department")
    metrics = by_department.agg(
        count("*").alias("staff"),
        count_if(col("attrition") == "Yes").alias("leavers"),
        avg("job_satisfaction").alias("mean_satisfaction"),
        avg("job_involvement").alias("mean_involvement"),
        avg("average_hours").alias("mean_hours"),
    )
    with publish_report(spark, "staff_warehouse_report", output_dir) as report:
        return report.write("departments", metrics)
