"""Compute hours worked from the wide-format arrival and departure sheets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    count,
    count_if,
    expr,
    first,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from tallyforge.functions.dates import hundredths_of_hours, parse_iso_time
from tallyforge.functions.sql import quoted
from tallyforge.functions.text import null_if_missing
from tallyforge.operators.ordering import with_row_number
from tallyforge.operators.sizing import spread
from tallyforge.sources.badge_sheets import ARRIVALS, DEPARTURES, parse_day_columns
from tallyforge.sources.tables import read_attendance, read_table
from tallyforge.sources.workspace import materialize


@dataclass(frozen=True)
class Timesheet:
    """Hours worked by the employees who appear on both sheets."""

    rows: DataFrame  # per employee: daily hours in hundredths, days present and total hundredths
    dates: Column  # the date of each day column
    working_days: list[
        int
    ]  # zero-based indices of the days on which any employee has hours

    @classmethod
    def of(cls, sheets: DataFrame) -> "Timesheet":
        """Pair arrivals and departures by employee, keeping days in arrays to shuffle fewer rows."""
        times = spread(sheets, "employee_id").select(
            "employee_id",
            "sheet",
            transform(_day_cells_array(sheets), parse_iso_time).alias("times"),
        )
        arrivals, departures = (
            first(when(col("sheet") == sheet, col("times")), ignorenulls=True).alias(
                sheet
            )
            for sheet in (ARRIVALS, DEPARTURES)
        )
        hundredths = zip_with(ARRIVALS, DEPARTURES, hundredths_of_hours).alias(
            "hundredths"
        )
        paired = times.groupBy("employee_id").agg(arrivals, departures).dropna()
        durations = array_compact("hundredths")
        total = aggregate(durations, lit(0).cast("long"), lambda acc, x: acc + x)
        totals = {"total_present": size(durations), "total_hundredths": total}
        rows = materialize(paired.select("employee_id", hundredths).withColumns(totals))

        working_days = (
            rows.select(posexplode("hundredths")).dropna().select("pos").distinct()
        )
        return cls(
            rows,
            _day_dates_array(sheets),
            sorted(row.pos for row in working_days.collect()),
        )

    def daily_hours(self) -> DataFrame:
        """Return one row per employee and working day; hours_worked is null for an absence."""
        days = self.rows.select(
            "employee_id", posexplode("hundredths").alias("day", "worked")
        )
        return days.filter(col("day").isin(self.working_days)).select(
            "employee_id",
            get(self.dates, "day").alias("work_day"),
            (col("worked") / 100).alias("hours_worked"),
        )

    def presence(self) -> DataFrame:
        """Return days present, days on leave and mean hours per employee present at least once."""
        days_present = col("total_present")
        return self.rows.filter(days_present > 0).select(
            "employee_id",
            days_present,
            (len(self.working_days) - days_present).alias("total_leave"),
            (col("total_hundredths") / (100 * days_present)).alias("average_hours"),
        )


def profile_sheets(sheets: DataFrame) -> DataFrame:
    """Count missing, valid and unparseable cells per sheet and day, with the min and max time."""
    cells = spread(sheets).select(
        "sheet", posexplode(_day_cells_array(sheets)).alias("day", "cell")
    )
    cell_value = null_if_missing(col("cell"))
    parsed_time = col("time")
    return (
        cells.withColumn("time", parse_iso_time(col("cell")))
        .groupBy("sheet", get(_day_dates_array(sheets), "day").alias("work_day"))
        .agg(
            (count("*") - count(cell_value)).alias("missing_cells"),
            count(parsed_time).alias("readable_cells"),
            (count(cell_value) - count(parsed_time)).alias("unreadable_cells"),
            F.min(parsed_time).alias("first_time"),
            F.max(parsed_time).alias("last_time"),
        )
    )


def irregular_ids(sheets: DataFrame, employees: DataFrame) -> DataFrame:
    """Return ids that do not appear exactly once on each sheet or are missing from `employees`."""
    staff_ids = employees.selectExpr("employee_id", "true AS listed")
    return (
        staff_ids.unionByName(
            sheets.select("employee_id", "sheet"), allowMissingColumns=True
        )
        .groupBy("employee_id")
        .agg(
            count_if(col("sheet") == ARRIVALS).alias("in_rows"),
            count_if(col("sheet") == DEPARTURES).alias("out_rows"),
            (count("listed") > 0).alias("on_staff_list"),
        )
        .filter("in_rows != 1 OR out_rows != 1 OR NOT on_staff_list")
    )


def _day_cells_array(sheets: DataFrame) -> Column:
    return expr(f"array({', '.join(map(quoted, parse_day_columns(sheets)))})")


def _day_dates_array(sheets: DataFrame) -> Column:
    literals = (f"DATE '{date}'" for date in parse_day_columns(sheets).values())
    return expr(f"array({', '.join(literals)})")


def attendance_daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours worked per employee and day, excluding holidays (days when nobody has hours)."""
    return Timesheet.of(read_attendance(spark, data_dir)).daily_hours()


def attendance_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids duplicated on a sheet or missing from a sheet or the staff list, with row numbers."""
    ids = irregular_ids(
        read_attendance(spark, data_dir), read_table(spark, data_dir, "employees")
    )
    return with_row_number(ids, ["employee_id"], "list_position")
