"""Customer and order CSV ingestion, current-row tables and order reports.

Good lines become typed rows; every other non-blank data line is quarantined
with a reason.  "Latest" tables keep, per id, the good line with the greatest
line_id, using a max_by aggregate that combines map-side, so a customer with a
large share of all orders is pre-aggregated before the shuffle.  Reports join
pre-aggregated orders to one row per customer, so the join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelshift import schemas
from levelshift.operators.segmentation import breaks_from_segments, segment_series
from levelshift.session import output_path
from levelshift.sources.csv_lines import csv_scan_customers, csv_scan_orders, customers_typed, orders_typed
from levelshift.sources.tables import csv_lines

CUSTOMER_LINES = "customer_csv_lines"
ORDER_LINES = "order_csv_lines"
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


# ---------------------------------------------------------------- customers

def customer_reason() -> F.Column:
    return (F.when(F.col("n_fields") != 4, "field_count")
            .when(F.col("customer_id").isNull(), "customer_id"))


def customers_good(lines: DataFrame) -> DataFrame:
    """Accepted customer lines as typed rows with file_name, line_no and line_id."""
    return (customers_typed(lines).where(customer_reason().isNull())
            .select("customer_id", "first_name", "last_name", "country", "file_name", "line_no", "line_id"))


def customer_csv_quarantine(lines: DataFrame) -> DataFrame:
    """Non-blank data lines that cannot become a customer row, with the reason."""
    t = customers_typed(lines).withColumn("reason", customer_reason())
    return t.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_customers(lines: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Write good customer rows and quarantined lines as Parquet; return the good rows read back."""
    good = customers_good(lines).drop("line_id")
    good.write.mode("overwrite").parquet(out_dir)
    customer_csv_quarantine(lines).write.mode("overwrite").parquet(quarantine_dir)
    return lines.sparkSession.read.schema(good.schema).parquet(out_dir)


def customers_latest(lines: DataFrame) -> DataFrame:
    """One row per customer_id: its good line with the greatest line_id."""
    good = customers_good(lines)
    latest = good.groupBy("customer_id").agg(
        F.max_by(F.struct("first_name", "last_name", "country"), "line_id").alias("r"))
    return latest.select("customer_id", "r.first_name", "r.last_name", "r.country")


def customers_history(lines: DataFrame) -> DataFrame:
    """Every version of each customer's record, in delivery order.

    A version lasts from the line that brought it to the line of the next one;
    a record delivered again unchanged starts none.
    """
    record = F.struct("first_name", "last_name", "country")
    order = Window.partitionBy("customer_id").orderBy("line_id")
    changed = customers_good(lines).withColumn("before", F.lag(record).over(order)).where(
        F.col("before").isNull() | ~record.eqNullSafe(F.col("before")))
    return changed.select("customer_id", F.row_number().over(order).alias("version"), "first_name", "last_name", "country",
                          F.col("line_id").alias("from_line"), F.lead("line_id").over(order).alias("to_line"))


def customers_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_history(csv_lines(spark, tables_dir, CUSTOMER_LINES))


def csv_scan_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_scan_customers(csv_lines(spark, tables_dir, CUSTOMER_LINES))


def customer_csv_preview_report(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Two customers from the files, in no declared order."""
    return csv_scan_customers(csv_lines(spark, tables_dir, CUSTOMER_LINES)).limit(n)


def customer_csv_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_csv_quarantine(csv_lines(spark, tables_dir, CUSTOMER_LINES))


def csv_customers_to_parquet_report(spark: SparkSession, tables_dir: str,
                                    out_dir: str | None = None,
                                    quarantine_dir: str | None = None) -> DataFrame:
    base = output_path(spark, "customer_ingest")
    return ingest_customers(csv_lines(spark, tables_dir, CUSTOMER_LINES),
                            out_dir or f"{base}/customers", quarantine_dir or f"{base}/customers_quarantine")


def customers_latest_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current customers, written as a Parquet table and read back."""
    out_dir = out_dir or output_path(spark, "customers_latest")
    latest = customers_latest(csv_lines(spark, tables_dir, CUSTOMER_LINES))
    latest.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.CUSTOMER_SCHEMA).parquet(out_dir)


# ---------------------------------------------------------------- orders

def order_reason() -> F.Column:
    return (F.when(F.col("n_fields") != 4, "field_count")
            .when(F.col("order_id").isNull(), "order_id")
            .when(F.col("customer_id").isNull(), "customer_id")
            .when(F.col("order_date").isNull(), "order_date")
            .when(F.col("amount").isNull(), "amount"))


def orders_good(lines: DataFrame) -> DataFrame:
    return (orders_typed(lines).where(order_reason().isNull())
            .select("order_id", "customer_id", "order_date", "amount", "file_name", "line_no", "line_id"))


def order_csv_quarantine(lines: DataFrame) -> DataFrame:
    t = orders_typed(lines).withColumn("reason", order_reason())
    return t.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def ingest_orders(lines: DataFrame, out_dir: str, quarantine_dir: str) -> DataFrame:
    good = orders_good(lines).drop("line_id")
    good.write.mode("overwrite").parquet(out_dir)
    order_csv_quarantine(lines).write.mode("overwrite").parquet(quarantine_dir)
    return lines.sparkSession.read.schema(good.schema).parquet(out_dir)


def orders_latest(lines: DataFrame) -> DataFrame:
    """One row per order_id: its good line with the greatest line_id (corrections win)."""
    latest = orders_good(lines).groupBy("order_id").agg(
        F.max_by(F.struct("customer_id", "order_date", "amount"), "line_id").alias("r"))
    return latest.select("order_id", "r.customer_id", "r.order_date", "r.amount")


def csv_scan_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_scan_orders(csv_lines(spark, tables_dir, ORDER_LINES))


def csv_orders_to_parquet_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 quarantine_dir: str | None = None) -> DataFrame:
    base = output_path(spark, "order_ingest")
    return ingest_orders(csv_lines(spark, tables_dir, ORDER_LINES),
                         out_dir or f"{base}/orders", quarantine_dir or f"{base}/orders_quarantine")


def orders_latest_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or output_path(spark, "orders_latest")
    orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(schemas.ORDER_SCHEMA).parquet(out_dir)


# ---------------------------------------------------------------- reports

def orders_daily_amount(orders: DataFrame) -> DataFrame:
    """Per order date: orders, distinct customers and total amount (as double)."""
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(F.col("amount").cast("double")).alias("total_amount"))


def orders_daily_amount_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_daily_amount(orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)))


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Order count and amount per customer, combined map-side before any join."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("amount").cast("double")).alias("total_amount"))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose customer_id names no current customer (an anti join)."""
    return orders.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "amount")


def orphan_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_orders(orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)),
                         customers_latest(csv_lines(spark, tables_dir, CUSTOMER_LINES)))


def customer_order_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every current customer with its order count and total (0 when none)."""
    per = orders_per_customer(orders)
    return (customers.join(per, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "country",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount")))


def customer_order_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_order_totals(orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)),
                                 customers_latest(csv_lines(spark, tables_dir, CUSTOMER_LINES)))


def order_amount_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country (exact text, NULL a group): orders and total of matched orders."""
    per = orders_per_customer(orders)
    return (customers.join(per, "customer_id", "inner").groupBy("country")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.sum("total_amount").alias("total_amount")))


def order_amount_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_amount_by_country(orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)),
                                   customers_latest(csv_lines(spark, tables_dir, CUSTOMER_LINES)))


def country_daily_amounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per country and order date, the total amount of matched orders."""
    per_day = orders.groupBy("customer_id", "order_date").agg(
        F.sum(F.col("amount").cast("double")).alias("amount"))
    return (customers.where(F.col("country").isNotNull()).select("customer_id", "country")
            .join(per_day, "customer_id", "inner")
            .groupBy("country", "order_date").agg(F.sum("amount").alias("total")))


def country_daily_amount_change_points(orders: DataFrame, customers: DataFrame,
                                       penalty: float = 10.0) -> DataFrame:
    """Days where each country's daily order total shifts level (same detector as the daily job)."""
    daily = (country_daily_amounts(orders, customers)
             .withColumn("ts", F.col("order_date").cast("timestamp")))
    segs = segment_series(daily, ["country"], ts_col="ts", value_col="total", penalties=[penalty])
    return (breaks_from_segments(segs, ["country"])
            .select("country", F.to_date("change_point_ts").alias("change_date"),
                    "cp_index", "segment_id", "model", "penalty"))


def country_daily_amount_change_points_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_daily_amount_change_points(
        orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)),
        customers_latest(csv_lines(spark, tables_dir, CUSTOMER_LINES)))


def country_shift_drivers(orders: DataFrame, customers: DataFrame, penalty: float = 10.0) -> DataFrame:
    """What each customer adds to every level shift in its country's daily order total.

    ``before`` and ``after`` are a customer's amounts per day in the stretches on
    both sides of the shift, counting only days on which the country has orders.
    The contributions at a shift add up to the step of the country's daily mean.
    """
    daily = country_daily_amounts(orders, customers).withColumn("ts", F.col("order_date").cast("timestamp"))
    stretches = segment_series(daily, ["country"], ts_col="ts", value_col="total", penalties=[penalty])
    dates = F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))
    days = stretches.select("country", F.col("segment_no").alias("stretch"), F.explode(dates).alias("order_date"))
    amounts = (orders.groupBy("customer_id", "order_date").agg(F.sum(F.col("amount").cast("double")).alias("amount"))
               .join(customers.select("customer_id", "country"), "customer_id").join(days, ["country", "order_date"])
               .groupBy("country", "stretch", "customer_id").agg(F.sum("amount").alias("amount")))
    sides = [amounts.select("country", "customer_id", F.col("stretch").alias("shift"), F.col("amount").alias("old"), F.lit(0.0).alias("new")),
             amounts.select("country", "customer_id", F.col("stretch") - 1, F.lit(0.0), "amount")]
    both = sides[0].union(sides[1]).groupBy("country", "shift", "customer_id").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    days_after = F.lead("n").over(Window.partitionBy("country").orderBy("segment_no"))
    shifts = stretches.withColumn("days_after", days_after).where(F.col("end_pos") < F.col("n_points")).select(
        "country", F.col("segment_no").alias("shift"), F.col("end_pos").alias("cp_index"), F.to_date("end_ts").alias("change_date"), "n", "days_after")
    before, after = F.col("old") / F.col("n"), F.col("new") / F.col("days_after")
    return both.join(shifts, ["country", "shift"]).select(
        "country", "cp_index", "change_date", "customer_id", before.alias("before"), after.alias("after"), (after - before).alias("contribution"))


def country_shift_drivers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_shift_drivers(orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)),
                                 customers_latest(csv_lines(spark, tables_dir, CUSTOMER_LINES)))


def order_retention(orders: DataFrame) -> DataFrame:
    """Per week of first order, how many of those customers order again in each later week.

    Weeks begin on Monday.  ``share`` is ``active`` over ``customers``; weeks in
    which nobody of a cohort orders have no row.
    """
    weeks = orders.groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "week")).alias("weeks"))
    cohort = F.array_min("weeks").alias("cohort")
    later = weeks.select(cohort, F.explode("weeks").alias("week")).withColumn("week_no", (F.date_diff("week", "cohort") / 7).cast("int"))
    active = later.groupBy("cohort", "week_no").agg(F.count(F.lit(1)).alias("active"))
    customers = F.max("active").over(Window.partitionBy("cohort"))
    return active.select("cohort", "week_no", customers.alias("customers"), "active", (F.col("active") / customers).alias("share"))


def order_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_retention(orders_latest(csv_lines(spark, tables_dir, ORDER_LINES)))
