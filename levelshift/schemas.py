"""Fixed schemas of the tables the jobs read and write.  Readers always pass these."""

from pyspark.sql import types as T

# Raw measurements as the detection job reads them.
EVENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("ds", T.StringType(), True),
])

# One row per interior break of a series.
CHANGE_POINT_SCHEMA = T.StructType([
    T.StructField("ds", T.StringType(), True),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("change_point_ts", T.TimestampType(), True),
    T.StructField("cp_index", T.IntegerType(), True),
    T.StructField("segment_id", T.IntegerType(), True),
    T.StructField("model", T.StringType(), True),
    T.StructField("penalty", T.DoubleType(), True),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.IntegerType(), True),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("last_name", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType(), True),
    T.StructField("customer_id", T.IntegerType(), True),
    T.StructField("order_date", T.DateType(), True),
    T.StructField("amount", T.FloatType(), True),
])

# Text lines of delimited files, one row per physical line.
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

GEN_SETTINGS_SCHEMA = T.StructType([
    T.StructField("setting_id", T.LongType(), True),
    T.StructField("ds", T.StringType(), True),
    T.StructField("users", T.IntegerType(), True),
    T.StructField("min_points", T.IntegerType(), True),
    T.StructField("max_points", T.IntegerType(), True),
    T.StructField("skew_user_prob", T.DoubleType(), True),
    T.StructField("skew_multiplier", T.IntegerType(), True),
    T.StructField("seed", T.LongType(), True),
])

PLANTED_BREAKS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("ds", T.StringType(), True),
    T.StructField("planted_index", T.IntegerType(), True),
    T.StructField("segment_no", T.IntegerType(), True),
    T.StructField("n_points", T.IntegerType(), True),
])

TASK_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("dag_id", T.StringType(), True),
    T.StructField("task_id", T.StringType(), True),
    T.StructField("ds", T.StringType(), True),
    T.StructField("try_number", T.IntegerType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("start_ts", T.TimestampType(), True),
    T.StructField("end_ts", T.TimestampType(), True),
    T.StructField("conf", T.StringType(), True),
])
