"""Declared schemas of the stored tables, so nothing is inferred at read time."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
REVENUE = DecimalType(18, 2)
ZSCORE = DecimalType(10, 4)

TRANSACTIONS = StructType([
    StructField("transaction_id", LongType()),
    StructField("product_id", IntegerType()),
    StructField("store_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("price", MONEY),
    StructField("timestamp", TimestampNTZType()),
])

# Records of the sales topic as a broker exposes them.
MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("timestampType", IntegerType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# Decoded sale lines, keyed by their topic position.
DECODED = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("product_id", IntegerType()),
    StructField("store_id", LongType()),
    StructField("quantity", IntegerType()),
    StructField("price", MONEY),
    StructField("timestamp", TimestampNTZType()),
])

STORE_DAYS = StructType([
    StructField("Store", LongType()),
    StructField("DayOfWeek", IntegerType()),
    StructField("Date", DateType()),
    StructField("Sales", IntegerType()),
    StructField("Customers", IntegerType()),
    StructField("Open", IntegerType()),
    StructField("Promo", IntegerType()),
    StructField("StateHoliday", StringType()),
    StructField("SchoolHoliday", IntegerType()),
])

STORE_INFO = StructType([
    StructField("Store", LongType()),
    StructField("StoreType", StringType()),
    StructField("Assortment", StringType()),
    StructField("CompetitionDistance", DoubleType()),
    StructField("CompetitionOpenSinceMonth", IntegerType()),
    StructField("CompetitionOpenSinceYear", IntegerType()),
    StructField("Promo2", IntegerType()),
    StructField("Promo2SinceWeek", IntegerType()),
    StructField("Promo2SinceYear", IntegerType()),
    StructField("PromoInterval", StringType()),
])

# The daily sales table with every column either feed or the feature job writes.
SALES = StructType([
    StructField("id", LongType()),
    StructField("product_id", LongType()),
    StructField("store_id", LongType()),
    StructField("sale_date", DateType()),
    StructField("total_quantity", LongType()),
    StructField("total_revenue", REVENUE),
    StructField("avg_price", MONEY),
    StructField("promo_flag", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("lag_1", MONEY),
    StructField("lag_7", MONEY),
    StructField("rolling_mean_7", MONEY),
])

SALES_COLUMNS = [f.name for f in SALES.fields]

# Columns the history load and the feature job may have to add to a filled table.
SALES_EXTRA_COLUMNS = [f for f in SALES.fields if f.name in
                       ("avg_price", "promo_flag", "day_of_week", "lag_1", "lag_7", "rolling_mean_7")]

PREDICTIONS = StructType([
    StructField("id", LongType()),
    StructField("product_id", LongType()),
    StructField("store_id", LongType()),
    StructField("predicted_date", DateType()),
    StructField("predicted_demand", MONEY),
    StructField("created_at", TimestampNTZType()),
])

ANOMALIES = StructType([
    StructField("id", LongType()),
    StructField("store_id", LongType()),
    StructField("product_id", LongType()),
    StructField("sale_date", DateType()),
    StructField("anomaly_flag", BooleanType()),
    StructField("z_score", ZSCORE),
    StructField("detected_at", TimestampNTZType()),
])

FORECAST_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("batch_id", LongType()),
    StructField("item_no", IntegerType()),
    StructField("product_id", LongType()),
    StructField("store_id", LongType()),
    StructField("horizon_days", IntegerType()),
    StructField("requested_at", TimestampNTZType()),
])

# Model feature order inside every 14-step input sequence.
FEATURE_NAMES = ["total_quantity", "lag_1", "lag_7", "rolling_7", "avg_price",
                 "day_of_week", "is_weekend", "month"]
