"""Fixed schemas of every table the jobs read or write.

Sources are always read with one of these schemas, never an inferred one, so a
malformed file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

# Raw invoice lines as they arrive from the stores' workbooks.
RAW_LINES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DecimalType(12, 3)),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

RAW_COLUMNS = [f.name for f in RAW_LINES.fields]

# Cleaned lines: invoice time reduced to its date, line total appended.
CLEAN_COLUMNS = RAW_COLUMNS + ["TotalPrice"]

SALES_FACT = T.StructType([
    T.StructField("sales_id", T.StringType()),
    T.StructField("time_key", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_price", T.DecimalType(18, 3)),
])

TIME_DIM = T.StructType([
    T.StructField("time_key", T.IntegerType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

CUSTOMER_DIM = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country_id", T.IntegerType()),
])

COUNTRY_DIM = T.StructType([
    T.StructField("country_id", T.IntegerType()),
    T.StructField("country_name", T.StringType()),
])

PRODUCT_DIM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("description", T.StringType()),
])

STAR_SCHEMAS = {
    "sales_fact": SALES_FACT,
    "time_dim": TIME_DIM,
    "customer_dim": CUSTOMER_DIM,
    "country_dim": COUNTRY_DIM,
    "product_dim": PRODUCT_DIM,
}

# One physical line of a legacy CSV export.
CSV_ROWS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Columns of the legacy cleaned CSV exports, in file order.
CSV_EXPORT_HEADER = ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,"
                     "UnitPrice,CustomerID,Country,TotalPrice")

# Typed rows parsed from the legacy CSV exports.
CLEAN_CSV = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.DateType()),
    T.StructField("UnitPrice", T.DecimalType(12, 3)),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("TotalPrice", T.DecimalType(18, 3)),
])

# The denormalised sales view the dashboard reads.
SALES_VIEW_COLUMNS = ["sales_id", "quantity", "total_price", "invoice_date", "year",
                      "month", "customer_id", "country_name", "description"]
