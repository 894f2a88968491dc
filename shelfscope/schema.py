"""Column names and declared schemas of the retail tables."""

from pyspark.sql import types as T

# The 15 dimension columns of a sales line, in table order.
DIMS = [
    "Promotion", "Sales_Channel", "State", "Category_Name", "Sub_Category_Name",
    "Unknown_3", "Unknown_2", "Chain", "Store", "Supplier", "Region", "Area",
    "Cluster", "Unknown_1", "Pack_Size",
]
# A sales line's key: its dimensions plus the fiscal week.
KEYS = DIMS + ["Fiscal_Week"]
MEASURES = ["Units_Sold", "Sales_Excl_Tax"]
RAW_COLUMNS = KEYS + MEASURES
UNKNOWNS = ["Unknown_1", "Unknown_2", "Unknown_3"]

SALES_RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in KEYS]
    + [
        T.StructField("Units_Sold", T.StringType(), True),
        T.StructField("Sales_Excl_Tax", T.DoubleType(), True),
    ]
)

SALES_CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in DIMS]
    + [
        T.StructField("Fiscal_Week", T.IntegerType(), True),
        T.StructField("Units_Sold", T.DoubleType(), True),
        T.StructField("Sales_Excl_Tax", T.DoubleType(), True),
        T.StructField("Year", T.IntegerType(), True),
        T.StructField("Week", T.IntegerType(), True),
    ]
)

FIELD_OPTIONS_SCHEMA = T.StructType([
    T.StructField("field_pos", T.IntegerType(), False),
    T.StructField("field", T.StringType(), False),
    T.StructField("choices", T.ArrayType(T.StringType(), True), False),
])

FILTER_OUTPUTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("asked_at", T.TimestampType(), False),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("model_version", T.StringType(), False),
    T.StructField("question", T.StringType(), False),
    T.StructField("output", T.StringType(), True),
])

FILTER_TYPE = T.ArrayType(T.StructType([
    T.StructField("dim", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
]), True)

YOY_QUESTIONS_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType(), False),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("asked_at", T.TimestampType(), False),
    T.StructField("start_week", T.IntegerType(), False),
    T.StructField("end_week", T.IntegerType(), True),
    T.StructField("filters", FILTER_TYPE, True),
])

TABLE_SCHEMAS = {
    "retail_sales_raw": SALES_RAW_SCHEMA,
    "field_options": FIELD_OPTIONS_SCHEMA,
    "genai_filter_outputs": FILTER_OUTPUTS_SCHEMA,
    "yoy_questions": YOY_QUESTIONS_SCHEMA,
}
