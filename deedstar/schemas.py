"""Column names and schemas shared by every layer of the warehouse."""

from pyspark.sql import types as T

# The 21 columns of a borough sales extract, in file order.
RAW_COLUMNS = [
    "borough",
    "neighborhood",
    "building_class_category",
    "tax_class_at_present",
    "block",
    "lot",
    "ease_ment",
    "building_class_at_present",
    "address",
    "apartment_number",
    "zip_code",
    "residential_units",
    "commercial_units",
    "total_units",
    "land_square_feet",
    "gross_square_feet",
    "year_built",
    "tax_class_at_time_of_sale",
    "building_class_at_time_of_sale",
    "sale_price",
    "sale_date",
]

# Extract columns that hold numbers, and the one that holds the sale date.
RAW_NUMERIC_COLUMNS = [
    "borough",
    "block",
    "lot",
    "ease_ment",
    "residential_units",
    "commercial_units",
    "total_units",
    "land_square_feet",
    "gross_square_feet",
    "year_built",
    "sale_price",
]
RAW_DATE_COLUMN = "sale_date"

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("source_row", T.LongType(), True),
    ]
    + list(RAW_TEXT_SCHEMA.fields)
)

SALE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("source_row", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
    + list(RAW_TEXT_SCHEMA.fields)
)

MONEY = T.DecimalType(20, 2)
MONEY_TOTAL = T.DecimalType(38, 2)

# Typed staging table, preceded by the sale identifier.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.StringType(), True),
        T.StructField("borough_name", T.StringType(), True),
        T.StructField("neighborhood_name", T.StringType(), True),
        T.StructField("building_class_category_code", T.StringType(), True),
        T.StructField("building_class_category_description", T.StringType(), True),
        T.StructField("tax_class_specific", T.StringType(), True),
        T.StructField("property_id", T.StringType(), True),
        T.StructField("borough_code", T.IntegerType(), True),
        T.StructField("block_number", T.IntegerType(), True),
        T.StructField("lot_number", T.IntegerType(), True),
        T.StructField("easement", T.IntegerType(), True),
        T.StructField("property_address", T.StringType(), True),
        T.StructField("standardized_address", T.StringType(), True),
        T.StructField("apartment_number", T.StringType(), True),
        T.StructField("zip_code", T.StringType(), True),
        T.StructField("number_of_residential_units", T.IntegerType(), True),
        T.StructField("number_of_commercial_units", T.IntegerType(), True),
        T.StructField("total_number_of_units", T.IntegerType(), True),
        T.StructField("land_square_feet", MONEY, True),
        T.StructField("gross_square_feet", MONEY, True),
        T.StructField("year_built", T.IntegerType(), True),
        T.StructField("building_class_specific", T.StringType(), True),
        T.StructField("sale_price", MONEY, True),
        T.StructField("sale_date", T.DateType(), True),
        T.StructField("is_valid_market_sale", T.IntegerType(), True),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

# Attributes whose change opens a new property version, and attributes that
# are carried from the row that opens it.
TRACKED_COLUMNS = [
    "building_class_category_description",
    "standardized_address",
    "building_class_specific",
]
CARRIED_COLUMNS = ["borough_name", "neighborhood_name", "zip_code"]

DIM_PROPERTY_COLUMNS = [
    "property_key",
    "property_id",
    "borough_name",
    "neighborhood_name",
    "zip_code",
    "building_class_category_description",
    "property_address",
    "building_class_specific",
    "valid_from",
    "valid_to",
    "is_current",
]

DIM_DATE_COLUMNS = [
    "date_key",
    "full_date",
    "day_of_week_num",
    "day_of_week_name",
    "day_in_month",
    "day_in_year",
    "week_in_year",
    "month_num",
    "month_name",
    "quarter_num",
    "quarter_name",
    "year_num",
    "is_weekend",
    "is_first_day_in_month",
    "is_last_day_in_month",
]

FACT_COLUMNS = [
    "sale_key",
    "property_key",
    "date_key",
    "apartment_number",
    "sale_price",
    "is_valid_market_sale",
    "sale_id",
]

# The six fact columns a serving database receives.
PUBLISHED_FACT_COLUMNS = FACT_COLUMNS[:6]

ADDRESS_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.StringType(), True),
        T.StructField("property_address", T.StringType(), True),
        T.StructField("standardized_address", T.StringType(), True),
    ]
)
ADDRESS_RESULT_COLUMNS = [f.name for f in ADDRESS_RESULT_SCHEMA.fields]

# Texts the enrichment step saves instead of a label.
MISSING_ADDRESS = "Missing Address"
NOT_FOUND = "Address Not Found in NYC"
REQUEST_ERROR = "API Request Error"
FAILURE_TEXTS = [MISSING_ADDRESS, NOT_FOUND, REQUEST_ERROR]
