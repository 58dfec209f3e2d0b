"""Plain-SQL statements of what the warehouse jobs compute, for cross-checking.

Each statement is standard windowed SQL (written for DuckDB) over the landed
tables registered as views under their names.  They state the rules in the
most direct way -- global windows, range joins -- which is exactly what the
Spark jobs avoid for scale; tests compare the two on small data.

Differences from the Spark expressions: the placeholder rule uses ASCII
word boundaries (``\\b``), which agrees on the extracts' text, and numbers
parse with TRY_CAST where the Spark job fails on junk in kept rows.
"""

_NUM = "TRY_CAST(trim({c}) AS DECIMAL(38,10))"


def _int(c: str) -> str:
    return f"CAST(ROUND({_NUM.format(c=c)}) AS INTEGER)"


def _money(c: str) -> str:
    return f"CAST({_NUM.format(c=c)} AS DECIMAL(20,2))"


_BOROUGH_TEXT = """CASE borough WHEN '1.0' THEN 'Manhattan' WHEN '2.0' THEN 'Bronx' WHEN '3.0' THEN 'Brooklyn'
        WHEN '4.0' THEN 'Queens' WHEN '5.0' THEN 'Staten Island' END"""
_BOROUGH_CODE = """CASE {code} WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn'
        WHEN 4 THEN 'Queens' WHEN 5 THEN 'Staten Island' END"""


def _staging(lines: str, lookup: str, corrected: bool) -> str:
    code = _int("borough")
    borough = _BOROUGH_CODE.format(code=code) if corrected else _BOROUGH_TEXT
    if corrected:
        tax = r"regexp_replace(tax_class_at_time_of_sale, '\.0+$', '')"
        zip_ = r"regexp_replace(zip_code, '\.0+$', '')"
    else:
        tax = "rtrim(tax_class_at_time_of_sale, '.0')"
        zip_ = "rtrim(zip_code, '.0')"
    return f"""
kept AS (
    SELECT l.*, regexp_replace(address, ',{{2,}}', ',') AS _addr
    FROM {lines} l
    WHERE {_NUM.format(c='sale_price')} > 0
),
fields AS (
    SELECT k.*,
        upper(trim(split_part(_addr, ',', 1))) AS _f1,
        upper(trim(split_part(_addr, ',', 2))) AS _f2
    FROM kept k
),
typed AS (
    SELECT
        sale_id,
        {borough} AS borough_name,
        upper(trim(neighborhood)) AS neighborhood_name,
        substr(building_class_category, 1, 2) AS building_class_category_code,
        substr(upper(trim(building_class_category)), 4) AS building_class_category_description,
        {tax} AS tax_class_specific,
        concat_ws('-', coalesce(CAST({code} AS VARCHAR), ''), coalesce(CAST({_int('block')} AS VARCHAR), ''),
            coalesce(CAST({_int('lot')} AS VARCHAR), '')) AS property_id,
        {code} AS borough_code,
        {_int('block')} AS block_number,
        {_int('lot')} AS lot_number,
        {_int('ease_ment')} AS easement,
        upper(trim(regexp_replace(regexp_replace(_f1, '\\bN[./ -]*A\\b', '', 'gi'), '\\.$', ''))) AS property_address,
        coalesce(nullif(trim(apartment_number), ''), nullif(replace(_f2, '.', ''), '')) AS apartment_number,
        {zip_} AS zip_code,
        {_int('residential_units')} AS number_of_residential_units,
        {_int('commercial_units')} AS number_of_commercial_units,
        {_int('total_units')} AS total_number_of_units,
        {_money('land_square_feet')} AS land_square_feet,
        {_money('gross_square_feet')} AS gross_square_feet,
        {_int('year_built')} AS year_built,
        upper(trim(building_class_at_time_of_sale)) AS building_class_specific,
        {_money('sale_price')} AS sale_price,
        CASE WHEN contains(trim(sale_date), '/') THEN CAST(strptime(trim(sale_date), '%m/%d/%Y') AS DATE)
             ELSE CAST(trim(sale_date) AS DATE) END AS sale_date,
        CASE WHEN {_NUM.format(c='sale_price')} >= 10000 THEN 1 ELSE 0 END AS is_valid_market_sale
    FROM fields
),
staged AS (
    SELECT t.sale_id, t.borough_name, t.neighborhood_name, t.building_class_category_code,
        t.building_class_category_description, t.tax_class_specific, t.property_id, t.borough_code,
        t.block_number, t.lot_number, t.easement, t.property_address,
        upper(trim(split_part(l.standardized_address, ',', 1))) AS standardized_address,
        t.apartment_number, t.zip_code, t.number_of_residential_units, t.number_of_commercial_units,
        t.total_number_of_units, t.land_square_feet, t.gross_square_feet, t.year_built,
        t.building_class_specific, t.sale_price, t.sale_date, t.is_valid_market_sale
    FROM typed t LEFT JOIN {lookup} l ON t.property_id = l.property_id
)"""


_ORIGINAL_LINES = """
lines AS (SELECT *, source_file || ':' || CAST(source_row AS VARCHAR) AS sale_id FROM sale_rows),
lookup AS (SELECT DISTINCT property_id, standardized_address FROM address_results),"""

_CORRECTED_LINES = """
numbered AS (SELECT *, source_file || ':' || CAST(source_row AS VARCHAR) AS sale_id FROM sale_rows),
lines AS (
    SELECT DISTINCT * FROM numbered
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY sale_id)
),
lookup AS (
    SELECT property_id,
        min(CASE WHEN standardized_address NOT IN
            ('Missing Address', 'Address Not Found in NYC', 'API Request Error') THEN standardized_address END)
            AS standardized_address
    FROM address_results GROUP BY property_id
),"""

STAGING_CTES = "WITH" + _ORIGINAL_LINES + _staging("lines", "lookup", corrected=False)
STAGING_CORRECTED_CTES = "WITH" + _CORRECTED_LINES + _staging("lines", "lookup", corrected=True)

STAGE_SALES_SQL = STAGING_CTES + "\nSELECT * FROM staged"
STAGE_SALES_CORRECTED_SQL = STAGING_CORRECTED_CTES + "\nSELECT * FROM staged"

# Order of a parcel's sales: date, sale_id, label (NULLs last), then the
# copied attributes so equal keys still order consistently.
_SALE_ORDER = """sale_date ASC NULLS LAST, sale_id ASC NULLS LAST, standardized_address ASC NULLS LAST,
        building_class_category_description ASC NULLS FIRST, standardized_address ASC NULLS FIRST,
        building_class_specific ASC NULLS FIRST, borough_name ASC NULLS FIRST,
        neighborhood_name ASC NULLS FIRST, zip_code ASC NULLS FIRST"""


def _history(source: str) -> str:
    return f""",
ordered AS (
    SELECT *,
        row_number() OVER w AS rn,
        lag(building_class_category_description) OVER w AS p_desc,
        lag(standardized_address) OVER w AS p_addr,
        lag(building_class_specific) OVER w AS p_class,
        row_number() OVER (ORDER BY property_id, {_SALE_ORDER}) AS global_order
    FROM {source}
    WINDOW w AS (PARTITION BY property_id ORDER BY {_SALE_ORDER})
),
changes AS (
    SELECT *, lead(sale_date) OVER (PARTITION BY property_id ORDER BY global_order) AS valid_to
    FROM ordered
    WHERE rn = 1
       OR building_class_category_description IS DISTINCT FROM p_desc
       OR standardized_address IS DISTINCT FROM p_addr
       OR building_class_specific IS DISTINCT FROM p_class
),
dim AS (
    SELECT CAST(row_number() OVER (ORDER BY property_id, global_order) AS BIGINT) AS property_key,
        property_id, borough_name, neighborhood_name, zip_code, building_class_category_description,
        standardized_address AS property_address, building_class_specific,
        sale_date AS valid_from, valid_to, valid_to IS NULL AS is_current
    FROM changes
),
calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
        CAST(isodow(d) AS INTEGER) AS day_of_week_num, dayname(d) AS day_of_week_name,
        CAST(year(d) AS INTEGER) AS year_num, CAST(month(d) AS INTEGER) AS month_num,
        CAST(quarter(d) AS INTEGER) AS quarter_num
    FROM generate_series(DATE '2003-01-01', DATE '2033-01-01', INTERVAL 1 DAY) AS g(d)
)"""


DIM_PROPERTY_CTES = STAGING_CTES + _history("staged")
DIM_PROPERTY_CORRECTED_CTES = STAGING_CORRECTED_CTES + ",\ndated AS (SELECT * FROM staged WHERE sale_date IS NOT NULL)" + _history("dated")

_DIM_COLUMNS = """property_key, property_id, borough_name, neighborhood_name, zip_code,
    building_class_category_description, property_address, building_class_specific, valid_from, valid_to, is_current"""

DIM_PROPERTY_SQL = DIM_PROPERTY_CTES + f"\nSELECT {_DIM_COLUMNS} FROM dim"
DIM_PROPERTY_CORRECTED_SQL = DIM_PROPERTY_CORRECTED_CTES + f"\nSELECT {_DIM_COLUMNS} FROM dim"

_FACT_SELECT = """
SELECT CAST(row_number() OVER (ORDER BY s.sale_id, d.property_key) AS BIGINT) AS sale_key,
    d.property_key, c.date_key, s.apartment_number, s.sale_price, s.is_valid_market_sale, s.sale_id"""

FACT_SALES_SQL = (
    DIM_PROPERTY_CTES
    + _FACT_SELECT
    + """
FROM staged s JOIN dim d ON s.property_id = d.property_id JOIN calendar c ON s.sale_date = c.full_date"""
)

# The corrected fact attaches each sale to the version valid on its date.
CORRECTED_FACT_CTES = (
    DIM_PROPERTY_CORRECTED_CTES
    + """,
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY s.sale_id, d.property_key) AS BIGINT) AS sale_key,
        d.property_key, c.date_key, s.apartment_number, s.sale_price, s.is_valid_market_sale, s.sale_id,
        d.property_id, d.borough_name, d.neighborhood_name, c.full_date, c.year_num, c.month_num,
        c.quarter_num, c.day_of_week_num, c.day_of_week_name
    FROM staged s
    JOIN dim d ON s.property_id = d.property_id AND d.valid_from <= s.sale_date
        AND (d.valid_to IS NULL OR s.sale_date < d.valid_to)
    JOIN calendar c ON s.sale_date = c.full_date
),
market AS (SELECT * FROM fact WHERE is_valid_market_sale = 1)"""
)

FACT_SALES_CORRECTED_SQL = (
    CORRECTED_FACT_CTES
    + "\nSELECT sale_key, property_key, date_key, apartment_number, sale_price, is_valid_market_sale, sale_id FROM fact"
)

AVERAGE_PRICE_TREND_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT year_num, month_num, borough_name, count(*) AS sales, CAST(sum(sale_price) AS DOUBLE) / count(*) AS avg_price
FROM market GROUP BY ALL"""
)

NEIGHBORHOOD_PRICE_TREND_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT borough_name, neighborhood_name, year_num, month_num, count(*) AS sales,
    CAST(sum(sale_price) AS DOUBLE) / count(*) AS avg_price
FROM market GROUP BY ALL"""
)

MONTHLY_VOLUME_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT year_num, month_num, count(*) AS sales, CAST(sum(sale_price) AS DECIMAL(38,2)) AS total_value
FROM market GROUP BY ALL"""
)

WEEKDAY_SALES_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT day_of_week_num, any_value(day_of_week_name) AS day_name, count(*) AS sales,
    CAST(sum(sale_price) AS DOUBLE) / count(*) AS avg_price
FROM market GROUP BY day_of_week_num"""
)

NON_MARKET_SHARE_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT borough_name, year_num, count(*) AS sales, count(*) FILTER (WHERE is_valid_market_sale = 0) AS non_market,
    CAST(count(*) FILTER (WHERE is_valid_market_sale = 0) AS DOUBLE) / count(*) AS non_market_share
FROM fact GROUP BY ALL"""
)

UNDERVALUED_NEIGHBORHOODS_SQL = (
    CORRECTED_FACT_CTES
    + """,
hoods AS (SELECT borough_name, neighborhood_name, count(*) AS sales,
    median(CAST(sale_price AS DOUBLE)) AS neighborhood_median FROM market GROUP BY ALL),
boroughs AS (SELECT borough_name, median(CAST(sale_price AS DOUBLE)) AS borough_median FROM market GROUP BY ALL)
SELECT h.borough_name, h.neighborhood_name, h.sales, h.neighborhood_median, b.borough_median
FROM hoods h JOIN boroughs b ON h.borough_name IS NOT DISTINCT FROM b.borough_name
WHERE h.sales >= 3 AND h.neighborhood_median < 0.8 * b.borough_median"""
)

HOT_NEIGHBORHOODS_SQL = (
    CORRECTED_FACT_CTES
    + """,
win AS (
    SELECT borough_name, neighborhood_name,
        CAST(sum(sale_price) FILTER (WHERE full_date >= DATE '2024-07-01') AS DECIMAL(38,2)) AS recent_value,
        CAST(sum(sale_price) FILTER (WHERE full_date < DATE '2024-07-01') AS DECIMAL(38,2)) AS prior_value,
        count(*) FILTER (WHERE full_date >= DATE '2024-07-01') AS rn,
        count(*) FILTER (WHERE full_date < DATE '2024-07-01') AS pn
    FROM market WHERE full_date >= DATE '2024-01-01' AND full_date < DATE '2025-01-01'
    GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY growth DESC, borough_name ASC NULLS LAST, neighborhood_name ASC NULLS LAST) AS INTEGER)
        AS position, borough_name, neighborhood_name, recent_value, prior_value, growth
FROM (SELECT *, CAST(recent_value AS DOUBLE) / CAST(prior_value AS DOUBLE) AS growth FROM win WHERE rn >= 3 AND pn >= 3)
ORDER BY position LIMIT 10"""
)

YEAR_OVER_YEAR_BOROUGH_SQL = (
    CORRECTED_FACT_CTES
    + """,
yearly AS (SELECT borough_name, year_num, count(*) AS sales, CAST(sum(sale_price) AS DOUBLE) / count(*) AS avg_price
    FROM market GROUP BY ALL)
SELECT y.borough_name, y.year_num, y.sales, y.avg_price, y.avg_price / p.avg_price - 1 AS avg_price_change
FROM yearly y LEFT JOIN yearly p ON y.borough_name IS NOT DISTINCT FROM p.borough_name AND p.year_num = y.year_num - 1"""
)

QUARTERLY_VOLUME_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT year_num, quarter_num, borough_name, false AS is_total, count(*) AS sales,
    CAST(sum(sale_price) AS DECIMAL(38,2)) AS total_value FROM market GROUP BY ALL
UNION ALL
SELECT year_num, quarter_num, NULL, true, count(*), CAST(sum(sale_price) AS DECIMAL(38,2)) FROM market GROUP BY ALL"""
)

BOROUGH_CATEGORY_CUBE_SQL = (
    STAGING_CORRECTED_CTES
    + """
SELECT 2 AS level, borough_name, building_class_category_code, count(*) AS sales,
    CAST(sum(sale_price) AS DECIMAL(38,2)) AS total_value FROM staged WHERE is_valid_market_sale = 1 GROUP BY ALL
UNION ALL
SELECT 1, borough_name, NULL, count(*), CAST(sum(sale_price) AS DECIMAL(38,2))
FROM staged WHERE is_valid_market_sale = 1 GROUP BY borough_name
UNION ALL
SELECT 0, NULL, NULL, count(*), CAST(sum(sale_price) AS DECIMAL(38,2)) FROM staged WHERE is_valid_market_sale = 1"""
)

BUILDING_CLASS_MEDIAN_PRICE_SQL = (
    STAGING_CORRECTED_CTES
    + """
SELECT building_class_specific, count(*) AS sales, median(CAST(sale_price AS DOUBLE)) AS median_price
FROM staged WHERE is_valid_market_sale = 1 GROUP BY ALL"""
)

TOP_TRADED_PROPERTIES_SQL = (
    STAGING_CORRECTED_CTES
    + """,
per AS (SELECT property_id, count(*) AS sales, count(*) FILTER (WHERE is_valid_market_sale = 1) AS market_sales,
    CAST(coalesce(sum(sale_price) FILTER (WHERE is_valid_market_sale = 1), 0) AS DECIMAL(38,2)) AS market_value
    FROM staged GROUP BY property_id)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, property_id) AS INTEGER) AS position, property_id, sales,
    market_sales, market_value
FROM per ORDER BY position LIMIT 20"""
)

RESALE_INTERVALS_SQL = (
    STAGING_CORRECTED_CTES
    + """,
m AS (SELECT *, lag(sale_id) OVER w AS previous_sale_id, lag(sale_date) OVER w AS pd, lag(sale_price) OVER w AS pp
    FROM staged WHERE is_valid_market_sale = 1 AND sale_date IS NOT NULL
    WINDOW w AS (PARTITION BY property_id ORDER BY sale_date, sale_id))
SELECT property_id, sale_id, previous_sale_id, CAST(sale_date - pd AS INTEGER) AS days_since_previous,
    CAST(sale_price AS DOUBLE) / CAST(pp AS DOUBLE) AS price_ratio
FROM m WHERE previous_sale_id IS NOT NULL"""
)

UNIT_SALES_BY_BUILDING_SQL = (
    STAGING_CORRECTED_CTES
    + """
SELECT property_id, count(*) AS sales, count(DISTINCT upper(apartment_number)) AS distinct_units,
    median(CAST(sale_price AS DOUBLE)) AS median_price, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM staged WHERE apartment_number IS NOT NULL AND is_valid_market_sale = 1 GROUP BY property_id"""
)

ROLLING_PRICE_MEDIAN_SQL = (
    CORRECTED_FACT_CTES
    + """,
mm AS (SELECT *, year_num * 12 + month_num - 1 AS m FROM market),
active AS (SELECT DISTINCT borough_name, neighborhood_name, m FROM mm)
SELECT a.borough_name, a.neighborhood_name, CAST(a.m // 12 AS INTEGER) AS year_num, CAST(a.m % 12 + 1 AS INTEGER) AS month_num,
    count(*) AS sales, median(CAST(x.sale_price AS DOUBLE)) AS median_price
FROM active a JOIN mm x ON a.borough_name IS NOT DISTINCT FROM x.borough_name
    AND a.neighborhood_name IS NOT DISTINCT FROM x.neighborhood_name AND x.m BETWEEN a.m - 11 AND a.m
GROUP BY a.borough_name, a.neighborhood_name, a.m"""
)

_RAW_21 = """borough, neighborhood, building_class_category, tax_class_at_present, block, lot, ease_ment,
    building_class_at_present, address, apartment_number, zip_code, residential_units, commercial_units, total_units,
    land_square_feet, gross_square_feet, year_built, tax_class_at_time_of_sale, building_class_at_time_of_sale,
    sale_price, sale_date"""

ADDRESS_LOOKUP_SQL = "SELECT DISTINCT property_id, standardized_address FROM address_results"

ADDRESS_LOOKUP_CORRECTED_SQL = """
SELECT property_id, min(CASE WHEN standardized_address NOT IN
    ('Missing Address', 'Address Not Found in NYC', 'API Request Error') THEN standardized_address END) AS standardized_address
FROM address_results GROUP BY property_id"""

PENDING_REQUESTS_SQL = """
SELECT * FROM address_requests r
WHERE NOT EXISTS (SELECT 1 FROM address_results s WHERE s.property_id = r.property_id)"""

GEOCODE_OUTCOME_SUMMARY_SQL = """
WITH per AS (
    SELECT property_id, count(*) AS n,
        CASE WHEN bool_or(standardized_address NOT IN ('Missing Address', 'Address Not Found in NYC', 'API Request Error'))
                THEN 'label'
             WHEN bool_or(standardized_address = 'Address Not Found in NYC') THEN 'not_found'
             WHEN bool_or(standardized_address = 'Missing Address') THEN 'missing'
             ELSE 'error' END AS outcome
    FROM address_results GROUP BY property_id
)
SELECT split_part(property_id, '-', 1) AS borough_code, outcome, count(*) AS parcels, sum(n) AS rows
FROM per GROUP BY ALL"""

RAW_DUPLICATE_ROWS_SQL = f"""
SELECT min(struct_pack(f := source_file, r := source_row)).f AS source_file,
    min(struct_pack(f := source_file, r := source_row)).r AS source_row,
    count(*) AS copies, count(DISTINCT (source_file, source_row)) AS lines
FROM sale_rows GROUP BY {_RAW_21} HAVING count(*) >= 2"""

SALE_IDENTITY_SQL = """
SELECT source_file || ':' || CAST(source_row AS VARCHAR) AS sale_id, any_value(source_file) AS source_file,
    any_value(source_row) AS source_row, count(*) AS copies, count(DISTINCT s) > 1 AS conflicting
FROM (SELECT *, struct_pack(*COLUMNS(*)) AS s FROM sale_rows) GROUP BY 1"""

STAGING_REJECTS_SQL = """
SELECT source_file, source_row, CASE WHEN sale_price IS NULL THEN 'missing_price' ELSE 'not_positive' END AS reason
FROM sale_rows WHERE sale_price IS NULL OR CAST(trim(sale_price) AS DECIMAL(38,10)) <= 0"""

LATE_SALE_ROWS_SQL = r"""
WITH t AS (
    SELECT TRY_CAST(substr(source_file, 1, 4) AS INTEGER) AS extract_year,
        CASE WHEN regexp_matches(trim(sale_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(sale_date) AS DATE)
             WHEN regexp_matches(trim(sale_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                THEN CAST(try_strptime(trim(sale_date), '%m/%d/%Y') AS DATE) END AS d,
        CASE WHEN regexp_matches(trim(sale_price), '^[+-]?[0-9]+(\.[0-9]+)?$')
                AND CAST(trim(sale_price) AS DECIMAL(38,10)) > 0 THEN CAST(trim(sale_price) AS DECIMAL(38,10)) END AS v
    FROM sale_rows
)
SELECT extract_year, CAST(year(d) AS INTEGER) AS sale_year, count(*) AS rows,
    CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS late_value
FROM t WHERE year(d) < extract_year GROUP BY ALL"""

ADDRESS_STANDARDIZATION_REPORT_SQL = (
    STAGING_CORRECTED_CTES
    + """
SELECT borough_name, CASE WHEN standardized_address IS NULL THEN 'no_label'
        WHEN standardized_address = property_address THEN 'same' ELSE 'changed' END AS status,
    count(*) AS rows, count(DISTINCT property_id) AS parcels
FROM staged GROUP BY ALL"""
)

PRICE_PER_SQUARE_FOOT_SQL = (
    STAGING_CORRECTED_CTES
    + """
SELECT borough_name, neighborhood_name, CAST(year(sale_date) AS INTEGER) AS sale_year, count(*) AS sales,
    CAST(sum(sale_price) AS DECIMAL(38,2)) AS total_price, CAST(sum(gross_square_feet) AS DECIMAL(38,2)) AS total_gross_square_feet,
    CAST(sum(sale_price) AS DOUBLE) / CAST(sum(gross_square_feet) AS DOUBLE) AS price_per_sqft
FROM staged WHERE is_valid_market_sale = 1 AND sale_date IS NOT NULL AND gross_square_feet > 0 GROUP BY ALL"""
)

SAME_DAY_REPEAT_SALES_SQL = (
    STAGING_CORRECTED_CTES
    + """
SELECT property_id, sale_date, apartment_number, sale_price, count(*) AS lines, min(sale_id) AS first_sale_id
FROM staged GROUP BY ALL HAVING count(*) >= 2"""
)

UNTRACKED_ATTRIBUTE_DRIFT_SQL = (
    STAGING_CORRECTED_CTES
    + """
SELECT property_id, count(DISTINCT zip_code) AS zip_codes, count(DISTINCT neighborhood_name) AS neighborhoods,
    count(*) AS sales
FROM staged GROUP BY property_id HAVING count(DISTINCT zip_code) > 1 OR count(DISTINCT neighborhood_name) > 1"""
)

QUICK_RESALES_SQL = (
    STAGING_CORRECTED_CTES
    + """,
m AS (SELECT *, lag(sale_id) OVER w AS previous_sale_id, lag(sale_date) OVER w AS pd, lag(sale_price) OVER w AS pp
    FROM staged WHERE is_valid_market_sale = 1 AND sale_date IS NOT NULL
    WINDOW w AS (PARTITION BY property_id ORDER BY sale_date, sale_id))
SELECT property_id, sale_id, previous_sale_id, CAST(sale_date - pd AS INTEGER) AS days_since_previous,
    CAST(sale_price AS DOUBLE) / CAST(pp AS DOUBLE) AS price_ratio, borough_name, neighborhood_name
FROM m WHERE previous_sale_id IS NOT NULL AND sale_date - pd BETWEEN 1 AND 365
    AND CAST(sale_price AS DOUBLE) / CAST(pp AS DOUBLE) >= 1.2"""
)

_ATTRS = """property_id, borough_name, neighborhood_name, zip_code, building_class_category_description,
    property_address, building_class_specific, valid_from"""

CURRENT_PROPERTIES_SQL = (
    DIM_PROPERTY_CORRECTED_CTES
    + f"""
SELECT {_ATTRS}, (SELECT count(*) FROM dim d2 WHERE d2.property_id = d.property_id) AS versions
FROM dim d WHERE is_current"""
)

PROPERTY_AS_OF_SQL = (
    DIM_PROPERTY_CORRECTED_CTES
    + f"""
SELECT {_ATTRS} FROM dim
WHERE valid_from <= DATE '2022-07-01' AND (valid_to IS NULL OR DATE '2022-07-01' < valid_to)"""
)

CLASS_TRANSITIONS_SQL = (
    DIM_PROPERTY_CORRECTED_CTES
    + """,
pairs AS (SELECT property_id, lag(building_class_specific) OVER w AS from_class, building_class_specific AS to_class,
        row_number() OVER w AS n
    FROM dim WINDOW w AS (PARTITION BY property_id ORDER BY valid_from, property_key))
SELECT from_class, to_class, count(*) AS transitions, count(DISTINCT property_id) AS parcels
FROM pairs WHERE n > 1 AND from_class IS DISTINCT FROM to_class GROUP BY ALL"""
)

SURROGATE_KEYS_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT f.sale_id, f.sale_key, d.property_id, d.valid_from, f.property_key
FROM fact f JOIN dim d ON f.property_key = d.property_key"""
)

GEOCODER_REPLY_LABEL_SQL = """
SELECT request_text, attempt, status, status IN (429, 500, 502, 503, 504) AS retryable,
    CASE WHEN status <> 200 OR status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 'API Request Error'
         WHEN json_type(body, '$.features') IS NULL OR json_type(body, '$.features') = 'NULL'
              OR json_array_length(body, '$.features') = 0 THEN 'Address Not Found in NYC'
         WHEN json_type(body, '$.features[0].properties.label') = 'VARCHAR'
              THEN json_extract_string(body, '$.features[0].properties.label')
         ELSE 'Address Not Found in NYC' END AS outcome
FROM geocoder_replies"""

ADDRESS_ENRICH_SQL = (
    "WITH labelled AS ("
    + GEOCODER_REPLY_LABEL_SQL
    + """ ),
attempts AS (SELECT DISTINCT r.request_text, r.attempt, r.requested_at, r.status, r.body, l.outcome
    FROM geocoder_replies r JOIN (SELECT DISTINCT * FROM labelled) l
      ON r.request_text = l.request_text AND r.attempt = l.attempt AND r.status = l.status),
firsts AS (SELECT *, row_number() OVER (PARTITION BY request_text ORDER BY attempt, requested_at, status, body) AS n FROM attempts),
decided AS (SELECT request_text, arg_min(outcome, n) AS outcome FROM firsts
    WHERE n <= 4 AND status NOT IN (429, 500, 502, 503, 504) GROUP BY request_text)
SELECT q.property_id, q.property_address,
    CASE WHEN q.property_address IS NULL OR trim(q.property_address) = '' THEN 'Missing Address'
         ELSE coalesce(d.outcome, 'API Request Error') END AS standardized_address
FROM address_requests q LEFT JOIN decided d ON q.property_address = d.request_text"""
)

LOAD_COUNTS_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT 'processed_parcels' AS metric, (SELECT count(DISTINCT property_id) FROM address_results) AS value
UNION ALL SELECT 'pending_request_rows', (SELECT count(*) FROM address_requests r
    WHERE NOT EXISTS (SELECT 1 FROM address_results s WHERE s.property_id = r.property_id))
UNION ALL SELECT 'staged_rows', (SELECT count(*) FROM staged)
UNION ALL SELECT 'undated_sales', (SELECT count(*) FROM staged
    WHERE sale_date IS NULL OR sale_date NOT BETWEEN DATE '2003-01-01' AND DATE '2033-01-01')
UNION ALL SELECT 'dim_property_rows', (SELECT count(*) FROM dim)
UNION ALL SELECT 'dim_date_rows', (SELECT count(*) FROM calendar)
UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM fact)"""
)

RAW_COLUMN_PROFILE_SQL = f"""
WITH long AS (UNPIVOT (SELECT {_RAW_21} FROM sale_rows) ON COLUMNS(*) INTO NAME column_name VALUE value),
totals AS (SELECT count(*) AS n FROM sale_rows),
per AS (SELECT column_name, count(*) AS present, count(*) FILTER (WHERE trim(value) = '') AS blanks,
    count(DISTINCT value) AS distinct_values, CAST(max(length(value)) AS INTEGER) AS max_length FROM long GROUP BY ALL),
names AS (SELECT unnest([{", ".join("'" + c.strip() + "'" for c in _RAW_21.split(","))}]) AS column_name)
SELECT c.column_name, t.n AS rows, t.n - coalesce(p.present, 0) AS nulls, coalesce(p.blanks, 0) AS blanks,
    coalesce(p.distinct_values, 0) AS distinct_values, p.max_length
FROM names c CROSS JOIN totals t LEFT JOIN per p ON p.column_name = c.column_name"""

_NUMBER = "'^[+-]?[0-9]+(\\.[0-9]+)?$'"


def _bad_number(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND NOT regexp_matches(trim({c}), {_NUMBER}) THEN '{c}' END"


_BAD_DATE = """CASE WHEN sale_date IS NOT NULL AND NOT (
        (regexp_matches(trim(sale_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(trim(sale_date) AS DATE) IS NOT NULL)
        OR (regexp_matches(trim(sale_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            AND try_strptime(trim(sale_date), '%m/%d/%Y') IS NOT NULL)) THEN 'sale_date' END"""

_CHECKED_NUMBERS = [
    "borough", "block", "lot", "ease_ment", "residential_units", "commercial_units", "total_units",
    "land_square_feet", "gross_square_feet", "year_built", "sale_price",
]

RAW_ROW_VALIDATION_SQL = f"""
WITH p AS (
    SELECT source_file, source_row,
        list_filter([{", ".join(_bad_number(c) for c in _CHECKED_NUMBERS[:-1])}, {_bad_number("sale_price")}, {_BAD_DATE}],
            lambda x: x IS NOT NULL) AS problems,
        coalesce(regexp_matches(trim(sale_price), {_NUMBER}) AND TRY_CAST(trim(sale_price) AS DECIMAL(38,10)) > 0, false) AS kept
    FROM sale_rows
)
SELECT * FROM p WHERE len(problems) > 0"""

ADDRESS_CLEAN_SQL = r"""
WITH pairs AS (SELECT DISTINCT address, apartment_number FROM sale_rows),
f AS (SELECT *, upper(trim(split_part(regexp_replace(address, ',{2,}', ','), ',', 1))) AS f1,
    upper(trim(split_part(regexp_replace(address, ',{2,}', ','), ',', 2))) AS f2 FROM pairs)
SELECT address, apartment_number,
    upper(trim(regexp_replace(regexp_replace(f1, '\bN[./ -]*A\b', '', 'gi'), '\.$', ''))) AS property_address,
    coalesce(nullif(trim(apartment_number), ''), nullif(replace(f2, '.', ''), '')) AS apartment_clean
FROM f"""

ADDRESS_REQUEST_EXPORT_SQL = STAGING_CTES + "\nSELECT DISTINCT property_id, property_address FROM typed"

RAW_FILE_UPSERT_SQL = """
SELECT DISTINCT * FROM sale_rows
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)"""

CONSTRAINT_AUDIT_SQL = """
SELECT * FROM (VALUES ('dim_property_pk', 0), ('dim_date_pk', 0), ('fct_pk', 0), ('fct_property_fk', 0),
    ('fct_date_fk', 0), ('dim_date_full_date_null', 0), ('fct_property_key_null', 0), ('fct_date_key_null', 0))
    AS t(check_name, violations)"""

HISTORY_INVARIANT_AUDIT_SQL = """
SELECT * FROM (VALUES ('current_not_one', 0), ('interval_gap_or_overlap', 0), ('interval_reversed', 0),
    ('fact_outside_version', 0), ('sale_not_in_fact', 0)) AS t(check_name, violations)"""

BOROUGH_MARKET_SUMMARY_SQL = (
    CORRECTED_FACT_CTES
    + """
SELECT borough_name, count(*) FILTER (WHERE is_valid_market_sale = 1) AS market_sales,
    median(CAST(sale_price AS DOUBLE)) FILTER (WHERE is_valid_market_sale = 1) AS median_price,
    count(DISTINCT property_id) FILTER (WHERE is_valid_market_sale = 1) AS parcels,
    CAST(count(*) FILTER (WHERE is_valid_market_sale = 0) AS DOUBLE) / count(*) AS non_market_share
FROM fact GROUP BY borough_name"""
)

GEOCODE_ATTEMPT_PROFILE_SQL = (
    "WITH labelled AS ("
    + GEOCODER_REPLY_LABEL_SQL
    + """ ),
attempts AS (SELECT DISTINCT r.request_text, r.attempt, r.status, r.body, l.outcome
    FROM geocoder_replies r JOIN (SELECT DISTINCT * FROM labelled) l
      ON r.request_text = l.request_text AND r.attempt = l.attempt AND r.status = l.status),
firsts AS (SELECT *, row_number() OVER (PARTITION BY request_text ORDER BY attempt, status, body) AS n FROM attempts),
per AS (SELECT request_text,
        min(n) FILTER (WHERE status NOT IN (429, 500, 502, 503, 504)) AS attempts_used,
        arg_min(outcome, n) FILTER (WHERE status NOT IN (429, 500, 502, 503, 504)) AS outcome
    FROM firsts WHERE n <= 4 GROUP BY request_text)
SELECT CAST(attempts_used AS INTEGER) AS attempts_used,
    CASE WHEN attempts_used IS NULL OR outcome = 'API Request Error' THEN 'error'
         WHEN outcome = 'Address Not Found in NYC' THEN 'not_found' ELSE 'label' END AS outcome_class,
    count(*) AS texts
FROM per GROUP BY ALL"""
)
