"""Cleaning and typing raw sale lines into the staging table.

Two modes exist.  ``original`` reproduces the original warehouse rules
exactly, including ones that corrupt data.  ``corrected`` fixes them: one
label per parcel, exact ZIP codes, bare borough codes decoded, and reloaded
copies of a line collapsed to its latest load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstar.functions import dates as D
from deedstar.functions import numbers as N
from deedstar.functions import text as X
from deedstar.operators.divide import divided
from deedstar.operators.lookup import address_lookup, address_lookup_corrected
from deedstar.operators.raw import extract_year
from deedstar.schemas import MONEY_TOTAL, RAW_COLUMNS, STAGING_COLUMNS
from deedstar.session import shuffle_partitions

ORIGINAL = "original"
CORRECTED = "corrected"

# Borough names in code order: code 1 is Manhattan, 5 Staten Island.
BOROUGH_NAMES = ["Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island"]


def _check_mode(mode: str) -> bool:
    if mode not in (ORIGINAL, CORRECTED):
        raise ValueError(f"mode must be {ORIGINAL!r} or {CORRECTED!r}, not {mode!r}")
    return mode == CORRECTED


def sale_id(source_file: Column | None = None, source_row: Column | None = None) -> Column:
    """Stable identifier of a raw line: file name, a colon and the line number."""
    source_file = F.col("source_file") if source_file is None else source_file
    source_row = F.col("source_row") if source_row is None else source_row
    return F.concat(source_file, F.lit(":"), source_row.cast("string"))


def borough_from_text(c: Column) -> Column:
    """Borough name from the exact texts '1.0'..'5.0'; anything else is NULL."""
    out = F.when(c == F.lit("1.0"), F.lit(BOROUGH_NAMES[0]))
    for code, name in enumerate(BOROUGH_NAMES[1:], start=2):
        out = out.when(c == F.lit(f"{code}.0"), F.lit(name))
    return out


def borough_from_code(code: Column) -> Column:
    """Borough name from the integer code 1..5; anything else is NULL."""
    out = F.when(code == F.lit(1), F.lit(BOROUGH_NAMES[0]))
    for number, name in enumerate(BOROUGH_NAMES[1:], start=2):
        out = out.when(code == F.lit(number), F.lit(name))
    return out


def parcel_id(borough: Column, block: Column, lot: Column) -> Column:
    """Parcel key 'borough-block-lot' from integers; a NULL part is left empty."""
    return F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit("")) for p in (borough, block, lot)])


def raw_parcel_id() -> Column:
    return parcel_id(N.to_int(F.col("borough")), N.to_int(F.col("block")), N.to_int(F.col("lot")))


def line_order() -> Column:
    """Sorts the copies of a line; the first is used: latest load, fewest NULLs, then by text, NULLs last."""
    texts = [F.struct(F.col(c).isNull(), F.col(c)) for c in RAW_COLUMNS]
    nulls = sum((F.col(c).isNull().cast("int") for c in RAW_COLUMNS), F.lit(0))
    return F.struct(-F.unix_micros("loaded_at"), nulls, *texts)


def copy_rank() -> Column:
    """Text that sorts the copies of a line within one load as ``line_order`` does.

    Every column ends with a zero character, NULLs start with a higher digit
    than texts, and a zero character inside a text sorts after its end.
    """
    texts = [F.coalesce(F.concat(F.lit("0"), F.replace(F.col(c), F.lit("\0"), F.lit("\x009"))), F.lit("1")) for c in RAW_COLUMNS]
    nulls = sum((F.col(c).isNull().cast("int") for c in RAW_COLUMNS), F.lit(10))
    return F.concat_ws("\0", nulls.cast("string"), *texts)


def latest_lines(rows: DataFrame) -> DataFrame:
    """One row per sale_id: the first copy in ``line_order``.

    Nearly all lines have one copy, so reducing copies before the shuffle would
    only sort whole files.  Lines are moved once, without what orders them.
    """
    nulls = sum((F.col(c).isNull().cast("int") for c in RAW_COLUMNS), F.lit(0))
    order = [F.col("loaded_at").desc_nulls_first(), nulls, *[F.col(c).asc_nulls_last() for c in RAW_COLUMNS]]
    place = F.row_number().over(Window.partitionBy("sale_id").orderBy(*order))
    return rows.repartition("sale_id").withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def reduced_copies(rows: DataFrame) -> DataFrame:
    """``latest_lines`` of a whole raw table, moving only lines that have several copies."""
    # A fixed number of small parts, so that no task counts many lines at once.
    numbers = rows.select(F.xxhash64("sale_id").alias("number")).repartition(shuffle_partitions(rows.sparkSession), "number")
    several = numbers.groupBy("number").count().where("count > 1").select("number")
    copies, single = divided(rows, "sale_id", several)
    return latest_lines(copies) if single is None else single.unionByName(latest_lines(copies))


def conflicting_lines(raw: DataFrame) -> DataFrame:
    """The sale_id of every line whose copies of the latest load differ."""
    content = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    loads = raw.groupBy(sale_id().alias("sale_id"), "loaded_at").agg(F.min(content).alias("lo"), F.max(content).alias("hi"))
    differs = ~F.col("lo").eqNullSafe(F.col("hi"))
    return loads.groupBy("sale_id").agg(F.max_by(differs, "loaded_at").alias("differs")).where("differs").select("sale_id")


def positive_price(c: Column | None = None) -> Column:
    """Rows staging keeps: the exact price is above zero (NULL is dropped)."""
    return N.parse_number(F.col("sale_price") if c is None else c) > F.lit(0)


def typed_sales(raw: DataFrame, mode: str = ORIGINAL, collapse_reloads: bool = True) -> DataFrame:
    """Kept raw lines cleaned and typed, without the address label.

    In corrected mode reloaded copies of a line are collapsed first, unless
    the caller has already de-duplicated (``collapse_reloads=False``).
    """
    corrected = _check_mode(mode)
    rows = raw.withColumn("sale_id", sale_id())
    if corrected and collapse_reloads:
        rows = reduced_copies(rows)
    kept = rows.where(positive_price())
    borough_code = N.to_int(F.col("borough"))
    block = N.to_int(F.col("block"))
    lot = N.to_int(F.col("lot"))
    price = N.parse_number(F.col("sale_price"))
    if corrected:
        borough_name = borough_from_code(borough_code)
        code_suffix = X.strip_decimal_zero_suffix
    else:
        borough_name = borough_from_text(F.col("borough"))
        code_suffix = X.strip_trailing_dot_zero_chars
    address = F.col("address")
    return kept.select(
        "sale_id",
        borough_name.alias("borough_name"),
        X.clean_upper(F.col("neighborhood")).alias("neighborhood_name"),
        X.category_code(F.col("building_class_category")).alias("building_class_category_code"),
        X.category_description(F.col("building_class_category")).alias("building_class_category_description"),
        code_suffix(F.col("tax_class_at_time_of_sale")).alias("tax_class_specific"),
        parcel_id(borough_code, block, lot).alias("property_id"),
        borough_code.alias("borough_code"),
        block.alias("block_number"),
        lot.alias("lot_number"),
        N.to_int(F.col("ease_ment")).alias("easement"),
        X.street_address(address).alias("property_address"),
        X.resolve_apartment(F.col("apartment_number"), X.parsed_apartment(address)).alias("apartment_number"),
        code_suffix(F.col("zip_code")).alias("zip_code"),
        N.to_int(F.col("residential_units")).alias("number_of_residential_units"),
        N.to_int(F.col("commercial_units")).alias("number_of_commercial_units"),
        N.to_int(F.col("total_units")).alias("total_number_of_units"),
        N.to_money(F.col("land_square_feet")).alias("land_square_feet"),
        N.to_money(F.col("gross_square_feet")).alias("gross_square_feet"),
        N.to_int(F.col("year_built")).alias("year_built"),
        X.clean_upper(F.col("building_class_at_time_of_sale")).alias("building_class_specific"),
        price.cast("decimal(20,2)").alias("sale_price"),
        D.parse_sale_date(F.col("sale_date")).alias("sale_date"),
        N.market_flag(price).alias("is_valid_market_sale"),
    )


def stage_sales(raw: DataFrame, results: DataFrame, mode: str = ORIGINAL, collapse_reloads: bool = True) -> DataFrame:
    """The 25-column staging table (sale_id and the 24 typed columns).

    ``results`` are saved enrichment rows.  In original mode every distinct
    label of a parcel gives its own staged row; in corrected mode each line
    gives exactly one row and failure texts become NULL.  The lookup has few
    rows per parcel, so tasks hash their part of it and pass the sales by; a
    sort would hold all sales of a hot parcel in one task.
    """
    corrected = _check_mode(mode)
    lookup = address_lookup_corrected(results) if corrected else address_lookup(results)
    labels = lookup.select("property_id", X.label_street(F.col("standardized_address")).alias("standardized_address"))
    staged = typed_sales(raw, mode, collapse_reloads).join(labels.hint("shuffle_hash"), "property_id", "left")
    return staged.select(*STAGING_COLUMNS)


def staging_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops: a NULL price, or a price that is not above zero.

    Other columns of these rows are never parsed, so their junk cannot fail
    the job; a price text that is not a number does.
    """
    price_text = F.col("sale_price")
    reason = F.when(price_text.isNull(), F.lit("missing_price")).otherwise(F.lit("not_positive"))
    return raw.where(price_text.isNull() | (N.parse_number(price_text) <= F.lit(0))).select(
        "source_file", "source_row", reason.alias("reason")
    )


def address_clean(raw: DataFrame) -> DataFrame:
    """Distinct (address, apartment_number) pairs with their cleaned street and apartment."""
    pairs = raw.select("address", "apartment_number").distinct()
    return pairs.select(
        "address",
        "apartment_number",
        X.street_address(F.col("address")).alias("property_address"),
        X.resolve_apartment(F.col("apartment_number"), X.parsed_apartment(F.col("address"))).alias("apartment_clean"),
    )


def sale_identity(raw: DataFrame) -> DataFrame:
    """One row per sale_id with its copy count and whether its copies disagree."""
    content = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.withColumn("sale_id", sale_id())
        .groupBy("sale_id")
        .agg(
            F.first("source_file").alias("source_file"),
            F.first("source_row").alias("source_row"),
            F.count(F.lit(1)).alias("copies"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .select(
            "sale_id",
            "source_file",
            "source_row",
            "copies",
            (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        )
    )


def revised_line_report(raw: DataFrame) -> DataFrame:
    """Per extract year: lines delivered with more than one price or date, and the change in market value.

    A line's deliveries are its distinct ``loaded_at``; of several copies in
    one, the copy that staging would use counts.  Text that does not parse
    counts as NULL.  The value compares the latest delivery with the earliest.
    """
    price = F.when(N.is_number_text(F.col("sale_price")), N.try_parse_number(F.col("sale_price")))
    terms = F.struct(price.alias("price"), D.try_parse_sale_date(F.col("sale_date")).alias("date"))
    deliveries = raw.groupBy("source_file", "source_row", "loaded_at").agg(F.min_by(terms, line_order()).alias("terms"))
    value = F.when(F.col("terms.price") >= N.MARKET_THRESHOLD, F.col("terms.price")).otherwise(F.lit(0))
    lines = deliveries.groupBy("source_file", "source_row").agg(
        (~F.min("terms").eqNullSafe(F.max("terms"))).alias("revised"),
        (F.max_by(value, "loaded_at") - F.min_by(value, "loaded_at")).alias("change"),
    )
    return lines.groupBy(extract_year().alias("extract_year")).agg(
        F.count_if("revised").alias("revised_lines"), F.sum("change").cast(MONEY_TOTAL).alias("value_change")
    )
