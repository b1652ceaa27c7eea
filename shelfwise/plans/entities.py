"""Silver entity jobs: one current, cleaned, typed row per natural id.

Each job flattens its feed's envelopes, extracts fields by path, cleans them
with built-in expressions and keeps the latest record per id. Records without
an id are kept (one per feed line) so that data-quality checks can report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.parse import (clean_id, field, parse_bool, parse_date, parse_decimal,
                                       parse_money, parse_timestamp, parse_whole)
from shelfwise.functions.text import (join_labels, keep_clean, normalize_email, normalize_phone,
                                      normalize_postal, pascal_case, title_case, title_clean)
from shelfwise.operators.dedup import keep_latest, latest_first
from shelfwise.operators.envelope import flatten_records
from shelfwise.sources.feeds import FEEDS, read_listing

AS_OF = "2024-09-28"
LINE = ("source_file", "row_number")


def entity_records(listing: DataFrame, feed: str, modified_as_date: bool = False) -> DataFrame:
    """Flattened records with the cleaned id and parsed ``last_modified_date``."""
    spec = FEEDS[feed]
    r = F.col("record")
    lmd = field(r, "last_modified_date")
    return flatten_records(listing, feed).select(
        "source_file", "row_number", "position", "file_modified", "record",
        clean_id(field(r, spec.id_field)).alias(spec.id_field),
        (parse_date(lmd) if modified_as_date else parse_timestamp(lmd)).alias("last_modified_date"),
    )


def current_records(listing: DataFrame, feed: str, modified_as_date: bool = False) -> DataFrame:
    """One record per id: latest ``last_modified_date`` (NULLs last), then greatest
    file, line and position; records without an id keep one per line."""
    recs = entity_records(listing, feed, modified_as_date)
    return keep_latest(recs, FEEDS[feed].id_field, latest_first("last_modified_date"))


def trimmed(c: Column) -> Column:
    return F.trim(c)


def upper_trim(c: Column) -> Column:
    return F.upper(F.trim(c))


def contact_columns(email: Column, phone: Column) -> list[Column]:
    e, p = normalize_email(email), normalize_phone(phone)
    return [e.alias("email"), e.isNull().alias("invalid_email_flag"),
            p.alias("phone"), p.isNull().alias("invalid_phone_flag")]


def age_years(birth: Column, as_of: str) -> Column:
    """Year difference counting calendar-year boundaries only."""
    return (F.year(F.lit(as_of).cast("date")) - F.year(birth)).cast("int")


def age_segment(age: Column) -> Column:
    return (F.when((age >= 18) & (age <= 35), "Young").when((age >= 36) & (age <= 55), "Middle-aged")
            .when(age >= 56, "Senior"))


# ----------------------------------------------------------------- customers
def build_silver_customers(listing: DataFrame, as_of: str = AS_OF) -> DataFrame:
    cur = current_records(listing, "customers", modified_as_date=True)
    r = F.col("record")
    street = title_case(F.trim(field(r, "address.street")))
    city = title_case(F.trim(field(r, "address.city")))
    state = upper_trim(field(r, "address.state"))
    zip_code = F.trim(field(r, "address.zip_code"))
    country = upper_trim(field(r, "address.country"))
    birth = parse_date(field(r, "birth_date"))
    first = title_clean(field(r, "first_name"), "'-")
    last = title_clean(field(r, "last_name"), "'-")
    out = cur.select(
        "customer_id", first.alias("first_name"), last.alias("last_name"),
        *contact_columns(field(r, "email"), field(r, "phone")),
        street.alias("street"), city.alias("city"), state.alias("state"), zip_code.alias("zip_code"),
        country.alias("country"),
        join_labels(", ", street, city, state, zip_code, country).alias("standardized_address"),
        upper_trim(field(r, "income_bracket")).alias("income_bracket"),
        title_case(F.trim(field(r, "occupation"))).alias("occupation"),
        upper_trim(field(r, "loyalty_tier")).alias("loyalty_tier"),
        upper_trim(field(r, "preferred_communication")).alias("preferred_communication"),
        upper_trim(field(r, "preferred_payment_method")).alias("preferred_payment_method"),
        parse_bool(field(r, "marketing_opt_in"), False).alias("marketing_opt_in"),
        birth.alias("birth_date"),
        parse_date(field(r, "registration_date")).alias("registration_date"),
        parse_date(field(r, "last_purchase_date")).alias("last_purchase_date"),
        "last_modified_date",
        parse_whole(field(r, "total_purchases"), 0).alias("total_purchases"),
        parse_decimal(field(r, "total_spend"), 18, 2, 0).alias("total_spend"),
        join_labels(" ", first, last).alias("full_name"),
        age_years(birth, as_of).alias("customer_age"),
        "file_modified", *LINE,
    )
    return out.withColumn("customer_segment", age_segment(F.col("customer_age")))


def customer_age_segments(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Age at the as-of date (calendar-year difference) and age segment per current customer."""
    cur = current_records(read_listing(spark, base_dir, "customers"), "customers", modified_as_date=True)
    birth = parse_date(field("record", "birth_date"))
    out = cur.select("customer_id", *LINE, birth.alias("birth_date"),
                     age_years(birth, as_of).alias("customer_age"))
    return out.withColumn("customer_segment", age_segment(F.col("customer_age")))


# ----------------------------------------------------------------- employees
def build_silver_employees(listing: DataFrame) -> DataFrame:
    cur = current_records(listing, "employees")
    r = F.col("record")
    first = title_clean(field(r, "first_name"), "'-")
    last = title_clean(field(r, "last_name"), "'-")
    return cur.select(
        "employee_id", first.alias("first_name"), last.alias("last_name"),
        join_labels(" ", first, last).alias("full_name"),
        *contact_columns(field(r, "email"), field(r, "phone")),
        title_clean(field(r, "role"), "&/-").alias("job_title"),
        title_clean(field(r, "department"), "&/-").alias("department"),
        clean_id(field(r, "work_location")).alias("store_id"),
        parse_date(field(r, "hire_date")).alias("hire_date"),
        parse_decimal(field(r, "salary"), 18, 2).alias("salary"),
        "last_modified_date", "file_modified", *LINE,
    )


# ----------------------------------------------------------------- campaigns
def build_silver_campaigns(listing: DataFrame) -> DataFrame:
    """One row per campaign id: cleaned labels, dates, money and duration."""
    cur = current_records(listing, "campaigns")
    r = F.col("record")
    start, end = parse_date(field(r, "start_date")), parse_date(field(r, "end_date"))
    return cur.select(
        "campaign_id",
        title_clean(field(r, "campaign_name"), "'&-").alias("campaign_name"),
        title_clean(field(r, "campaign_type"), "'&/-").alias("campaign_type"),
        title_clean(field(r, "target_audience"), "'&/-").alias("target_audience_segmentation"),
        start.alias("start_date"), end.alias("end_date"),
        parse_money(field(r, "budget")).alias("budget"),
        parse_money(field(r, "total_cost")).alias("total_cost"),
        parse_money(field(r, "total_revenue")).alias("total_revenue"),
        parse_decimal(field(r, "roi_calculation"), 18, 4).alias("roi_calculation"),
        "last_modified_date",
        F.datediff(end, start).alias("campaign_duration_days"),
        *LINE,
    )


# ----------------------------------------------------------------- products
def build_silver_products(listing: DataFrame) -> DataFrame:
    """One row per product: cleaned labels, prices, stock, margin, low-stock flag."""
    cur = current_records(listing, "products", modified_as_date=True)
    r = F.col("record")
    name = pascal_case(field(r, "name"))
    desc = keep_clean(field(r, "short_description"), ".,;:/()&%-")
    specs = keep_clean(field(r, "technical_specs"), ".,;:/()&%-_=")
    category, sub, line = (pascal_case(field(r, k)) for k in ("category", "subcategory", "product_line"))
    price, cost = parse_money(field(r, "unit_price")), parse_money(field(r, "cost_price"))
    stock = parse_whole(field(r, "stock_quantity"), 0)
    reorder = parse_whole(field(r, "reorder_level"), 0)
    return cur.select(
        "product_id", name.alias("product_name"), desc.alias("short_description"),
        specs.alias("technical_specs"), category.alias("category"), sub.alias("subcategory"),
        line.alias("product_line"),
        title_clean(field(r, "brand"), "&.-").alias("brand"),
        title_clean(field(r, "color"), "&/-").alias("color"),
        keep_clean(field(r, "size"), ".-").alias("size"),
        clean_id(field(r, "supplier_id")).alias("supplier_id"),
        price.alias("unit_price"), cost.alias("cost_price"),
        stock.alias("stock_quantity"), reorder.alias("reorder_level"),
        "last_modified_date",
        join_labels(" - ", name, desc, specs).alias("product_full_description"),
        join_labels(" > ", category, sub, line).alias("product_hierarchy"),
        F.when(price > 0, ((price - cost) / price * 100).cast("double")).alias("profit_margin_percentage"),
        (stock < reorder).alias("low_stock_flag"),
        "file_modified", *LINE,
    )


# ----------------------------------------------------------------- stores
def _store_fields(r: Column) -> dict[str, Column]:
    def nested_or_flat(name: str) -> Column:
        return F.coalesce(field(r, f"address.{name}"), field(r, name))

    raw_code = F.coalesce(field(r, "address.zip_code"), field(r, "address.postal_code"),
                          field(r, "zip_code"), field(r, "postal_code"))
    return {
        "name": F.coalesce(field(r, "store_name"), field(r, "name")),
        "street": nested_or_flat("street"), "city": nested_or_flat("city"),
        "state": nested_or_flat("state"), "country": nested_or_flat("country"),
        "raw_code": raw_code,
    }


def store_measures(r: Column, as_of: str) -> list[Column]:
    def num(name: str, money: bool) -> Column:
        return parse_money(field(r, name), 0) if money else parse_money(field(r, name), 0, scale=2)

    size = parse_money(field(r, "size_sq_ft"), 0)
    target = parse_money(field(r, "sales_target"), 0)
    sales = parse_money(field(r, "current_sales"), 0)
    staff = parse_money(field(r, "employee_count"), 0, scale=0, precision=18).cast("bigint")
    opening = parse_date(field(r, "opening_date"))
    as_of_d = F.lit(as_of).cast("date")
    band = F.when(size < 5000, "Small").when(size <= 10000, "Medium").otherwise("Large")
    achievement = F.when(target > 0, sales.cast("double") / target.cast("double") * 100)
    return [
        size.alias("size_sq_ft"), target.alias("sales_target"), sales.alias("current_sales"),
        staff.alias("employee_count"), opening.alias("opening_date"),
        band.alias("size_category"),
        F.when(opening.isNotNull() & (opening <= as_of_d), (F.year(as_of_d) - F.year(opening)).cast("int"))
         .alias("store_age_years"),
        achievement.alias("achievement_pct"),
        F.when(size > 0, sales.cast("double") / size.cast("double")).alias("revenue_per_sq_ft"),
        F.when(staff > 0, sales.cast("double") / staff.cast("double")).alias("employee_efficiency"),
        F.coalesce(achievement < 90, F.lit(False)).alias("performance_issue_flag"),
    ]


def build_silver_stores(listing: DataFrame, as_of: str = AS_OF) -> DataFrame:
    cur = current_records(listing, "stores")
    r = F.col("record")
    f = _store_fields(r)
    street = title_clean(f["street"], "#.,/-")
    city = title_clean(f["city"], "-")
    state, country = upper_trim(f["state"]), upper_trim(f["country"])
    code = F.trim(f["raw_code"])
    postal = normalize_postal(f["raw_code"])
    return cur.select(
        "store_id", pascal_case(f["name"]).alias("store_name"),
        street.alias("street"), city.alias("city"), state.alias("state"), country.alias("country"),
        postal.alias("postal_code"), postal.isNull().alias("invalid_postal_code_flag"),
        join_labels(", ", street, city, state, code, country).alias("standardized_address"),
        title_clean(field(r, "region"), "'&/-").alias("region"),
        title_clean(field(r, "store_type"), "&/-").alias("store_type"),
        *store_measures(r, as_of),
        "last_modified_date", "file_modified", *LINE,
    ).withColumnRenamed("achievement_pct", "sales_target_achievement_percentage")


def store_performance_flags(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Size band, age and guarded sales ratios per current store."""
    cur = current_records(read_listing(spark, base_dir, "stores"), "stores")
    out = cur.select("store_id", *LINE, *store_measures(F.col("record"), as_of))
    return out.select("store_id", *LINE, "size_category", "store_age_years", "achievement_pct",
                      "revenue_per_sq_ft", "employee_efficiency", "performance_issue_flag")


# ----------------------------------------------------------------- suppliers
def supplier_address_parts(address: Column) -> dict[str, Column]:
    """Parts of the one-string address ``street, city, state, zip, country``;
    a missing part is the empty string."""
    return {name: F.trim(F.split_part(address, F.lit(","), F.lit(i)))
            for i, name in enumerate(("street", "city", "state", "zip", "country"), start=1)}


def build_silver_suppliers(listing: DataFrame) -> DataFrame:
    cur = current_records(listing, "suppliers")
    r = F.col("record")
    address = field(r, "contact_information.address")
    parts = supplier_address_parts(address)
    city = title_case(parts["city"])
    state, country = F.upper(parts["state"]), F.upper(parts["country"])
    postal = normalize_postal(F.coalesce(F.split_part(address, F.lit(","), F.lit(4)), F.lit("")))
    return cur.select(
        "supplier_id",
        title_clean(field(r, "supplier_name"), "&.,/-").alias("supplier_name"),
        title_clean(field(r, "contact_information.contact_person"), "'-").alias("contact_name"),
        *contact_columns(field(r, "contact_information.email"), field(r, "contact_information.phone")),
        address.alias("raw_address"), parts["street"].alias("street"), city.alias("city"),
        state.alias("state"), postal.alias("postal_code"),
        postal.isNull().alias("invalid_postal_code_flag"), country.alias("country"),
        join_labels(", ", parts["street"], city, state, parts["zip"], country).alias("standardized_address"),
        title_case(F.trim(field(r, "payment_terms"))).alias("payment_terms"),
        title_clean(field(r, "supplier_type"), "&/-").alias("supplier_type"),
        "last_modified_date", "file_modified", *LINE,
    )


# ----------------------------------------------------------------- validation views
def contact_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized email and phone with invalid flags for current customers,
    employees and suppliers."""
    frames = []
    for feed, as_date, prefix in (("customers", True, ""), ("employees", False, ""),
                                  ("suppliers", False, "contact_information.")):
        spec = FEEDS[feed]
        cur = current_records(read_listing(spark, base_dir, feed), feed, modified_as_date=as_date)
        r = F.col("record")
        frames.append(cur.select(
            F.lit(spec.entity).alias("entity"), F.col(spec.id_field).alias("id"), *LINE,
            *contact_columns(field(r, prefix + "email"), field(r, prefix + "phone"))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def postal_code_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-digit or ZIP+4 postal codes of current stores and suppliers; others flagged."""
    stores = current_records(read_listing(spark, base_dir, "stores"), "stores")
    store_code = normalize_postal(_store_fields(F.col("record"))["raw_code"])
    suppliers = current_records(read_listing(spark, base_dir, "suppliers"), "suppliers")
    address = field("record", "contact_information.address")
    supplier_code = normalize_postal(F.coalesce(F.split_part(address, F.lit(","), F.lit(4)), F.lit("")))
    a = stores.select(F.lit("store").alias("entity"), F.col("store_id").alias("id"), *LINE,
                      store_code.alias("postal_code"))
    b = suppliers.select(F.lit("supplier").alias("entity"), F.col("supplier_id").alias("id"), *LINE,
                         supplier_code.alias("postal_code"))
    return a.unionByName(b).withColumn("invalid_postal_code_flag", F.col("postal_code").isNull())
