"""Member-level column jobs and screens: masks, checks, keys, dates, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tagweave.functions.dates import calendar
from tagweave.functions.masking import mask_identifier, mask_name
from tagweave.functions.times import epoch_to_date, epoch_to_ts, parse_log_time
from tagweave.functions.validation import FIELD_PATTERNS, well_formed
from tagweave.operators.filters import All, Any, Pred, filter_conditions, predicate_column
from tagweave.plans.common import open_tables


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with masked mobile, identity card, e-mail and name."""
    m = open_tables(spark, data_dir).members()
    return m.select("id", mask_identifier(F.col("mobile")).alias("mobile_m"),
                    mask_identifier(F.col("id_card")).alias("id_card_m"),
                    mask_identifier(F.col("email")).alias("email_m"),
                    mask_name(F.col("username")).alias("name_m"))


def validate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formedness flags of member contact and identity fields."""
    m = open_tables(spark, data_dir).members()
    return m.select("id", *[well_formed(F.col(c), p).alias(f"{c}_ok")
                            for c, p in FIELD_PATTERNS.items()])


def derive_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile row key ``u_<id>`` and its MD5 hex digest."""
    m = open_tables(spark, data_dir).members()
    key = F.concat(F.lit("u_"), F.col("id").cast("string"))
    return m.select("id", key.alias("row_key"), F.md5(key).alias("hashed_key"))


def date_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration to last login in seconds, days and calendar years."""
    m = open_tables(spark, data_dir).members()
    reg, last = F.col("register_time"), F.col("last_login_time")
    return m.select("id", (last - reg).alias("secs"),
                    F.datediff(epoch_to_date(last), epoch_to_date(reg)).cast("int").alias("days"),
                    (F.year(epoch_to_date(last)) - F.year(epoch_to_date(reg))).cast("int")
                    .alias("years"),
                    F.unix_date(epoch_to_date(reg)).cast("int").alias("serial"))


def date_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar facts of each member's birthday."""
    m = open_tables(spark, data_dir).members().filter(F.col("birthday").isNotNull())
    cols = calendar(F.col("birthday"))
    return m.select("id", *[c.alias(n) for n, c in cols.items()])


def date_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look-back bounds from each finished order's date."""
    o = open_tables(spark, data_dir).orders().filter(F.col("finish_time").isNotNull())
    d = epoch_to_date(F.col("finish_time"))
    return o.select("id", d.alias("d"), F.date_sub(d, 7).alias("d_m7"),
                    F.date_add(d, 14).alias("d_p2w"), F.add_months(d, -1).alias("d_m1m"),
                    F.add_months(d, -12).alias("d_m1y"))


def date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log times and order pay times as timestamps, with validity flags."""
    t = open_tables(spark, data_dir)
    logs = (t.logs().select("id", parse_log_time(F.col("log_time")).alias("ts"))
            .dropDuplicates(["id"]).select(F.lit("log").alias("source"), "id", "ts"))
    orders = t.orders().select(F.lit("order").alias("source"), "id",
                               epoch_to_ts(F.col("pay_time")).alias("ts"))
    both = logs.unionByName(orders)
    return both.select("source", "id", "ts",
                       F.unix_millis(F.col("ts").cast("timestamp")).alias("ts_ms"),
                       F.col("ts").isNotNull().alias("ok"))


def filter_conditions_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Women with education 4 or more born before 1990, by condition string."""
    m = open_tables(spark, data_dir).members()
    return filter_conditions(m, "gender[eq]2,education[GE]4,birthday[lt]19900101").select("id")


# (gender = 2 AND (job = 1 OR job = 5)) OR (marriage = 2 AND height >= 175)
SCREEN = Any([All([Pred("gender", "eq", 2), Any([Pred("job", "eq", 1), Pred("job", "eq", 5)])]),
              All([Pred("marriage", "eq", 2), Pred("height", "ge", 175)])])


def filter_all_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members matching a nested AND/OR screen; missing values fail."""
    m = open_tables(spark, data_dir).members()
    return m.filter(predicate_column(SCREEN)).select("id")


def filter_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with an identity card number but no mobile number."""
    m = open_tables(spark, data_dir).members()
    return m.filter(F.col("id_card").isNotNull() & F.col("mobile").isNull()).select("id")


def filter_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose user name contains 'lin', case ignored."""
    m = open_tables(spark, data_dir).members()
    return (m.filter(F.lower(F.col("username")).contains("lin"))
            .select("id", F.col("username").alias("matched_name")))


# Identifier forms, tried in this order.
IDENTIFIER_FORMS = (
    ("mobile", r"^1[0-9]{10}\z"),
    ("email", r"@"),
    ("qq", r"^[0-9]{5,11}\z"),
    ("id_card", r"^[0-9]{17}[0-9X]\z"),
)
IDENTIFIER_COLUMNS = ("mobile", "email", "qq", "id_card")


def identifier_kind(c):
    expr = None
    for kind, pattern in IDENTIFIER_FORMS:
        cond = c.rlike(pattern)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr.otherwise(F.lit("unknown"))


def resolve_identifiers(identifiers: DataFrame, members: DataFrame) -> DataFrame:
    """``(identifier, kind, id)``: classify each identifier, then match that column.

    Unknown or unmatched identifiers keep one row with a NULL id.
    """
    contacts = members.select("id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("kind"), F.col(c).alias("identifier"))
        for c in IDENTIFIER_COLUMNS]))).filter(F.col("identifier").isNotNull())
    classified = identifiers.select("identifier", identifier_kind(F.col("identifier")).alias("kind"))
    return (classified.join(contacts, ["kind", "identifier"], "left")
            .select("identifier", "kind", "id").distinct())


def lookup_by_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every contact value found in members back to its member(s)."""
    m = open_tables(spark, data_dir).members()
    ids = (m.select(F.explode(F.array(*[F.col(c) for c in IDENTIFIER_COLUMNS])).alias("identifier"))
           .filter(F.col("identifier").isNotNull()).distinct())
    return resolve_identifiers(ids, m)
