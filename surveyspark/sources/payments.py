"""Payment gateway order documents (JSON text) flattened into link, payer, capture and
purchase fields. Only the first purchase unit's first capture is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The gateway whose name keys the payer block and the fee field of an order document.
PROVIDER = "paypal"


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def _value(name: str) -> StructField:
    return StructField(name, StructType(_s("value")))


ORDER_SCHEMA = StructType(_s("id", "status") + [
    StructField("payment_source", StructType([StructField(PROVIDER, StructType(
        _s("email_address", "account_id", "account_status", "business_name")
        + [StructField("name", StructType(_s("given_name", "surname")))]))])),
    StructField("purchase_units", ArrayType(StructType([
        StructField("shipping", StructType([StructField("address", StructType(
            _s("address_line_1", "admin_area_2", "admin_area_1", "postal_code", "country_code")))])),
        StructField("payments", StructType([StructField("captures", ArrayType(StructType(
            _s("id", "status", "create_time", "update_time")
            + [StructField("amount", StructType(_s("currency_code"))),
               StructField("seller_receivable_breakdown", StructType(
                   [_value("gross_amount"), _value(f"{PROVIDER}_fee"), _value("net_amount")])),
               StructField("links", ArrayType(StructType(_s("href"))))])))]))]))),
])


def payment_flatten(orders: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per order document: links (capture, refund, order), payer (account, name,
    optional business name, email, country and the four address parts joined by ';'),
    capture (id, status, currency, gross, fee and net amounts) and purchase (id, status,
    times). ``completed`` holds when capture and order are both COMPLETED. Documents that
    do not parse give nulls rather than errors; other columns of ``orders`` are kept."""
    doc = F.from_json(F.col(doc_col), ORDER_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = orders.withColumn("_o", doc)
    unit = F.try_element_at(F.col("_o.purchase_units"), F.lit(1))
    capture = F.try_element_at(unit["payments"]["captures"], F.lit(1))
    payer = F.col("_o.payment_source")[PROVIDER]
    address = unit["shipping"]["address"]
    breakdown = capture["seller_receivable_breakdown"]

    def link(i: int):
        return F.try_element_at(capture["links"], F.lit(i))["href"]

    def money(c):
        return c.try_cast("decimal(18,2)")

    keep = [c for c in orders.columns if c != doc_col]
    out = parsed.select(
        *keep,
        link(1).alias("capture_link"), link(2).alias("refund_link"), link(3).alias("order_link"),
        payer["account_id"].alias("account_id"), payer["account_status"].alias("account_status"),
        payer["name"]["given_name"].alias("given_name"), payer["name"]["surname"].alias("surname"),
        payer["business_name"].alias("business_name"), payer["email_address"].alias("payer_email"),
        address["country_code"].alias("country_code"),
        F.concat_ws(";", address["address_line_1"], address["admin_area_2"], address["admin_area_1"],
                    address["postal_code"]).alias("address"),
        capture["id"].alias("payment_id"), capture["status"].alias("capture_status"),
        capture["amount"]["currency_code"].alias("currency_code"),
        money(breakdown["gross_amount"]["value"]).alias("gross_amount"),
        money(breakdown[f"{PROVIDER}_fee"]["value"]).alias("fee"),
        money(breakdown["net_amount"]["value"]).alias("net_amount"),
        F.col("_o.id").alias("purchase_id"), F.col("_o.status").alias("order_status"),
        F.try_to_timestamp(capture["create_time"]).alias("created_at"),
        F.try_to_timestamp(capture["update_time"]).alias("updated_at"))
    return out.withColumn("completed", F.coalesce((F.col("capture_status") == "COMPLETED")
                                                  & (F.col("order_status") == "COMPLETED"), F.lit(False)))


def readable(orders: DataFrame, doc_col: str = "doc") -> DataFrame:
    """``orders`` with ``is_readable``: whether the document is complete JSON. Others become null,
    so no value is taken from a document that was cut off."""
    complete = F.try_parse_json(doc_col).isNotNull()
    return orders.withColumn("is_readable", complete).withColumn(doc_col, F.when(complete, F.col(doc_col)))


def settled_amounts(orders: DataFrame, doc_col: str = "doc") -> DataFrame:
    """``orders`` with order_status, capture_status, currency, gross, fee and net of the first capture.

    An amount is null unless it is a decimal number with at most two decimals.
    """
    def exact(name: str):
        text = capture["seller_receivable_breakdown"][name]["value"]
        return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z"), text.try_cast("decimal(28,2)"))

    parsed = orders.withColumn("_o", F.from_json(doc_col, ORDER_SCHEMA, {"mode": "PERMISSIVE"}))
    unit = F.try_element_at(F.col("_o.purchase_units"), F.lit(1))
    capture = F.try_element_at(unit["payments"]["captures"], F.lit(1))
    return parsed.select(*[c for c in orders.columns if c != doc_col], F.col("_o.status").alias("order_status"),
                         capture["status"].alias("capture_status"), capture["amount"]["currency_code"].alias("currency"),
                         exact("gross_amount").alias("gross"), exact(f"{PROVIDER}_fee").alias("fee"), exact("net_amount").alias("net"))
