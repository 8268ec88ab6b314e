"""Jobs on what staff accounts subscribed to and paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import billing
from ..session import fresh_dir, stored, use_utc
from ..sources.tables import read_table, table_path

# The tables that the document of an order is kept in, and their columns.
ORDER_PARTS = {
    "order_links": ["capture_link", "refund_link", "order_link"],
    "order_payers": ["account_id", "account_status", "given_name", "surname", "business_name", "payer_email", "country_code", "address"],
    "order_captures": ["payment_id", "capture_status", "currency_code", "gross_amount", "fee", "net_amount"],
    "order_purchases": ["purchase_id", "order_status", "created_at", "updated_at"],
}


def subscription_renewal(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each activated user's plan and access expiry after all orders.

    Writes them as privileges, the parts of every readable document, and under
    rejected_orders those orders that don't count, with the reason.
    """
    use_utc(spark)
    out_dir = out_dir or fresh_dir(spark, "subscriptions")
    judged = stored(billing.judged_orders(read_table(spark, root, "subscription_orders"), read_table(spark, root, "users")), "orders")
    for name, columns in ORDER_PARTS.items():
        stored(judged.filter("is_readable").select("order_id", "tenant_id", *columns), name, table_path(out_dir, name))
    stored(judged.filter("reason is not null"), "rejected", table_path(out_dir, "rejected_orders"))
    return stored(billing.renewed_subscriptions(judged), "privileges", table_path(out_dir, "privileges"))


def subscription_revenue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue per plan and currency; writes the orders that are no payments with the reason."""
    use_utc(spark)
    judged = stored(billing.judged_payments(read_table(spark, root, "subscription_orders")), "payments")
    stored(judged.filter("reason is not null"), "rejected", out_dir and table_path(out_dir, "rejected_payments"))
    return billing.revenue(judged)


_CAPTURE = "$.purchase_units[0].payments.captures[0]"
_PAID_CTE = f"""
documents AS (SELECT *, CASE WHEN json_valid(document) THEN document END AS doc FROM subscription_orders),
paid AS (SELECT * FROM documents WHERE json_extract_string(doc, '$.status') = 'COMPLETED' AND json_extract_string(doc, '{_CAPTURE}.status') = 'COMPLETED')"""

SUBSCRIPTION_RENEWAL_SQL = f"""
WITH {_PAID_CTE},
trials AS (SELECT d.* FROM documents d WHERE document IS NULL AND duration_days IS NOT NULL),
counting AS (
  SELECT * FROM trials
  UNION ALL
  SELECT p.* FROM paid p WHERE duration_days IS NOT NULL AND EXISTS (SELECT 1 FROM trials t WHERE t.tenant_id = p.tenant_id AND t.user_id = p.user_id))
SELECT c.tenant_id, c.user_id, u.privilege_id, plan_id, received_at AS started_at, received_at + duration_days * INTERVAL 24 HOUR AS expires_at, order_id
FROM counting c JOIN users u ON u.tenant_id = c.tenant_id AND u.user_id = c.user_id
QUALIFY row_number() OVER (PARTITION BY c.tenant_id, c.user_id ORDER BY received_at DESC, order_id DESC) = 1"""

_AMOUNT = f"json_extract_string(doc, '{_CAPTURE}.seller_receivable_breakdown.%s.value')"
SUBSCRIPTION_REVENUE_SQL = f"""
WITH {_PAID_CTE},
amounts AS (
  SELECT *, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS month, json_extract_string(doc, '{_CAPTURE}.amount.currency_code') AS currency,
         {_AMOUNT % 'gross_amount'} AS g, {_AMOUNT % 'paypal_fee'} AS f, {_AMOUNT % 'net_amount'} AS n FROM paid),
payments AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id ORDER BY received_at, order_id) AS nth FROM amounts
  WHERE currency IS NOT NULL AND {' AND '.join(f"regexp_full_match({c}, '-?[0-9]+([.][0-9]{{1,2}})?')" for c in 'gfn')})
SELECT month, plan_id, currency, count(*) AS payments, count(*) FILTER (WHERE nth = 1) AS first_payments,
       sum(CAST(g AS DECIMAL(28,2))) AS gross, sum(CAST(f AS DECIMAL(28,2))) AS fee, sum(CAST(n AS DECIMAL(28,2))) AS net
FROM payments GROUP BY month, plan_id, currency"""
