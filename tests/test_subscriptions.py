"""Orders that count and those that are set aside, with the reason."""

from __future__ import annotations

import json
from decimal import Decimal

from surveyspark.operators.billing import judged_orders, judged_payments, renewed_subscriptions, revenue

from .rows import table, ts


def _document(gross="10.50", status="COMPLETED", captures=None):
    # A made-up order as the payment gateway reports it.
    value = lambda v: {"value": v}
    capture = {"status": status, "amount": {"currency_code": "EUR"},
               "seller_receivable_breakdown": {"gross_amount": value(gross), "paypal_fee": value("0.5"), "net_amount": value("10")}}
    return json.dumps({"status": "COMPLETED", "purchase_units": [{"payments": {"captures": [capture] if captures is None else captures}}]})


def _orders(spark, *rows):
    names = ("order_id", "user_id", "duration_days", "document", "received_at")
    return table(spark, "subscription_orders", [dict(zip(names, r), tenant_id=1, plan_id=2) | {"received_at": ts(r[4])} for r in rows])


def test_renewals_and_reasons(spark):
    orders = _orders(
        spark, (1, 1, 14, None, "2023-01-01"), (2, 1, 30, _document(), "2024-03-01"), (3, 1, 365, _document()[:-3], "2024-04-01"),
        (4, 1, None, _document(), "2024-05-01"), (5, 1, 30, _document(captures=[]), "2024-05-02"), (6, 2, 30, _document(), "2024-05-01"),
        (7, 9, 14, None, "2023-01-01"), (8, 1, 7, _document(), "2024-03-01"))
    users = table(spark, "users", [dict(tenant_id=1, user_id=u, privilege_id=u + 10) for u in (1, 2)])
    judged = judged_orders(orders, users)
    assert {r["order_id"]: r["reason"] for r in judged.collect()} == {
        1: None, 2: None, 3: "unreadable", 4: "no duration", 5: "not completed", 6: "not activated", 7: "unknown buyer", 8: None}
    assert [tuple(r) for r in renewed_subscriptions(judged).collect()] == [(1, 1, 11, 2, ts("2024-03-01"), ts("2024-03-08"), 8)]


def test_revenue_is_exact_and_counts_first_payments(spark):
    orders = _orders(
        spark, (1, 1, 30, _document("0.10"), "2024-02-29 23:59:59"), (2, 1, 30, _document("0.2"), "2024-03-01"), (3, 2, None, _document("7"), "2024-03-31"),
        (4, 3, 30, _document("1.234"), "2024-03-02"), (5, 3, 30, _document("1e3"), "2024-03-02"), (6, 3, 30, _document(status="PENDING"), "2024-03-02"), (7, 3, 30, None, "2024-03-02"))
    judged = judged_payments(orders)
    assert {r["order_id"]: r["reason"] for r in judged.collect()} == {1: None, 2: None, 3: None, 4: "no amounts", 5: "no amounts", 6: "not completed"}
    assert sorted(tuple(r) for r in revenue(judged).collect()) == [
        ("2024-02", 2, "EUR", 1, 1, Decimal("0.10"), Decimal("0.50"), Decimal("10.00")),
        ("2024-03", 2, "EUR", 2, 1, Decimal("7.20"), Decimal("1.00"), Decimal("20.00"))]
