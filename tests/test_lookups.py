"""Hand-built cases for the keyed questions: every branch of each message rule.

Names, emails and IDs below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from supportlake.operators import lookups
from supportlake.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS, struct_of

REQ = ("request_id string, question string, order_id string, email string, product_id string, max_orders int, "
       "as_of date")


def order(oid, email="a@x.in", pid="P-1", name="Phone", qty=1, total="100.00", day=dt.date(2026, 6, 1),
          status="Delivered", exp="2026-06-05", trk="TRK-1", city="Pune", pay="UPI"):
    return (oid, email, pid, name, qty, D("50.00"), None if total is None else D(total), day, status, exp, trk,
            city, pay)


@pytest.fixture()
def orders(spark):
    rows = [
        order("O1"),
        order("O2", status=None),
        order("O3", exp=None, trk=None, city=None),
        order("O4", exp="NA", trk="NA", status="Cancelled"),
        order("O5", name="Zeta"), order("O5", name="Alpha"),          # repeated key: least name wins
        order("O6", email="b@x.in", day=dt.date(2026, 6, 3)),
        order("O7", email="b@x.in", day=dt.date(2026, 6, 3)),
        order("O8", email="b@x.in", day=None),
        order("O9", email="b@x.in", day=dt.date(2026, 6, 1), name=None),
        order("R1", pid="LAP", exp="2026-06-01"), order("R2", pid="AUD", exp="2026-06-01"),
        order("R3", pid="TAB", exp="2026-06-01"), order("R4", pid="NOPE", exp="2026-06-01"),
        order("R5", pid="LAP", exp="05/06/2026"), order("R6", pid="LAP", status="Shipped"),
    ]
    return spark.createDataFrame(rows, struct_of(ORDER_COLUMNS))


@pytest.fixture()
def products(spark):
    rows = [("LAP", "Book", "Laptops", "B", D("1000.00"), 5, 4.5, "d"),
            ("AUD", "Buds", "Audio", "B", D("20.50"), 0, 4.0, "d"),
            ("TAB", "Slate", "Tablets", "B", D("300.00"), 10, None, "d"),
            ("NEG", "Cable", "Accessories", "B", D("1.00"), -1, 3.0, "d"),
            ("NUL", "Hub", "Accessories", "B", D("1.00"), None, 3.0, "d"),
            ("NIN", "Mouse", "Accessories", "B", D("1.00"), 9, 3.0, "d"),
            ("NAM", None, "Accessories", "B", D("1.00"), 50, 3.0, "d")]
    return spark.createDataFrame(rows, struct_of(PRODUCT_COLUMNS))


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQ)


def _by_id(df, col="message"):
    return {r.request_id: r[col] for r in df.collect()}


def test_order_status_branches(spark, orders):
    req = _requests(spark, [(f"q{i}", "order_status", k, None, None, None, None)
                            for i, k in enumerate(["O1", "O2", "O3", "O4", "O5", "o1", None, "O404"])]
                    + [("q0", "order_status", "O1", None, None, None, None)])
    out = lookups.order_status(req, orders)
    assert out.count() == 8
    m = _by_id(out)
    assert m["q0"] == ("Order O1 | Product: Phone | Status: Delivered | Expected delivery: 2026-06-05 | "
                       "Tracking: TRK-1 | Ship to: Pune | Amount: INR 100.00")
    assert m["q1"] == "No order found with ID: O2. Please verify the order ID and try again."
    assert "Expected delivery: N/A | Tracking: Not yet assigned | Ship to: N/A" in m["q2"]
    assert "Expected delivery: NA | Tracking: NA" in m["q3"]
    assert "Product: Alpha" in m["q4"]
    assert m["q5"].startswith("No order found with ID: o1")
    assert m["q6"] is None
    assert m["q7"].startswith("No order found with ID: O404")
    found = _by_id(out, "found")
    assert found["q1"] is True and found["q5"] is False and found["q7"] is False


def test_order_status_null_total_makes_message_null(spark):
    o = spark.createDataFrame([order("X", total=None)], struct_of(ORDER_COLUMNS))
    out = lookups.order_status(_requests(spark, [("r", "order_status", "X", None, None, None, None)]), o)
    assert out.first().message is None and out.first().found is True


def test_recent_orders_counts_ties_and_nulls(spark, orders):
    req = _requests(spark, [(f"n{n}", "recent_orders", None, "b@x.in", None, n, None) for n in (-1, 0, 1, 2, 3, 9)]
                    + [("nnull", "recent_orders", None, "b@x.in", None, None, None),
                       ("none", "recent_orders", None, "z@x.in", None, 5, None),
                       ("nomail", "recent_orders", None, None, None, 5, None)])
    out = lookups.recent_orders(req, orders)
    m, n = _by_id(out), _by_id(out, "n_orders")
    assert m["n-1"] == m["n0"] == m["nnull"] == "No orders found for b@x.in"
    assert m["n1"] == "O7 (2026-06-03): Phone x1 - Delivered - INR 100.00"
    assert m["n2"].split(" || ")[1].startswith("O6 (2026-06-03)")
    assert n["n3"] == 3 and m["n3"].count(" || ") == 1          # O9 prints NULL: uses a slot, then dropped
    assert n["n9"] == 4 and m["n9"].endswith("O8") is False and "O8" not in m["n9"]
    assert m["none"] == "No orders found for z@x.in" and m["nomail"] is None


def test_product_stock_levels(spark, products):
    ids = ["LAP", "AUD", "TAB", "NEG", "NUL", "NIN", "NAM", "lap", None]
    out = lookups.product_stock(_requests(spark, [(i or "none", "product_stock", None, None, i, None, None)
                                                  for i in ids]), products)
    lv, m = _by_id(out, "stock_level"), _by_id(out)
    assert lv == {"LAP": "low", "AUD": "out_of_stock", "TAB": "in_stock", "NEG": "out_of_stock",
                  "NUL": "unknown", "NIN": "low", "NAM": "not_found", "lap": "not_found", "none": "not_found"}
    assert m["LAP"] == "Book is LOW IN STOCK - only 5 units left. Price: INR 1000.00. Rating: 4.5/5"
    assert m["AUD"] == "Buds is currently OUT OF STOCK. Price was INR 20.50"
    assert m["TAB"] is None                                      # NULL rating printed
    assert m["NUL"] is None and m["NAM"] == "Product not found: NAM" and m["none"] is None


@pytest.mark.parametrize("as_of,verdict,days", [
    (dt.date(2026, 5, 31), "eligible", 16),   # age -1: future date gives more days than the window
    (dt.date(2026, 6, 1), "eligible", 15),
    (dt.date(2026, 6, 16), "eligible", 0),    # last day is eligible with 0 days left
    (dt.date(2026, 6, 17), "expired", None),
])
def test_return_window_laptop(spark, orders, products, as_of, verdict, days):
    out = lookups.return_eligibility(_requests(spark, [("r", "return_eligibility", "R1", None, None, None, as_of)]),
                                     orders, products).first()
    assert (out.verdict, out.days_left) == (verdict, days)


def test_return_rules(spark, orders, products):
    as_of = dt.date(2026, 6, 11)
    req = _requests(spark, [(k, "return_eligibility", k, None, None, None, as_of)
                            for k in ["R1", "R2", "R3", "R4", "R5", "R6", "O2", "NONE"]])
    out = lookups.return_eligibility(req, orders, products)
    v, m, d = _by_id(out, "verdict"), _by_id(out), _by_id(out, "days_left")
    assert v == {"R1": "eligible", "R2": "eligible", "R3": "eligible", "R4": "undetermined", "R5": "undetermined",
                 "R6": "not_delivered", "O2": "not_found", "NONE": "not_found"}
    assert m["R1"] == "ELIGIBLE for return. 5 days remaining in the 15-day premium electronics return window."
    assert m["R2"] == "ELIGIBLE for return. 0 days remaining in the standard 10-day return window."
    assert m["R5"] == "NOT ELIGIBLE for return. Order delivered on 05/06/2026. Return window has expired."
    assert m["R6"] == "Order R6 is currently Shipped. Return window only starts after delivery."
    assert m["NONE"] == "Order NONE not found." and d["R3"] == 5 and d["R4"] is None


def test_standard_window_edges(spark, orders, products):
    req = _requests(spark, [(str(a), "return_eligibility", "R2", None, None, None, dt.date(2026, 6, 1) +
                             dt.timedelta(days=a)) for a in (10, 11)])
    out = lookups.return_eligibility(req, orders, products)
    assert _by_id(out, "verdict") == {"10": "eligible", "11": "expired"}
    assert _by_id(out)["11"] == "NOT ELIGIBLE for return. Order delivered on 2026-06-01. Return window has expired."


def test_customer_profile(spark):
    cust = spark.createDataFrame([
        ("C1", "Asha", "a@x.in", "+91-1", "Gold", "Pune", dt.date(2023, 4, 12), 18, D("142500.00")),
        ("C2", None, "n@x.in", None, "Gold", "Pune", None, 1, D("1.00")),
        ("C3", "Ravi", "c@x.in", None, None, "Pune", dt.date(2023, 1, 1), 2, D("2.00"))],
        struct_of(CUSTOMER_COLUMNS))
    req = _requests(spark, [(e or "none", "customer_profile", None, e, None, None, None)
                            for e in ["a@x.in", "A@x.in", " a@x.in", "n@x.in", "c@x.in", None]])
    m = _by_id(lookups.customer_profile(req, cust))
    assert m["a@x.in"] == ("Customer: Asha | Tier: Gold | City: Pune | Total orders: 18 | "
                           "Lifetime value: INR 142500.00 | Member since: 2023-04-12")
    assert m["A@x.in"] == "No customer found with email: A@x.in" and m[" a@x.in"].endswith(" a@x.in")
    assert m["n@x.in"] == "No customer found with email: n@x.in"
    assert m["c@x.in"] is None and m["none"] is None


def test_mixed_requests_one_answer_each(spark, orders, products):
    cust = spark.createDataFrame([], struct_of(CUSTOMER_COLUMNS))
    req = _requests(spark, [("1", "order_status", "O1", None, None, None, None),
                            ("2", "recent_orders", None, "b@x.in", None, 2, None),
                            ("3", "weather", None, None, None, None, None),
                            ("4", "return_eligibility", "R1", None, None, None, dt.date(2026, 6, 2)),
                            ("4", "return_eligibility", "R1", None, None, None, dt.date(2026, 6, 2)),
                            ("5", None, None, None, None, None, None)])
    out = lookups.answer_lookup_requests(req, orders, cust, products)
    rows = {r.request_id: r for r in out.collect()}
    assert sorted(rows) == ["1", "2", "3", "4", "5"]
    assert rows["3"].found is False and rows["3"].message is None and rows["5"].found is False
    assert rows["4"].message.startswith("ELIGIBLE")


def test_lookup_plans_stay_in_the_jvm_without_cross_joins(spark, orders, products):
    req = _requests(spark, [("1", "order_status", "O1", None, None, None, None)])
    cust = spark.createDataFrame([], struct_of(CUSTOMER_COLUMNS))
    plan = lookups.answer_lookup_requests(req, orders, cust, products)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
