"""Worked pricing examples; the orders and catalog rows are made up for the tests."""

from decimal import Decimal

from hostelry.operators import commerce as ops
from tests.rows import money, table, ts

CATALOG = [
    {"id": "rm-1", "channel": "rooms", "name": "Deluxe", "price": money(299), "original_price": money(399)},
    {"id": "ad-1", "channel": "add_ons", "name": "Breakfast", "price": money(75)},
    {"id": "ad-2", "channel": "add_ons", "name": "Spa", "price": money(120)},
    {"id": "dn-1", "channel": "dining", "name": "Steak", "price": money(34)},
    {"id": "dn-2", "channel": "dining", "name": "Wine", "price": money(89)},
    {"id": "ev-1", "channel": "events", "name": "Gala", "price": money(125)},
    {"id": "sp-1", "channel": "shop", "name": "Robe", "price": money(65)},
    {"id": "sp-2", "channel": "shop", "name": "Candle", "price": money(28)},
    {"id": "sp-3", "channel": "shop", "name": "Set", "price": money(100)},
    {"id": "tv-1", "channel": "travel", "name": "Tour", "price": money(299)},
]


def line(item, qty, ticket=None):
    return {"item_id": item, "quantity": qty, "ticket_type": ticket}


def orders(spark, rows):
    return table(spark, "guest_orders", rows)


def catalog(spark):
    return table(spark, "catalog", CATALOG)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_stay_quote_and_booking_total(spark):
    o = orders(spark, [{"id": "b1", "channel": "rooms", "room_id": "rm-1", "check_in": ts("2026-01-01T15:00:00"),
                        "check_out": ts("2026-01-04T11:00:00"), "add_on_ids": ["ad-1", "ad-2", "ad-1"],
                        "points": 2150, "use_points": True}])
    q = one(ops.stay_quotes(o, catalog(spark)))
    assert (q.nights, q.subtotal, q.savings, q.tax, q.points_preview) == (3, Decimal("897.00"), Decimal("300.00"),
                                                                          Decimal("135.00"), 90)
    b = one(ops.price_bookings(o, catalog(spark)))
    assert b.add_ons == Decimal("195.00") and b.discount == Decimal("21.50")
    assert b.total == Decimal("1205.50") and b.points_earned == 121 and b.points_used == 2150


def test_unknown_room_and_missing_dates_price_at_zero(spark):
    o = orders(spark, [{"id": "b2", "channel": "rooms", "room_id": "rm-x", "check_in": ts("2026-01-01T00:00:00"),
                        "check_out": ts("2026-01-02T00:00:00")},
                       {"id": "b3", "channel": "rooms", "room_id": "rm-1", "check_in": ts("2026-01-01T00:00:00")}])
    rows = {r.order_id: r for r in ops.stay_quotes(o, catalog(spark)).collect()}
    assert rows["b2"].subtotal == 0 and rows["b3"].nights == 0 and rows["b3"].subtotal == 0


def test_dining_total(spark):
    o = orders(spark, [{"id": "d1", "channel": "dining", "lines": [line("dn-1", 2), line("dn-2", 1)],
                        "order_type": "room_service", "tip_percent": 18, "points": 1250, "use_points": True}])
    d = one(ops.price_dining(o, catalog(spark)))
    assert (d.sub, d.tax, d.fee, d.tip, d.discount, d.total) == (
        Decimal("157.0000"), Decimal("12.5600"), Decimal("5.0000"), Decimal("31.4208"), Decimal("12.5000"),
        Decimal("193.4808"))


def test_event_total_ignores_ticket_tiers(spark):
    o = orders(spark, [{"id": "e1", "channel": "events", "lines": [line("ev-1", 2, "vip")], "points": 1850,
                        "use_points": True}])
    e = one(ops.price_event_orders(o, catalog(spark)))
    assert (e.fee, e.tax, e.discount, e.total) == (Decimal("12.5000"), Decimal("20.0000"), Decimal("18.5000"),
                                                   Decimal("264.0000"))


def test_shop_totals_and_free_shipping_threshold(spark):
    o = orders(spark, [
        {"id": "s1", "channel": "shop", "lines": [line("sp-1", 1), line("sp-2", 1)], "shipping_method": "express",
         "points": 2450, "use_points": True, "placed_at": ts("2026-04-12T10:00:00")},
        {"id": "s2", "channel": "shop", "lines": [line("sp-3", 1)], "shipping_method": "overnight",
         "points": 0, "use_points": False, "placed_at": ts("2026-04-12T23:59:00")}])
    rows = {r.order_id: r for r in ops.price_shop_orders(o, catalog(spark)).collect()}
    s1, s2 = rows["s1"], rows["s2"]
    assert (s1.shipping, s1.tax, s1.discount, s1.total) == (Decimal("15.0000"), Decimal("7.4400"),
                                                            Decimal("18.6000"), Decimal("96.8400"))
    assert s2.shipping == 0 and s2.total == Decimal("108.0000")
    assert str(s1.delivery_date) == "2026-04-14" and str(s2.delivery_date) == "2026-04-13"


def test_travel_total(spark):
    o = orders(spark, [{"id": "t1", "channel": "travel", "lines": [line("tv-1", 2)], "insurance": True,
                        "photo_package": True, "points": 3250, "use_points": True}])
    t = one(ops.price_travel_orders(o, catalog(spark)))
    assert (t.add_ons, t.tax, t.discount, t.total) == (Decimal("122.8400"), Decimal("57.6672"), Decimal("32.5000"),
                                                       Decimal("746.0072"))


def test_cart_totals_count_unknown_items_but_do_not_price_them(spark):
    o = orders(spark, [{"id": "c1", "channel": "shop", "lines": [line("sp-1", 2), line("zz-9", 3), line("sp-1", 1)]},
                       {"id": "c2", "channel": "dining", "lines": []},
                       {"id": "c3", "channel": "dining", "lines": None}])
    rows = {r.order_id: (r.items, r.subtotal) for r in ops.cart_totals(o, catalog(spark)).collect()}
    assert rows == {"c1": (6, Decimal("195.00")), "c2": (0, Decimal("0.00")), "c3": (0, Decimal("0.00"))}


def test_receipt_codes(spark):
    # 2026-01-01T00:00:00.123456Z is 1767225600123 whole milliseconds
    o = orders(spark, [{"id": "r1", "channel": "rooms", "placed_at": ts("2026-01-01T00:00:00.123456"),
                        "payment_method": "card", "card_last4": "4242"},
                       {"id": "r2", "channel": "events", "placed_at": ts("2026-01-01T00:00:00.123456"),
                        "payment_method": "cash", "card_last4": "4242"}])
    rows = {r.order_id: r for r in ops.order_receipts(o).collect()}
    assert rows["r1"].receipt_code == "SH25600123" and rows["r1"].card_last4 == "4242"
    assert rows["r2"].receipt_code == "EVT600123" and rows["r2"].card_last4 is None


def test_checkout_validation_lists_missing_fields_in_order(spark):
    contact = {"first_name": " ", "last_name": "", "email": "a@b.c", "phone": None}
    o = orders(spark, [{"id": "v1", "channel": "shop", "lines": [], "payment_method": "card", "card_complete": False,
                        "contact": contact, "address": {"street": "1 Main", "city": None, "state": "", "zip": "9"}},
                       {"id": "v2", "channel": "dining", "order_type": "room_service", "room_number": "",
                        "contact": None}])
    rows = {r.order_id: r for r in ops.validate_checkouts(o).collect()}
    assert rows["v1"].errors == ["last_name", "phone", "city", "state", "cart", "card"] and not rows["v1"].valid
    assert rows["v2"].errors == ["first_name", "last_name", "email", "phone", "room_number"]
