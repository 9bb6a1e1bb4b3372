import datetime as dt
from decimal import Decimal

from lakeloom.plans import orders as ords
from lakeloom.sources.feed import parse_order_feed

FEED = "feed_offset bigint, topic_partition int, message_key string, published_at timestamp, payload string"
T0 = dt.datetime(2024, 1, 1)


def msg(order_id, updated, status, lines='[{"sku":" A-1 ","qty":2,"unit_price":"1,50","discount":"0.50"}]', created='"2024-01-01 10:00:00"', extra=""):
    return (
        f'{{"order_id":{order_id},"customer_id":3,"email":" A@X.FR ","created_at":{created},"updated_at":"{updated}",'
        f'"status":"{status}","currency":"EUR","campaign":null,"shipping":{{"country":"fr","fee":"4.99"}},'
        f'"lines":{lines},"total_price":"7.49"{extra}}}'
    )


def feed(spark, payloads):
    return spark.createDataFrame([(i, 0, "k", T0, p) for i, p in enumerate(payloads)], FEED)


def test_parse_payload_types_and_corruption(spark):
    # Made-up order messages for the test; all but the first are deliberately malformed.
    df = feed(spark, [
        msg(7, "2024-01-01T10:00:00Z", "paid", created='"2024-01-01T11:00:00+01:00"'),
        msg(7, "2024-01-01T10:00:00Z", "paid")[:-30],
        '{"order_id":"8","updated_at":"2024-01-01T10:00:00Z","status":"paid"}',
        '{"order_id":9,"updated_at":"not a time","status":"paid"}',
        '{"order_id":10,"updated_at":"2024-01-01T10:00:00Z"}',
        '"just text"',
    ])
    rows = {r.feed_offset: r for r in parse_order_feed(df).collect()}
    r = rows[0]
    assert r.corrupt is False and r.created_at == dt.datetime(2024, 1, 1, 10) and r.total_price == Decimal("7.49")
    assert r.ship_country == "fr" and r.shipping_fee == Decimal("4.99") and r.n_lines == 1
    assert [rows[i].corrupt for i in range(1, 6)] == [True] * 5
    assert rows[1].order_id is None and rows[1].status is None


def test_latest_state_wins_over_late_and_redelivered_messages(spark):
    df = feed(spark, [
        msg(1, "2024-01-01T10:00:00Z", "pending"),
        msg(1, "2024-01-03T10:00:00Z", "shipped"),
        msg(1, "2024-01-02T10:00:00Z", "paid"),
        msg(1, "2024-01-03T10:00:00Z", "shipped"),
        msg(2, "2024-01-01T10:00:00Z", "paid", lines="[]"),
    ])
    merged = {r.order_id: r for r in ords.merge_order_updates(df).collect()}
    assert merged[1].status == "shipped" and merged[1].feed_offset == 3
    lines = ords.order_lines(ords.latest_order_states(df)).collect()
    assert [(r.order_id, r.line_no, r.sku, r.qty, r.unit_price, r.discount, r.line_amount) for r in lines] == [
        (1, 1, "A-1", 2, Decimal("1.50"), Decimal("0.50"), Decimal("2.50"))
    ]


def test_missing_discount_is_zero_and_bad_qty_keeps_the_line(spark):
    df = feed(spark, [msg(5, "2024-01-01T10:00:00Z", "paid", lines='[{"sku":"B","qty":"x","unit_price":"2.00"},{"sku":"C","qty":3,"unit_price":"2.00"}]')])
    got = [(r.sku, r.qty, r.discount, r.line_amount) for r in ords.order_lines(ords.latest_order_states(df)).orderBy("line_no").collect()]
    assert got == [("B", None, Decimal("0.00"), None), ("C", 3, Decimal("0.00"), Decimal("6.00"))]


def test_normalize_entities_round_trip(spark):
    df = feed(spark, [
        msg(1, "2024-01-01T10:00:00Z", "paid"),
        msg(2, "2024-01-05T10:00:00Z", "paid").replace('" A@X.FR "', '"new@x.fr"'),
    ])
    merged = ords.merge_order_updates(df)
    entity, pointers = ords.normalize_order_entities(merged)
    e = entity.collect()
    assert [(r.customer_id, r.email, r.orders) for r in e] == [(3, "new@x.fr", 2)]
    assert "email" not in pointers.columns
    assert pointers.join(entity, "customer_id").count() == 2
