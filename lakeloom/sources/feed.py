"""Order feed messages: parse each JSON payload with an explicit schema, flag malformed ones,
and explode order lines. Everything is a built-in expression (from_json, posexplode), so it
runs inside whole-stage code generation with no Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import parse_iso_instant
from lakeloom.functions.numbers import MONEY, parse_amount, parse_int
from lakeloom.functions.text import strip

# Amounts and quantities are read as text (JSON numbers keep their literal text) and typed
# afterwards, so one odd value never voids the whole message.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("discount", T.StringType()),
    ]
)
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField(
            "shipping", T.StructType([T.StructField("country", T.StringType()), T.StructField("fee", T.StringType())])
        ),
        T.StructField("lines", T.ArrayType(LINE_SCHEMA)),
        T.StructField("total_price", T.StringType()),
    ]
)

PARSED_COLUMNS = [
    "order_id",
    "customer_id",
    "email",
    "created_at",
    "updated_at",
    "status",
    "currency",
    "campaign",
    "ship_country",
    "shipping_fee",
    "total_price",
    "n_lines",
]


def parse_payload(payload: Column) -> tuple[Column, dict[str, Column]]:
    """(corrupt flag, typed fields) of an order JSON payload; fields are null when corrupt."""
    p = F.from_json(payload, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    is_object = F.json_object_keys(payload).isNotNull()
    updated = parse_iso_instant(p["updated_at"])
    corrupt = ~F.coalesce(is_object & p["order_id"].isNotNull() & updated.isNotNull() & p["status"].isNotNull(), F.lit(False))
    lines = p["lines"]
    fields = {
        "order_id": p["order_id"],
        "customer_id": p["customer_id"],
        "email": p["email"],
        "created_at": parse_iso_instant(p["created_at"]),
        "updated_at": updated,
        "status": p["status"],
        "currency": p["currency"],
        "campaign": p["campaign"],
        "ship_country": p["shipping"]["country"],
        "shipping_fee": parse_amount(p["shipping"]["fee"]),
        "total_price": parse_amount(p["total_price"]),
        "n_lines": F.when(lines.isNotNull(), F.size(lines)).cast("int"),
        "lines": lines,
    }
    return corrupt, {k: F.when(~corrupt, v) for k, v in fields.items()}


def parse_order_feed(feed: DataFrame, keep: list[str] | None = None, with_lines: bool = False) -> DataFrame:
    """One row per message: `keep` feed columns (default feed_offset, published_at), the typed
    payload fields and `corrupt`. Redelivered messages stay separate rows."""
    keep = keep if keep is not None else ["feed_offset", "published_at"]
    corrupt, fields = parse_payload(F.col("payload"))
    cols = [F.col(c) for c in keep] + [fields[c].alias(c) for c in PARSED_COLUMNS]
    if with_lines:
        cols.append(fields["lines"].alias("lines"))
    return feed.select(*cols, corrupt.alias("corrupt"))


def explode_lines(orders: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per element of each order's `lines`: order_id, line_no (1-based), sku (trimmed),
    qty, unit_price, discount (missing counts as 0) and line_amount = qty * unit_price - discount
    (null when qty or unit_price is missing or unparseable). `carry` columns of the order are
    kept on each line, so callers need no join back to the orders."""
    carry = list(carry or [])
    exploded = orders.select("order_id", *carry, F.posexplode("lines").alias("pos", "line"))
    qty = parse_int(F.col("line.qty"))
    price = parse_amount(F.col("line.unit_price"))
    raw_discount = F.col("line.discount")
    discount = F.when(raw_discount.isNull(), F.lit(0).cast(MONEY)).otherwise(parse_amount(raw_discount))
    amount = (qty.cast(MONEY) * price - discount).cast(MONEY)
    return exploded.select(
        "order_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        strip(F.col("line.sku")).alias("sku"),
        qty.alias("qty"),
        price.alias("unit_price"),
        discount.alias("discount"),
        amount.alias("line_amount"),
        *carry,
    )
