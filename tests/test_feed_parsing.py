"""Payload validation of purchase-feed messages on hand-written messages."""

import datetime as dt

from custvalue.sources import feed as fd

T0 = dt.datetime(2011, 5, 1, 12, 0, 0)


def payload(**fields):
    parts = []
    for k, v in fields.items():
        parts.append(f'"{k}":{v}')
    return "{" + ",".join(parts) + "}"


GOOD = dict(InvoiceNo='"5001"', StockCode='"123A"', Description='"MUG"', Quantity="3",
            InvoiceDate='"2011-05-01T10:00:00"', UnitPrice="2.5", CustomerID="42", Country='"Avelora"')

# Messages made up for the test: (event_id, shard, seq, arrived_at, payload, expected reason).
CASES = [
    ("good", payload(**GOOD), None),
    ("quoted_qty", payload(**{**GOOD, "Quantity": '"7"'}), None),
    ("space_date", payload(**{**GOOD, "InvoiceDate": '"2011-05-01 10:00:00"'}), None),
    ("dmy_date", payload(**{**GOOD, "InvoiceDate": '"01/05/2011 10:00"'}), None),
    ("no_customer", payload(**{k: v for k, v in GOOD.items() if k != "CustomerID"}), None),
    ("extra_field", payload(**GOOD, channel='"app"'), None),
    ("null", None, "missing"),
    ("blank", "   ", "missing"),
    ("html", "<html><body>gateway timeout</body></html>", "unparseable"),
    ("truncated", payload(**GOOD)[:40], "unparseable"),
    ("trailing", payload(**GOOD) + " junk", "unparseable"),
    ("array", "[1, 2]", "unparseable"),
    ("text_price", payload(**{**GOOD, "UnitPrice": '"n/a"'}), "invalid_field"),
    ("quoted_price", payload(**{**GOOD, "UnitPrice": '"2.5"'}), "invalid_field"),
    ("decimal_qty", payload(**{**GOOD, "Quantity": "2.5"}), "invalid_field"),
    ("numeric_invoice", payload(**{**GOOD, "InvoiceNo": "5001"}), "invalid_field"),
    ("bad_day", payload(**{**GOOD, "InvoiceDate": '"2011-02-30T10:00:00"'}), "invalid_field"),
    ("other_form", payload(**{**GOOD, "InvoiceDate": '"2011/05/01 10:00"'}), "invalid_field"),
    ("no_date", payload(**{k: v for k, v in GOOD.items() if k != "InvoiceDate"}), "invalid_field"),
]


def test_reasons_and_fields(spark):
    rows = [(eid, 1, i, T0, p) for i, (eid, p, _) in enumerate(CASES)]
    parsed = fd.parse_messages(spark.createDataFrame(rows, fd.FEED_SCHEMA))
    got = {r.event_id: r for r in parsed.collect()}
    for eid, _, reason in CASES:
        assert got[eid].reason == reason, eid
    good = got["good"]
    assert (good.Quantity, good.UnitPrice, good.CustomerID) == (3, 2.5, 42)
    assert good.InvoiceDate == dt.datetime(2011, 5, 1, 10, 0)
    assert got["quoted_qty"].Quantity == 7
    assert got["dmy_date"].InvoiceDate == dt.datetime(2011, 5, 1, 10, 0)
    assert got["no_customer"].CustomerID is None


def test_first_copy_wins(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        ("e1", 2, 5, later, payload(**GOOD)),
        ("e1", 1, 9, T0, None),           # the earliest copy is empty: the event is missing
        ("e2", 3, 1, T0, payload(**GOOD)),
        ("e2", 1, 1, T0, payload(**GOOD)),  # same arrival: the lower shard wins
    ]
    feed = spark.createDataFrame(rows, fd.FEED_SCHEMA)
    first = {r.event_id: r for r in fd.first_deliveries(feed).collect()}
    assert first["e1"].payload is None and first["e2"].shard == 1
    audit = {r.shard: r for r in fd.feed_redelivery_audit(feed).collect()}
    assert sum(r.redundant_copies for r in audit.values()) == 2
    assert audit[2].redundant_copies == 1 and audit[3].redundant_copies == 1
    assert [r.event_id for r in fd.quarantine_feed_messages(feed).collect()] == ["e1"]
