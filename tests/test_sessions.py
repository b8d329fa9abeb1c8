"""Customer sessions, from hand-written sales and from a feed that arrives out of order."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tidemark import schemas
from tidemark.operators.sessions import customer_sessions
from tidemark.streaming import feeds

START = datetime(2020, 3, 1, 23, 50)


def plain_sessions(sales):
    """Sessions of distinct sales (user, minute, order, price)."""
    found = []
    for user, minute, order, price in sorted(s for s in set(sales) if s[0] is not None):
        if not found or found[-1][0] != user or minute - found[-1][2] >= 30:
            found.append([user, minute, minute, set(), 0, 0])
        found[-1][2] = minute
        found[-1][3].add(order)
        found[-1][4] += 1
        found[-1][5] += price
    return [(u, START + timedelta(minutes=a), START + timedelta(minutes=b), len(o), n, Decimal(p)) for u, a, b, o, n, p in found]


def read(spark, sessions):
    columns = ["user_id", "date_format(session_start, 'yyyy-MM-dd HH:mm')", "date_format(session_end, 'yyyy-MM-dd HH:mm')", "orders", "lines", "spend"]
    return sorted((r[0], datetime.fromisoformat(r[1]), datetime.fromisoformat(r[2]), *r[3:]) for r in sessions.selectExpr(*columns).collect())


def test_pauses(spark):
    sales = [(1, 0, 5, 2), (1, 29, 5, 3), (1, 59, 6, 4), (2, 30, 5, 1), (None, 3, 5, 1)]
    rows = [(u, f"{START + timedelta(minutes=m)}", o, p) for u, m, o, p in sales]
    frame = spark.createDataFrame(rows, "user_id long, t string, order_id long, price int").selectExpr("*", "timestamp(t) AS event_time")
    assert read(spark, customer_sessions(frame)) == plain_sessions(sales)
    assert len(plain_sessions(sales)) == 3


def test_late_sales_open_extend_and_join_sessions(spark, scratch_dir):
    # Invented sales of three customers over two days, some sent twice, in random order.
    dice = random.Random(2)
    sales = [(dice.choice([1, 1, 2, None]), dice.randrange(2900), dice.randrange(40), dice.randrange(1, 9)) for _ in range(240)]
    sent = sales + sales[:30]
    feed = f"{scratch_dir}/feed"

    def deliver(first: int, last: int) -> None:
        rows = []
        for i, (user, minute, order, price) in enumerate(sent[first:last], first):
            body = {
                "order_id": order, "product_id": 1, "category_id": 1, "category_code": "a.b", "brand": None, "user_id": user,
                "price": price, "event_time": f"{START + timedelta(minutes=minute)} UTC",
            }
            rows.append((f"{1583100000 + i:08x}{i:016x}", json.dumps(body)))
        spark.createDataFrame(rows, schemas.ORDER_DOCS).coalesce(1).write.mode("append").parquet(feed)

    os.makedirs(feed)
    for first, last in ((0, 60), (60, 150), (150, 200), (200, 270)):
        deliver(first, last)
        if last != 200:  # the third delivery waits for the next start and makes a batch of its own
            stream = feeds.read_feed(spark, feed, files_per_batch=1)
            assert read(spark, feeds.sessions_stream(spark, stream, f"{scratch_dir}/out")) == plain_sessions(sent[:last])
