"""Linked accounts and buyers over date ranges (all rows invented for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import random

from fixtures import customer, order, tables

from shopledger import jobs
from shopledger.operators import reach
from shopledger.operators.linkage import RARE, link_accounts
from shopledger.sources import schemas as S


def test_pairs_need_similar_names_and_a_shared_phone_or_city(spark):
    def person(cid, name, phone, city="Town"):
        return (cid, name, f"{cid}@x.test", phone, city, "Shire", dt.date(2024, 1, 1))

    people = [person(1, "Mara Lund", "55"), person(2, " MARA LUNT", "55", None), person(3, "Mara Lnd", None), person(4, "Mara Lund", "77"),
              person(5, "Mara Lund", None, "Village"), person(6, "Other Name", "55"), person(7, "Bo", None, None), person(8, "B", None, None)]
    people += [person(100 + i, "Jan Smit", None) for i in range(RARE + 1)]  # too common a name to tell
    found = {tuple(r) for r in link_accounts(spark.createDataFrame(people, S.CUSTOMERS)).collect()}
    assert found == {(2, 1), (3, 1), (4, 3), (8, 7)}


def test_every_near_name_is_found(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    people, expected = [], set()
    for i in range(1, 200):
        name = "".join(rng.choices(letters, k=rng.randint(6, 14)))
        at = rng.randrange(len(name))
        other = name[:at] + rng.choice(("", "é")) + name[at + 1:]
        people += [(*customer(i)[:1], name, *customer(i)[2:]), (-i, other, *customer(i)[2:])]
        expected.add((i, -i))
    assert {tuple(r) for r in link_accounts(spark.createDataFrame(people, S.CUSTOMERS)).collect()} == expected


def test_merged_sketches_are_close_to_the_exact_count(spark, scratch):
    rng = random.Random(4)
    first = dt.date(2025, 1, 1)
    rows = [(i, rng.randrange(4000), first + dt.timedelta(days=rng.randrange(500)), rng.choice(("COMPLETED", "COMPLETED", "PLACED"))) for i in range(12_000)]
    t = tables(spark, orders=[order(i, c, day, status) for i, c, day, status in rows])
    reach.daily_buyer_sketches(t.orders).write.parquet(f"{scratch}/sketches")
    sketches = spark.read.parquet(f"{scratch}/sketches")

    def exact(start, end):
        return len({c for _, c, day, status in rows if start <= day <= end and status == "COMPLETED"})

    for start, end in ((first, dt.date(2025, 3, 1)), (dt.date(2025, 2, 3), dt.date(2026, 4, 1))):
        assert abs(reach.distinct_buyers(sketches, start, end) / exact(start, end) - 1) < 0.05
    for r in reach.buyer_reach(sketches).collect():
        for days in (30, 90, 365):
            n = exact(r.month_end - dt.timedelta(days=days - 1), r.month_end)
            assert abs(r[f"buyers_{days}d"] - n) <= 0.05 * n + 1
    assert reach.distinct_buyers(sketches, dt.date(2020, 1, 1), dt.date(2020, 2, 1)) == 0


def test_reach_over_the_tables(spark, sf0001):
    assert os.path.isdir(sf0001) and jobs.buyer_reach(spark, sf0001).count() > 12
