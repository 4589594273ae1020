"""Product bundles against a count of every set of products (all rows invented for the tests)."""

from __future__ import annotations

import random
from itertools import combinations
from math import isclose, prod

from fixtures import line, product, tables

from shopledger.operators.bundles import product_bundles


def test_bundles_match_a_full_count(spark):
    rng = random.Random(8)
    baskets = {i: set(rng.choices(range(1, 12), k=rng.choice((1, 2, 3, 4, 6)))) for i in range(70)}
    baskets |= {100 + i: {1, 2, 3, 5, 8, 13} for i in range(4)}
    items = [(oid, pid) for oid, products in baskets.items() for pid in sorted(products)]
    lines = [line(n, oid, pid) for n, (oid, pid) in enumerate(items + items[:40])]
    t = tables(spark, products=[product(i, active=i != 4) for i in range(1, 14) if i != 7], items=lines + lines[:10])
    held: dict[tuple, int] = {}
    for products in baskets.values():
        kept = sorted(products - {4, 7})
        for size in range(1, len(kept) + 1):
            for chosen in combinations(kept, size):
                held[chosen] = held.get(chosen, 0) + 1
    n = len(baskets)
    expected = {s: (c, c / n / prod(held[(i,)] / n for i in s)) for s, c in held.items() if len(s) >= 3 and c >= 4}
    found = {tuple(r.product_ids): (r.orders, r.lift) for r in product_bundles(t).collect()}
    assert found.keys() == expected.keys() and (1, 2, 3, 5, 8, 13) in found
    assert all(found[s][0] == c and isclose(found[s][1], lift) for s, (c, lift) in expected.items())


def test_no_orders_give_no_bundles(spark):
    assert product_bundles(tables(spark, products=[product(1)])).count() == 0
