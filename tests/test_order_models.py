"""Order-dependent operators against small sequential models on random rows."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from mdsync.operators import items as I
from mdsync.operators import shipping as SH

from tests.build import feed, masters, table

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

customers = st.sampled_from(["A", "B", "C", ""])
methods = st.sampled_from(["m1", "m2", "x"])


def shipping_model(pairs, known_customers, known_methods):
    """Walk the pairs in order; every run of valid pairs replaces its customer's list."""
    lists, runs, prev, current = {}, 0, None, []
    for cust, method in pairs:
        if cust not in known_customers or method not in known_methods:
            continue
        if cust != prev:
            runs += 1
            current = []
            lists[cust] = current
            prev = cust
        current.append(method)
    return lists, runs


@SETTINGS
@given(st.lists(st.tuples(customers, methods), min_size=0, max_size=14),
       st.sampled_from([1, 2, 5, 1 << 20]))
def test_shipping_runs_match_model(spark, pairs, bucket):
    cm = table(spark, "customer_master", [{"name": "A"}, {"name": "B"}])
    mr = masters(spark, {"doctype": "shipping_type", "name": "m1"},
                 {"doctype": "shipping_type", "name": "m2"})
    sf = feed(spark, "shipping_feed", [{"CustomerNumber": c, "ShippingMethods": m}
                                       for c, m in pairs])
    starts = SH.run_starts(SH.validate_shipping(sf, cm, mr), bucket)
    got = {r.name: r.new_methods for r in
           SH.shipping_lists(SH.replace_shipping(starts)).collect()}
    counts = SH.run_counts(starts).collect()
    want, runs = shipping_model(pairs, {"A", "B"}, {"m1", "m2"})
    assert got == want
    assert (counts[0].count_cust_upd if counts else 0) == runs


items = st.sampled_from(["X", "Y", "Z", ""])
groups = st.sampled_from(["G1", "G2", "G3", ""])
factors = st.sampled_from(["0", "1", "2", " 6", "x", "", "1.5", "+3", "1,5"])


def price_group_model(rows, stored):
    first_seen = {}
    for pos, (_, group, _) in enumerate(rows):
        first_seen.setdefault(group, pos)
    out = {}
    for item in stored:
        seen = {g for i, g, _ in rows if i == item}
        if item and seen:
            out[item] = max(seen, key=lambda g: first_seen[g])
    return out


def number(text):
    """Sign, digits and an optional fraction, outer spaces ignored."""
    import re
    return Decimal(text.strip()) if re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]+)?\s*", text) \
        else None


def conversion_model(rows, stored_inqt):
    out = {}
    for item in {i for i, _, _ in rows if i}:
        mine = [number(m) for i, _, m in rows if i == item]
        if f"{item}:INQT" in stored_inqt:
            if mine[-1] is not None:
                out[f"{item}:INQT"] = ("update", mine[-1])
        else:
            big = [m for m in mine if m is not None and m > 1]
            if big:
                out[f"{item}:INQT"] = ("insert", big[-1])
    return out
