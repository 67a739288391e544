"""Rules given as data, on small made-up tables."""

from __future__ import annotations

from mdsync.operators.rules import rule_violations

from tests.build import masters, table


def test_new_rules_need_no_code(spark):
    customers = table(spark, "customer_master", [
        {"name": "c1", "customer_name": "Ann", "shipping_methods": ["m", "x", "x", "", None]},
        {"name": "c2", "customer_name": "Ann", "shipping_methods": []}, {"name": "c3", "customer_name": "", "shipping_methods": None},
        {"name": "c4", "customer_name": None, "disabled": True}])
    stored = masters(spark, {"doctype": "shipping_type", "name": "m"}, {"doctype": "shipping_type", "name": "M", "title": "t"})
    rules = [("link", "customer_master", "shipping_methods", "shipping_type"), ("unique", "customer_master", "customer_name", None),
             ("required", "customer_master", "customer_name", None), ("required", "customer_master", "shipping_methods", None),
             ("enum", "customer_master", "disabled", ("false",)), ("enum", "shipping_type", "name", ("m",))]
    found = {(r.kind, r.column_name, r.name, r.value) for r in rule_violations({"customer_master": customers}, stored, rules).collect()}
    assert found == {
        ("link", "shipping_methods", "c1", "x"), ("unique", "customer_name", "c1", "Ann"), ("unique", "customer_name", "c2", "Ann"),
        ("required", "customer_name", "c3", ""), ("required", "customer_name", "c4", ""), ("required", "shipping_methods", "c1", ""),
        ("enum", "disabled", "c4", "true"), ("enum", "name", "M", "M")}
    assert rule_violations({}, stored, []).collect() == []
