"""Repairs of dimension attributes on a hand-worked example invented for the test."""

from meterlake.operators import conform
from meterlake.schemas import DIM_CUSTOMER, DIM_METER
from tests.fixture import D, golden


def test_repairs_and_a_second_run(spark):
    d = golden(spark)
    customers = d.customers.unionByName(spark.createDataFrame([
        ("C3", "x", " residential", None, "NORTHTOWN ", None), ("C4", "x", "Retail", 99, "Southtown", None),
        ("C5", "x", "Industrial", 77, " ", None), ("C6", "x", "Industrial", None, None, None),
        ("C7", "x", "Commercial", 3, "southtown", None), ("C8", "x", "Commercial", 99, "Nowhere", None)], DIM_CUSTOMER))
    meters = d.meters.unionByName(spark.createDataFrame([("MTR6", "C3", "HEAT", D(2021, 1, 1), "active ", 1)], DIM_METER))
    proposed = conform.proposals(d.regions, customers, meters)
    found = conform.repairs(proposed)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("dim_customer", "C3", "customer_type", " residential", "Residential"), ("dim_customer", "C3", "region_id", None, "1"),
        ("dim_customer", "C4", "customer_type", "Retail", None), ("dim_customer", "C4", "region_id", "99", "2"),  # a tie of 2 and 3
        ("dim_customer", "C5", "region_id", "77", None), ("dim_customer", "C6", "region_id", None, None),
        ("dim_customer", "C8", "region_id", "99", None),
        ("dim_meter", "MTR6", "meter_type", "HEAT", "Heat"), ("dim_meter", "MTR6", "status", "active ", "Active")], key=str)
    tables = conform.conformed(proposed)
    assert tables["dim_customer"].schema.names == customers.columns and tables["dim_customer"].count() == customers.count()
    kept = {r.customer_id: (r.customer_type, r.region_id) for r in tables["dim_customer"].collect()}
    assert kept["C3"] == ("Residential", 1) and kept["C4"] == ("Retail", 2) and kept["C5"] == ("Industrial", 77)
    again = conform.repairs(conform.proposals(d.regions, tables["dim_customer"], tables["dim_meter"]))
    assert again.where("new_value IS NOT NULL").count() == 0
