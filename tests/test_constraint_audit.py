"""The constraint audit on the hand-worked example, with one violation of each kind added."""

from dataclasses import replace

from pyspark.sql import functions as F

from meterlake.operators.checks import constraint_audit
from tests.fixture import golden


def test_each_violation_is_counted_by_its_rule(spark):
    d = golden(spark)
    assert not any(r.violations for r in constraint_audit(d.tables()).collect())
    one = d.meters.where("meter_id = 'MTR1'")
    meters = d.meters.unionByName(one).unionByName(one.withColumns({
        "meter_id": F.lit("M" * 21), "customer_id": F.lit("C9"), "status": F.lit("Gone"), "expected_readings_per_day": F.lit(0),
        "meter_type": F.lit(None).cast("string")}))
    events = d.events.withColumn("description", F.repeat(F.lit("long "), 1000))
    found = {r.constraint_name: r.violations for r in constraint_audit(replace(d, meters=meters, events_table=events).tables()).collect()}
    wanted = {"dim_meter_meter_id_primary_key": 1, "dim_meter_meter_id_length": 1, "dim_meter_customer_id_references_dim_customer": 1,
              "dim_meter_status_allowed": 1, "dim_meter_expected_readings_positive": 1, "dim_meter_meter_type_not_null": 1}
    assert {name: n for name, n in found.items() if n and name.startswith("dim_meter")} == wanted
    assert not any("description" in name and "length" in name for name in found)
