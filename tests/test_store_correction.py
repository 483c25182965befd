"""The stored trip table after a rebuild, on trips made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tripline.plans.backfill import REBUILT, corrected_store
from tripline.sources.tables import TRIP_STORE_SCHEMA

WRITTEN = dt.datetime(2026, 1, 1)


def stored(row_id, vin, start, end, **more):
    row = {f.name: None for f in TRIP_STORE_SCHEMA.fields}
    return {**row, "id": row_id, "vin": vin, "start_obd_timestamp": start, "end_obd_timestamp": end, "mileage": 1.0, "deleted": False,
            "start_lng": "1", "start_lat": "1", "end_lng": "1", "end_lat": "1", "start_address": "A", "end_address": "B",
            "create_time": WRITTEN, "update_time": WRITTEN, **more}


def test_stored_trips_are_corrected(spark):
    rebuilt = spark.createDataFrame(
        [("V", s, "1", "1", e, "2", "2", 9.0, 50.0, 0, e - s, 1, 0) for s, e in ((100, 200), (300, 400), (500, 600))],
        "vin string, start_obd_timestamp bigint, start_lng string, start_lat string, end_obd_timestamp bigint, end_lng string, end_lat string, "
        "mileage double, max_speed double, delay_time bigint, run_time bigint, packets bigint, late_packets bigint",
    )
    fleet = spark.createDataFrame([("V", 7, 1, 0)], "vin string, truck_id bigint, company_id bigint, team_id bigint")
    rows = [
        stored(1, "V", 100, 120), stored(2, "V", 100, 130, deleted=True),  # the same trip, stored twice
        stored(3, "V", 150, 160), stored(4, "V", 400, 450), stored(5, "V", 50, 700),  # inside, touching, around
        stored(6, "V", 201, 299), stored(7, "V", 10, 99), stored(8, "V", 601, 700),  # between, before, after
        stored(9, "v", 150, 160), stored(10, None, 150, 160), stored(11, "V", 150, None),
    ]
    once = corrected_store(spark.createDataFrame(rows, TRIP_STORE_SCHEMA), rebuilt, fleet, F.current_timestamp()).cache()
    got = {r["id"]: r for r in once.where("id is not null").collect()}
    assert {n: r["action"] for n, r in got.items()} == {
        1: "replaced", 2: "replaced", 3: "deleted", 4: "deleted", 5: "deleted", 6: "kept", 7: "kept", 8: "kept", 9: "kept", 10: "kept", 11: "kept"}
    assert [(got[n]["mileage"], got[n]["stop_obd_timestamp"], got[n]["deleted"]) for n in (1, 2)] == [(9.0, 300, False), (9.0, 300, True)]
    assert (got[1]["start_address"], got[1]["end_address"]) == ("A", "")
    assert got[3]["deleted"] and got[3]["mileage"] == 1.0 and got[6]["update_time"] == WRITTEN < got[3]["update_time"]
    new = once.where("action = 'inserted'").orderBy("start_obd_timestamp").collect()
    assert [(r["start_obd_timestamp"], r["stop_time"], r["truck_id"], r["team_id"]) for r in new] == [(300, 100, 7, None), (500, None, 7, None)]

    again = corrected_store(once.drop("action"), rebuilt, fleet, F.current_timestamp())
    values = ["id", "vin", "start_obd_timestamp", *REBUILT, "deleted"]
    assert again.select(values).exceptAll(once.select(values)).count() == 0 == again.where("action = 'inserted'").count()
