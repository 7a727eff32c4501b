"""Packing and unpacking of observation texts, on small rows built here."""

import datetime as dt

from sparkcare.operators.aggregates import top_per_key
from sparkcare.operators.obs import pack_obs, unpack_obs

OBS_SCHEMA = ("obs_id long, person_id long, encounter_id long, concept_id int, obs_datetime timestamp_ntz, "
              "value_coded int, value_numeric double, value_datetime timestamp_ntz, value_text string, "
              "value_drug int, value_modifier string, date_created timestamp_ntz, voided int")
ENC_SCHEMA = ("encounter_id long, patient_id long, encounter_datetime timestamp_ntz, encounter_type int, "
              "location_id int, voided int")


def test_unpack_keeps_repeats_and_odd_values(spark):
    # Made-up packed lab texts with comment values that hold the delimiters.
    rows = [
        (1, "!!5497=350!! ## !!730=22.5!! ## !!856=0!!"),
        (2, "!!5497=350.0!! ## !!5497=abc!!"),
        (3, "!!856=a = b !! c!! ## !!730=line\nbreak ## x!!"),
        (4, "!!5497=12"),
        (5, ""),
        (6, None),
        (7, "!!x=1!! ## !!noequals!! ## !!856=!!"),
    ]
    df = spark.createDataFrame(rows, "person_id long, obs string")
    out = unpack_obs(df, "obs", keep=["person_id"]).orderBy("person_id", "position").collect()
    got = [(r["person_id"], r["position"], r["concept_id"], r["value"], r["value_number"]) for r in out]
    assert got == [
        (1, 1, 5497, "350", 350.0), (1, 2, 730, "22.5", 22.5), (1, 3, 856, "0", 0.0),
        (2, 1, 5497, "350.0", 350.0), (2, 2, 5497, "abc", None),
        (3, 1, 856, "a = b !! c", None), (3, 2, 730, "line\nbreak ## x", None),
        (4, 1, 5497, "12", 12.0),
        (7, 3, 856, "", None),
    ]


def test_pack_orders_entries_and_round_trips(spark):
    t = dt.datetime(2024, 3, 1, 9, 30)
    obs = [
        (10, 1, 100, 5089, t, None, 60.0, None, None, None, None, t, 0),
        (11, 1, 100, 1040, t, 703, None, None, None, None, None, t, 0),
        (12, 1, 100, 1040, t, None, None, None, "note with = and !", None, None, dt.datetime(2024, 3, 2), 0),
        (13, 1, 100, 5096, t, None, None, dt.datetime(2024, 4, 1), None, None, None, t, 0),
        (14, 1, 100, 5089, t, None, 61.5, None, None, None, None, t, 1),
        (15, 1, None, 5089, t, None, 70.0, None, None, None, None, t, 0),
        (16, 1, 101, 5089, t, None, None, None, None, None, None, t, 0),
    ]
    enc = [(100, 1, t, 2, 7, 0), (101, 1, t, 2, 7, 0), (102, 1, t, 2, 7, 0)]
    packed = pack_obs(spark.createDataFrame(obs, OBS_SCHEMA), spark.createDataFrame(enc, ENC_SCHEMA))
    rows = {r["encounter_id"]: r for r in packed.collect()}
    assert set(rows) == {100, 101}
    assert rows[100]["obs"] == ("!!1040=note with = and !!! ## !!1040=703!! ## !!5089=60!! ## "
                                "!!5096=2024-04-01 00:00:00!!")
    assert rows[100]["max_date_created"] == dt.datetime(2024, 3, 2)
    assert rows[101]["obs"] == "!!5089=!!"
    back = unpack_obs(packed.filter("encounter_id = 100"), "obs", keep=["encounter_id"]).collect()
    assert sorted((r["concept_id"], r["value"]) for r in back) == [
        (1040, "703"), (1040, "note with = and !"), (5089, "60"), (5096, "2024-04-01 00:00:00")]


def test_top_per_key_is_order_independent(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 3, "z"), (2, 1, "q"), (2, None, "r")]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    a = sorted(tuple(r) for r in top_per_key(df, "k", ["o"]).collect())
    b = sorted(tuple(r) for r in top_per_key(df.orderBy("v", ascending=False).repartition(3), "k", ["o"]).collect())
    assert a == b == [(1, 5, "b"), (2, 1, "q")]
