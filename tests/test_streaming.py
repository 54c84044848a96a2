"""Stream jobs over register captures that the test writes as arriving files."""

from __future__ import annotations

import datetime as dt
import os

from rolespan.plans.roster import latest_register
from rolespan.streaming import register_stream as RS
from tests.helpers import spark_rows

T0 = dt.datetime(2025, 1, 1, 8, 0)


def _rows():
    # Made-up captures: a name updated later, a late older capture arriving
    # last, an exact repeat, a conflict at the latest time, a bad date.
    h = dt.timedelta(hours=1)
    return [
        [("Berg, Ilka", "Blue", "Nord (NO)", "1.1.1990", None, "W", "1.1.1990", T0)],
        [
            ("Berg, Ilka", "Green", "Nord (NO)", "1.1.1990", "31.12.1999", "W", "1.1.1990", T0 + h),
            ("Falk, Oren", "Blue", "Süd (SU)", "9.12.2020", None, "M", "31.02.2021", T0),
        ],
        [
            ("Falk, Oren", "Blue", "Süd (SU)", "9.12.2020", None, "M", "31.02.2021", T0),
            ("Gisel, Yara", "Red", "West (WE)", "7.12.2022", None, "W", "1.1.2023", T0 + h),
            ("Gisel, Yara", "Blue", "West (WE)", "7.12.2022", None, "W", "1.1.2023", T0 + h),
        ],
        [("Berg, Ilka", "Red", "Nord (NO)", "1.1.1990", None, "W", "1.1.1990", T0 - h)],
    ]


DDL = (
    "name string, party string, canton string, elected string, retired string, sex string, "
    "first_day string, recorded_at timestamp_ntz"
)


def _land(spark, src, batches):
    # Each arrival becomes one more file in the source folder.
    for b in batches:
        spark.createDataFrame(b, DDL).coalesce(1).write.mode("append").parquet(src)


def test_latest_state_survives_restart(spark, scratch):
    src, state = (os.path.join(scratch, d) for d in ("src", "state"))
    batches = _rows()
    _land(spark, src, batches[:2])
    RS.run_register_state(spark, src, state, files_per_batch=1)
    _land(spark, src, batches[2:])
    RS.run_register_state(spark, src, state, files_per_batch=1)
    # Running again with nothing new changes nothing.
    RS.run_register_state(spark, src, state, files_per_batch=1)
    got = sorted(spark_rows(RS.current_register(spark, state)), key=str)
    everything = spark.createDataFrame([r for b in batches for r in b], DDL)
    want = sorted(spark_rows(latest_register(everything)), key=str)
    assert got == want
    by_name = {r[0]: r for r in got}
    assert by_name["Berg, Ilka"][1] == "Green"  # the late older capture lost
    assert by_name["Gisel, Yara"][-1] is True  # conflict at the latest time
    seats = {r["party"]: r["open_seats"] for r in RS.open_seats_by_party(RS.current_register(spark, state)).collect()}
    assert seats == {"Blue": 1}


def test_a_batch_run_again_changes_nothing(spark, scratch):
    src, state = (os.path.join(scratch, d) for d in ("src", "state"))
    _land(spark, src, _rows())
    RS.run_register_state(spark, src, state, files_per_batch=2)
    want = sorted(spark_rows(RS.current_register(spark, state)), key=str)
    # As after a stop before the last batch was marked as finished: its files are taken again.
    last = max((f for f in os.listdir(f"{state}/commits") if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{state}/commits/{name}")
    RS.run_register_state(spark, src, state, files_per_batch=2)
    assert os.path.exists(f"{state}/commits/{last}")
    assert sorted(spark_rows(RS.current_register(spark, state)), key=str) == want
    assert len(want) == 3  # one current row per name


def test_bad_dates_quarantined_once(spark, scratch):
    src, q, clean, ckpt = (os.path.join(scratch, d) for d in ("src", "q", "clean", "ckpt"))
    batches = _rows()
    _land(spark, src, batches)
    RS.run_bad_dates(spark, src, q, clean, ckpt, files_per_batch=1)
    RS.run_bad_dates(spark, src, q, clean, ckpt, files_per_batch=1)
    bad = RS.read_outputs(spark, q, RS.QUARANTINE_SCHEMA).collect()
    assert sorted((r["name"], r["column_name"], r["value"]) for r in bad) == [
        ("Falk, Oren", "first_day", "31.02.2021"),
        ("Falk, Oren", "first_day", "31.02.2021"),
    ]
    clean_rows = spark.read.parquet(clean).count()
    assert clean_rows == sum(len(b) for b in batches) - 2


def test_empty_state_reads_empty(spark, scratch):
    assert RS.current_register(spark, os.path.join(scratch, "none")).count() == 0
