"""Next admissions and recall thresholds on small made-up stays with known answers."""

from datetime import datetime

from wardstat.operators import followup

DAY = {n: datetime(2020, 1, n) for n in range(1, 32)}


def test_next_admission_skips_the_stay_itself_and_overlapping_ones(spark):
    stays = spark.createDataFrame([
        (7, 1, DAY[1], DAY[5]),    # next is 3: 2 starts before this discharge
        (7, 2, DAY[3], DAY[4]),    # next is 3, the lower id of two on the same day
        (7, 4, DAY[5], DAY[6]),
        (7, 3, DAY[5], DAY[5]),    # a stay of no days is not its own next one
        (7, 5, DAY[9], None),      # no discharge time: no row
        (8, 6, DAY[9], DAY[10]),
    ], "patient_nbr long, encounter_id long, admitted_at timestamp_ntz, discharged_at timestamp_ntz")
    got = {r["encounter_id"]: (r["next_encounter_id"], r["next_admitted_at"])
           for r in followup.next_admissions(stays).collect()}
    assert got == {1: (3, DAY[5]), 2: (3, DAY[5]), 3: (4, DAY[5]), 4: (5, DAY[9]), 6: (None, None)}


def test_recall_threshold_is_the_highest_that_reaches_the_share(spark):
    rows = [("a", 1, s / 10) for s in range(1, 11)] + [("a", 0, 0.99), ("b", 0, 0.5)]
    scored = spark.createDataFrame(rows, "model string, label int, score double")
    assert [tuple(r) for r in followup.recall_thresholds(scored, 70).collect()] == [("a", 0.4)]
    assert [tuple(r) for r in followup.recall_thresholds(scored, 71).collect()] == [("a", 0.3)]
