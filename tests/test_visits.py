"""Visits, and lag percentiles, against plain Python over small rows."""

import math
import random
from beaconlake.plans.traffic_jobs import lag_percentiles

T0 = 1704153600000
EVENTS = "evt string, app string, uid string, ts bigint, url string"


def test_percentiles_over_many_bins(spark):
    random.seed(7)
    lags = {"a": [int(random.lognormvariate(10, 5)) - 9000 for _ in range(3000)], None: [5], "": [-7, 5001, 5000]}
    df = spark.createDataFrame([(app, lag) for app, of_app in lags.items() for lag in of_app], "app string, lag bigint")
    got = {r.app: tuple(r)[1:] for r in lag_percentiles(df).collect()}
    for app, of_app in lags.items():
        of_app.sort()
        picks = [of_app[math.ceil(len(of_app) * p / 100) - 1] for p in (50, 95, 99)]
        assert got[app] == (len(of_app), *picks, sum(lag > 5000 for lag in of_app))
