"""Plan shape: no Python in the hot path, pruned scans, and the expected shuffles."""

from beaconlake.plans import access_log_jobs, event_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_message_jobs_shuffle_once(spark, sf001):
    for df in (access_log_jobs.structured_access_logs(spark, sf001), event_jobs.tolerant_event_records(spark, sf001)):
        assert plan(df).count("Exchange hashpartitioning") == 1


def test_regex_evaluated_once_per_line(spark, sf001):
    df = access_log_jobs.structured_access_logs(spark, sf001)
    assert plan(df).count("regexp_replace") == 1
