import duckdb
import pandas as pd
import pytest

from wakeline.plans import profiling, refine


CASES = [
    (profiling.dataset_totals, profiling.DATASET_TOTALS_SQL, []),
    (profiling.daily_vessels_exact, profiling.DAILY_VESSELS_EXACT_SQL, ["event_date"]),
    (profiling.days_active, profiling.DAYS_ACTIVE_SQL, ["mmsi"]),
    (profiling.duplicate_summary, profiling.DUPLICATE_SUMMARY_SQL, []),
    (profiling.static_attribute_counts, profiling.STATIC_ATTRIBUTE_COUNTS_SQL, ["mmsi"]),
    (refine.reject_reason_counts, refine.REJECT_REASON_COUNTS_SQL, ["reason"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES)
def test_job_matches_reference_sql(spark, small, job, sql, keys):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW ais_positions AS SELECT * FROM read_parquet('{small}/ais_positions.parquet')")
    expected = con.execute(sql).df()
    got = job(spark, small).toPandas()
    cols = list(expected.columns)
    got = got[cols]
    if keys:
        expected = expected.sort_values(keys, na_position="first").reset_index(drop=True)
        got = got.sort_values(keys, na_position="first").reset_index(drop=True)
    for c in cols:
        if "date" in c:
            expected[c] = pd.to_datetime(expected[c]).dt.date
            got[c] = pd.to_datetime(got[c]).dt.date
    assert len(got) == len(expected)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False)
