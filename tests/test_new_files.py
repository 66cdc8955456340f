"""A job that runs again in one session sees files that another program has added in between."""

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import TABLES, assert_rows_match
from vigil.plans import profiles, scoring


@pytest.mark.parametrize("job, table", [
    (profiles.casualty_box_by_attack, "incident_reports"),
    (profiles.approx_casualty_density_by_weapon, "incident_reports"),
    (profiles.casualty_outlier_rows, "incident_reports"),
    (scoring.class_probability_histogram, "incident_feed"),
    (scoring.score_request_table, "score_requests"),
])
def test_second_run_sees_new_files(spark, odd, tmp_path, job, table):
    for name in set(TABLES) - {table}:
        os.symlink(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    folder = tmp_path / f"{table}.parquet"
    folder.mkdir()
    rows = pq.read_table(f"{odd}/{table}.parquet")
    third = rows.num_rows // 3
    pq.write_table(rows.slice(0, third), folder / "a.parquet")
    job(spark, str(tmp_path)).collect()
    pq.write_table(rows.slice(third), folder / "b.parquet")
    assert_rows_match(job(spark, str(tmp_path)).collect(), job(spark, odd).collect())
