"""Physical plans keep the properties that matter at scale: pruned scans, pushed filters,
partial aggregation, top-k without a full sort and map-only scoring."""

import re

from vigil.plans import profiles, scoring


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan):
    return [re.sub(r"#\d+L?", "", cols) for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", plan)]


def test_top_k_prunes_the_scan_and_skips_the_full_sort(spark, sf001):
    plan = plan_text(profiles.top_attack_types_by_casualties(spark, sf001))
    assert read_schemas(plan) == ["nkill,nwound,attacktype1_txt"]
    assert "PushedFilters: [IsNotNull(attacktype1_txt)]" in plan
    assert "TakeOrderedAndProject" in plan and "partial_sum" in plan


def test_profiles_never_read_the_free_text(spark, sf001):
    for job in (profiles.casualty_box_by_attack, profiles.country_attack_crosstab, profiles.training_profile_report):
        assert all("summary" not in cols for cols in read_schemas(plan_text(job(spark, sf001))))


def test_scoring_is_map_only_with_broadcast_lookups(spark, sf001):
    plan = plan_text(scoring.predict_feed_probabilities(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 7
    scan = [cols for cols in read_schemas(plan) if "incident_id" in cols]
    assert scan and "received_at" not in scan[0] and "batch_file" not in scan[0]
