"""Scoring typed request records end to end with the stored bundle."""

from vigil import spec
from vigil.operators.requests import score_requests
from vigil.sources.bundle import bundle_from_tables
from vigil.sources.records import records_source

# A made-up form submission whose place and category values the stored
# vocabularies have never seen, so every categorical slot is unseen.
SAMPLE = {
    "iyear": 2019, "imonth": 7, "iday": 23,
    "country_txt": "Norvalia", "region_txt": "Far Isles", "provstate": "Upper Quay", "city": "Tarnmouth",
    "targtype1_txt": "Lighthouse", "natlty1_txt": "Norvalian", "weaptype1_txt": "Paint",
    "nkill": 1, "nkillus": 0, "nkillter": 0, "nwound": 4, "nwoundus": 2, "nwoundte": 0,
}


def test_sample_scores_and_bad_variants_are_rejected(spark, sf001):
    bundle = bundle_from_tables(spark, sf001)
    records = [dict(SAMPLE, request_id=1),
               dict({k: v for k, v in SAMPLE.items() if k != "city"}, request_id=2),
               dict(SAMPLE, request_id=3, provstate=""),
               dict(SAMPLE, request_id=4, nkill="2.5"),
               dict(SAMPLE, request_id=5, iyear="abc")]
    scored, rejected = score_requests(records_source(spark, records), bundle)
    rows = scored.collect()
    assert [r["request_id"] for r in rows] == [1]
    assert rows[0]["predicted_label"] in bundle.labels and abs(sum(rows[0]["probabilities"]) - 1) < 1e-12
    indexed = {c: rows[0][f"{c}_index"] for c in spec.CATEGORICALS}
    unseen = {c for c in spec.CATEGORICALS if indexed[c] == bundle.vocab_sizes[c]}
    assert unseen == set(spec.CATEGORICALS)
    errors = {r["request_id"]: r["errors"] for r in rejected.collect()}
    assert errors == {2: ["city:missing"], 3: ["provstate:missing"], 4: ["nkill:not_integer"],
                      5: ["iyear:not_integer"]}
