"""Expected SQL (DuckDB dialect) stating what each query returns.

The tables are registered as views under their own names.  Shared pieces,
such as the cleaning and the scoring with a stored bundle, are written once
as common table expressions and spliced into each query's text.
"""

from __future__ import annotations

CATEGORICALS = ["country_txt", "region_txt", "provstate", "city", "targtype1_txt", "natlty1_txt", "weaptype1_txt"]
MEASURES = ["nkill", "nkillus", "nkillter", "nwound", "nwoundus", "nwoundte"]
DATES = ["iyear", "imonth", "iday"]
SLOTS = DATES + MEASURES + CATEGORICALS
RAW_NUMBER = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _clean_select(table: str, extra: list[str]) -> str:
    cats = ",\n  ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in CATEGORICALS)
    measures = ",\n  ".join(
        f"CASE WHEN regexp_full_match({c}, '[0-9.]+') THEN coalesce(TRY_CAST({c} AS DOUBLE), 0.0) ELSE 0.0 END AS {c}"
        if c in ("nkill", "nwound") else f"CASE WHEN {c} IS NULL OR {c} < 0 THEN 0.0 ELSE {c} END AS {c}"
        for c in MEASURES)
    more = "".join(f",\n  {e}" for e in extra)
    return (f"SELECT incident_id, iyear, imonth, iday,\n  {cats},\n  {measures},\n  attacktype1_txt{more}\n"
            f"FROM {table} WHERE attacktype1_txt IS NOT NULL")


# Clean labeled export: NULL text to 'Unknown', measures to non-negative doubles.
CLEAN_REPORTS = _clean_select("incident_reports", ["coalesce(dbsource, 'Unknown') AS dbsource",
                                                   "coalesce(summary, 'Unknown') AS summary"])
# Clean labeled feed.
CLEAN_FEED = _clean_select("incident_feed", ["received_at", "coalesce(batch_file, 'Unknown') AS batch_file"])


def _raw(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{RAW_NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


# Raw feed with measures read as numbers (text that is not a number is NULL).
RAW_FEED = ("SELECT attacktype1_txt, region_txt, " + _raw("nkill") + " AS nkill, CAST(nkillus AS DOUBLE) AS nkillus, "
            "CAST(nkillter AS DOUBLE) AS nkillter, " + _raw("nwound") + " AS nwound, CAST(nwoundus AS DOUBLE) AS nwoundus, "
            "CAST(nwoundte AS DOUBLE) AS nwoundte FROM incident_feed")

BUCKET = "(('0x' || substr(md5('42:' || CAST(incident_id AS VARCHAR)), 1, 8))::BIGINT % 100)::INTEGER"


def _indexed(source: str, vocab: str = "model_vocab") -> str:
    """Rows of ``source`` with the seven ``<col>_index`` columns from ``vocab`` (unseen to its size)."""
    joins = "\n".join(
        f"LEFT JOIN (SELECT value AS v{i}, idx AS i{i} FROM {vocab} WHERE feature = '{c}') j{i} ON s.{c} = j{i}.v{i}"
        for i, c in enumerate(CATEGORICALS))
    idx = ",\n  ".join(
        f"coalesce(j{i}.i{i}, (SELECT count(*) FROM {vocab} WHERE feature = '{c}'))::INTEGER AS {c}_index"
        for i, c in enumerate(CATEGORICALS))
    return f"SELECT s.*,\n  {idx}\nFROM ({source}) s\n{joins}"


def _slot_list(prefix: str = "") -> list[str]:
    return [f"{prefix}{c}" for c in DATES + MEASURES] + [f"{prefix}{c}_index" for c in CATEGORICALS]


def _scored(source: str) -> str:
    """Rows of ``source`` (with slot columns) scored with the stored bundle; one row per input row."""
    slots = _slot_list()
    scaled = ",\n  ".join(
        f"CASE WHEN (SELECT std FROM model_scaler WHERE slot = {i}) = 0 THEN 0.0 "
        f"ELSE {c} / (SELECT std FROM model_scaler WHERE slot = {i}) END AS x{i}" for i, c in enumerate(slots))
    dot = " + ".join(f"m.coefs[{i + 1}] * r.x{i}" for i in range(len(slots)))
    return f"""
rows AS (SELECT row_number() OVER () AS rid, e.*, {scaled} FROM ({_indexed(source)}) e),
margins AS (SELECT r.rid, m.class_idx, m.attack_label, m.intercept + {dot} AS margin
            FROM rows r CROSS JOIN model_coefs m),
soft AS (SELECT *, exp(margin - max(margin) OVER (PARTITION BY rid)) AS ex,
                max(margin) OVER (PARTITION BY rid) AS top FROM margins),
probs AS (SELECT rid, class_idx, attack_label, margin, top, ex / sum(ex) OVER (PARTITION BY rid) AS p FROM soft),
picked AS (SELECT rid, min(class_idx) FILTER (WHERE margin = top) AS prediction,
                  list(p ORDER BY class_idx) AS probabilities FROM probs GROUP BY rid),
scored AS (SELECT r.*, k.prediction, c.attack_label AS predicted_label, k.probabilities,
                  k.probabilities[k.prediction + 1] AS probability
           FROM rows r JOIN picked k USING (rid) JOIN model_coefs c ON c.class_idx = k.prediction)"""


DATED_FEED = f"SELECT * FROM ({CLEAN_FEED}) WHERE iyear IS NOT NULL AND imonth IS NOT NULL AND iday IS NOT NULL"
DATED_REPORTS = f"SELECT * FROM ({CLEAN_REPORTS}) WHERE iyear IS NOT NULL AND imonth IS NOT NULL AND iday IS NOT NULL"
SCORED_FEED = _scored(DATED_FEED)
HOLDOUT = f"SELECT * FROM ({DATED_REPORTS}) WHERE {BUCKET} >= 80"
SCORED_HOLDOUT = _scored(HOLDOUT)

LOAD_INCIDENT_EXPORT = ("SELECT incident_id, iyear, imonth, iday, " + ", ".join(CATEGORICALS) + ", "
                        + ", ".join(MEASURES) + ", attacktype1_txt FROM incident_reports")
DROP_UNLABELED_INCIDENTS = "SELECT incident_id, attacktype1_txt FROM incident_reports WHERE attacktype1_txt IS NOT NULL"
FILL_UNKNOWN_TEXT = f"SELECT incident_id, {', '.join(CATEGORICALS)} FROM ({CLEAN_REPORTS})"
SANITIZE_MEASURES = f"SELECT incident_id, {', '.join(MEASURES)} FROM ({CLEAN_REPORTS})"
TOTAL_CASUALTIES = f"SELECT incident_id, attacktype1_txt, nkill + nwound AS total_casualties FROM ({CLEAN_REPORTS})"
CLEAN_TRAINING_INCIDENTS = f"SELECT * FROM ({CLEAN_REPORTS})"

INCIDENTS_BY_YEAR = (f"SELECT iyear, count(*)::BIGINT AS n FROM ({CLEAN_REPORTS}) WHERE iyear IS NOT NULL "
                     "GROUP BY iyear ORDER BY iyear")
INCIDENTS_BY_MONTH = (f"SELECT imonth, count(*)::BIGINT AS n FROM ({CLEAN_REPORTS}) WHERE imonth IS NOT NULL "
                      "GROUP BY imonth ORDER BY imonth")
# Percentages rounded half up in exact integer arithmetic.
ATTACK_TYPE_SHARE = f"""
WITH g AS (SELECT attacktype1_txt, count(*)::BIGINT AS n FROM ({CLEAN_REPORTS}) GROUP BY attacktype1_txt),
t AS (SELECT sum(n)::BIGINT AS total FROM g)
SELECT attacktype1_txt, n, ((2000 * n + total) // (2 * total)) / 10.0 AS pct FROM g, t
ORDER BY n DESC, attacktype1_txt"""
COUNTRY_ATTACK_CROSSTAB = f"""
WITH c AS ({CLEAN_REPORTS}),
g AS (SELECT country_txt, attacktype1_txt, count(*)::BIGINT AS n FROM c GROUP BY ALL)
SELECT k.country_txt, t.attacktype1_txt, coalesce(g.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT country_txt FROM c) k CROSS JOIN (SELECT DISTINCT attacktype1_txt FROM c) t
LEFT JOIN g ON g.country_txt = k.country_txt AND g.attacktype1_txt = t.attacktype1_txt"""
CASUALTIES_BY_REGION = (f"SELECT region_txt, sum(nkill) AS nkill, sum(nwound) AS nwound FROM ({CLEAN_REPORTS}) "
                        "GROUP BY region_txt ORDER BY nkill DESC, region_txt")


def _top(source: str, key: str, value: str = "count(*)::BIGINT", name: str = "n") -> str:
    return (f"SELECT {key}, {value} AS {name} FROM ({source}) GROUP BY {key} "
            f"ORDER BY {name} DESC, {key} ASC NULLS LAST LIMIT 10")


TOP_COUNTRIES = _top(CLEAN_REPORTS, "country_txt")
TOP_WEAPONS = _top(CLEAN_REPORTS, "weaptype1_txt")
TOP_ATTACK_TYPES_BY_CASUALTIES = _top(CLEAN_REPORTS, "attacktype1_txt", "sum(nkill + nwound)", "total_casualties")
TOP_ATTACK_TYPES_RAW = _top("SELECT * FROM incident_feed", "attacktype1_txt")


def _box(values: str, key: str) -> str:
    return f"""
WITH v AS ({values}),
q AS (SELECT k, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY k),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.k AS {key}, f.n, f.q1, f.median, f.q3,
       min(v.x) FILTER (WHERE v.x >= f.lo) AS whisker_lo, max(v.x) FILTER (WHERE v.x <= f.hi) AS whisker_hi,
       count(*) FILTER (WHERE v.x < f.lo OR v.x > f.hi)::BIGINT AS n_outliers
FROM f JOIN v ON v.k = f.k GROUP BY f.k, f.n, f.q1, f.median, f.q3"""


CASUALTY_BOX_BY_ATTACK = _box(f"SELECT attacktype1_txt AS k, nkill + nwound AS x FROM ({CLEAN_REPORTS})", "attacktype1_txt")
KILLED_BOX_BY_ATTACK = _box(f"SELECT attacktype1_txt AS k, nkill AS x FROM ({RAW_FEED}) "
                            "WHERE attacktype1_txt IS NOT NULL AND nkill IS NOT NULL", "attacktype1_txt")
WOUNDED_BOX_BY_ATTACK = _box(f"SELECT attacktype1_txt AS k, nwound AS x FROM ({RAW_FEED}) "
                             "WHERE attacktype1_txt IS NOT NULL AND nwound IS NOT NULL", "attacktype1_txt")
CASUALTY_OUTLIER_ROWS = f"""
WITH v AS (SELECT incident_id, attacktype1_txt AS k, nkill + nwound AS x FROM ({CLEAN_REPORTS})),
q AS (SELECT k, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY k),
f AS (SELECT k, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT v.incident_id, v.k AS attacktype1_txt, v.x AS total_casualties,
       CASE WHEN v.x < f.lo THEN 'low' ELSE 'high' END AS side
FROM v JOIN f ON v.k = f.k WHERE v.x < f.lo OR v.x > f.hi"""
CASUALTY_DENSITY_BY_WEAPON = f"""
WITH v AS (SELECT weaptype1_txt AS k, nkill + nwound AS x FROM ({CLEAN_REPORTS})),
s AS (SELECT k, count(*) AS n, stddev_samp(x) AS sd, min(x) AS mn, max(x) AS mx FROM v GROUP BY k),
h AS (SELECT k, n, mn, mx, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
b AS (SELECT k, n, h, mn - 2.0 * h AS lo, mx + 2.0 * h AS hi FROM h),
pts AS (SELECT k, n, h, p.point,
               CASE WHEN p.point = 99 THEN hi ELSE lo + p.point * ((hi - lo) / 99) END AS g
        FROM b CROSS JOIN range(100) AS p(point))
SELECT pts.k AS weaptype1_txt, pts.point::INTEGER AS point, pts.g,
       sum(exp(-0.5 * ((pts.g - v.x) / pts.h) * ((pts.g - v.x) / pts.h))) / (pts.n * pts.h * sqrt(2 * pi())) AS density,
       pts.h AS bandwidth
FROM pts JOIN v ON v.k = pts.k GROUP BY pts.k, pts.point, pts.g, pts.n, pts.h"""

REGION_ATTACK_COUNTS = "SELECT region_txt, attacktype1_txt, count(*)::BIGINT AS n FROM incident_feed GROUP BY ALL"
REGION_ATTACK_PIVOT = ("SELECT region_txt, attacktype1_txt, count(*)::BIGINT AS n FROM incident_feed "
                       "WHERE region_txt IS NOT NULL AND attacktype1_txt IS NOT NULL GROUP BY ALL")


def _correlations() -> str:
    parts = []
    for x in MEASURES:
        for y in MEASURES:
            r = "1.0" if x == y else f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 "
                f"AND regr_syy({y}, {x}) > 0 THEN {r} END AS r, regr_count({y}, {x})::BIGINT AS pairs FROM raw")
    return f"WITH raw AS ({RAW_FEED})\n" + "\nUNION ALL ".join(parts)


MEASURE_CORRELATIONS = _correlations()

FIT_CATEGORY_VOCABULARY = f"""
WITH c AS ({CLEAN_REPORTS}),
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {c} AS value FROM c" for c in CATEGORICALS + ['attacktype1_txt'])}),
g AS (SELECT feature, value, count(*)::BIGINT AS n FROM s GROUP BY ALL)
SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1)::INTEGER AS idx, n FROM g"""
ENCODE_CATEGORIES_WITH_UNKNOWN = (f"SELECT incident_id, {', '.join(c + '_index' for c in CATEGORICALS)} "
                                  f"FROM ({_indexed(CLEAN_FEED)})")
ASSEMBLE_FEATURE_SLOTS = (f"SELECT incident_id, [{', '.join(f'CAST({c} AS DOUBLE)' for c in _slot_list())}] AS features "
                          f"FROM ({_indexed(DATED_FEED)})")
FIT_FEATURE_SCALER = f"""
WITH c AS ({CLEAN_REPORTS}),
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {c} AS value FROM c" for c in CATEGORICALS)}),
g AS (SELECT feature, value, count(*) AS n FROM s GROUP BY ALL),
vocab AS (SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1)::INTEGER AS idx FROM g),
e AS ({_indexed(DATED_REPORTS, 'vocab')})
{' UNION ALL '.join(f"SELECT {i} AS slot, '{SLOTS[i]}' AS feature, stddev_samp(CAST({c} AS DOUBLE)) AS std FROM e"
                    for i, c in enumerate(_slot_list()))}"""
SCALE_FEATURE_SLOTS = (
    "SELECT incident_id, ["
    + ", ".join(f"CASE WHEN (SELECT std FROM model_scaler WHERE slot = {i}) = 0 THEN 0.0 ELSE "
                f"{c} / (SELECT std FROM model_scaler WHERE slot = {i}) END" for i, c in enumerate(_slot_list()))
    + f"] AS scaled FROM ({_indexed(DATED_FEED)})")
KEYED_TRAIN_TEST_SPLIT = f"SELECT incident_id, {BUCKET} AS bucket, {BUCKET} < 80 AS is_train FROM ({CLEAN_REPORTS})"

PREDICT_FEED_PROBABILITIES = (f"WITH {SCORED_FEED.strip()}\n"
                              "SELECT incident_id, prediction, predicted_label, probabilities FROM scored")
GIVEN_MODEL_HOLDOUT_ACCURACY = f"""WITH {SCORED_HOLDOUT.strip()}
SELECT count(*)::BIGINT AS test_rows, count(*) FILTER (WHERE predicted_label = attacktype1_txt)::BIGINT AS correct_rows,
       count(*) FILTER (WHERE predicted_label = attacktype1_txt) / count(*) AS accuracy FROM scored"""
HOLDOUT_CONFUSION_COUNTS = f"""WITH {SCORED_HOLDOUT.strip()}
SELECT attacktype1_txt AS actual_label, predicted_label, count(*)::BIGINT AS n FROM scored GROUP BY ALL"""
EXPORT_CORRECT_FEED_PREDICTIONS = f"""WITH {SCORED_FEED.strip()}
SELECT incident_id, predicted_label, probability, attacktype1_txt AS actual_label FROM scored
WHERE predicted_label = attacktype1_txt"""
CLASS_PROBABILITY_HISTOGRAM = f"""WITH {SCORED_FEED.strip()},
p AS (SELECT probabilities[2] AS v FROM scored),
b0 AS (SELECT min(v) AS mn, max(v) AS mx FROM p),
b AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM b0 WHERE mn IS NOT NULL),
s AS (SELECT lo, hi, (hi - lo) / 30 AS step FROM b),
r AS (SELECT p.v, s.lo, s.hi, s.step, least(greatest(CAST(floor((p.v - s.lo) / s.step) AS INTEGER), 0), 29) AS i0
      FROM p CROSS JOIN s),
e AS (SELECT *, CASE WHEN i0 >= 30 THEN hi ELSE lo + i0 * step END AS e0,
                CASE WHEN i0 + 1 >= 30 THEN hi ELSE lo + (i0 + 1) * step END AS e1 FROM r),
placed AS (SELECT CASE WHEN v < e0 THEN i0 - 1 WHEN i0 < 29 AND v >= e1 THEN i0 + 1 ELSE i0 END AS i FROM e),
counts AS (SELECT i, count(*) AS n FROM placed GROUP BY i),
grid AS (SELECT g.i, CASE WHEN g.i >= 30 THEN s.hi ELSE s.lo + g.i * s.step END AS lo,
                CASE WHEN g.i + 1 >= 30 THEN s.hi ELSE s.lo + (g.i + 1) * s.step END AS hi
         FROM s CROSS JOIN range(30) AS g(i))
SELECT (grid.i + 1)::INTEGER AS bin, grid.lo, grid.hi, coalesce(counts.n, 0)::BIGINT AS n
FROM grid LEFT JOIN counts ON counts.i = grid.i ORDER BY bin"""


def _request_errors() -> str:
    checks = []
    for c in SLOTS:
        missing = f"{c} IS NULL OR {c} = ''"
        if c in DATES + MEASURES:
            bad = f"NOT regexp_full_match(trim({c}), '[+-]?[0-9]+') OR TRY_CAST(trim({c}) AS INTEGER) IS NULL"
            checks.append(f"CASE WHEN {missing} THEN '{c}:missing' WHEN {bad} THEN '{c}:not_integer' END")
        else:
            checks.append(f"CASE WHEN {missing} THEN '{c}:missing' END")
    return "list_filter([" + ",\n    ".join(checks) + "], lambda e: e IS NOT NULL)"


CHECKED_REQUESTS = f"SELECT *, {_request_errors()} AS errors FROM (SELECT DISTINCT * FROM score_requests)"
VALIDATE_SCORE_REQUESTS = f"SELECT request_id, len(errors) = 0 AS valid, errors FROM ({CHECKED_REQUESTS})"
REQUEST_REJECTION_COUNTS = f"""
WITH f AS (SELECT request_id, unnest(errors) AS e FROM ({CHECKED_REQUESTS}))
SELECT split_part(e, ':', 1) AS field, split_part(e, ':', 2) AS reason, count(DISTINCT request_id)::BIGINT AS requests
FROM f GROUP BY ALL"""
VALID_REQUESTS = (
    "SELECT request_id, received_at, "
    + ", ".join(f"TRY_CAST(trim({c}) AS INTEGER) AS {c}" for c in DATES) + ", "
    + ", ".join(f"greatest(TRY_CAST(trim({c}) AS INTEGER), 0)::DOUBLE AS {c}" for c in MEASURES) + ", "
    + ", ".join(CATEGORICALS)
    + f" FROM ({CHECKED_REQUESTS}) WHERE len(errors) = 0")
# Valid requests with the attack type that was established last, where there is one.
LABELED_REQUESTS_SQL = f"""
SELECT request_id, {", ".join(SLOTS)}, attacktype1_txt
FROM ({VALID_REQUESTS}) JOIN (
  SELECT DISTINCT request_id, attacktype1_txt FROM request_outcomes
  QUALIFY rank() OVER (PARTITION BY request_id ORDER BY confirmed_at DESC) = 1) USING (request_id)
WHERE attacktype1_txt IS NOT NULL"""
UNSEEN_VALUE_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*)::BIGINT AS requests, "
    f"count(*) FILTER (WHERE {c} NOT IN (SELECT value FROM model_vocab WHERE feature = '{c}'))::BIGINT AS unseen "
    f"FROM ({VALID_REQUESTS})" for c in CATEGORICALS)
SCORE_REQUEST_TABLE = f"""WITH {_scored(VALID_REQUESTS).strip()}
SELECT request_id, prediction, predicted_label, probability FROM scored"""
STREAM_VALIDATE_REQUESTS = f"SELECT request_id, received_at, errors FROM ({CHECKED_REQUESTS}) WHERE len(errors) > 0"
STREAM_INGEST_FEED = (f"SELECT incident_id, received_at, batch_file, attacktype1_txt, {', '.join(CATEGORICALS)}, "
                      f"{', '.join(MEASURES)} FROM ({CLEAN_FEED})")

# Query name -> expected SQL.  Stream queries equal their batch forms.
EXPECTED_SQL = {
    "load_incident_export": LOAD_INCIDENT_EXPORT,
    "drop_unlabeled_incidents": DROP_UNLABELED_INCIDENTS,
    "fill_unknown_text": FILL_UNKNOWN_TEXT,
    "sanitize_measures": SANITIZE_MEASURES,
    "total_casualties": TOTAL_CASUALTIES,
    "clean_training_incidents": CLEAN_TRAINING_INCIDENTS,
    "incidents_by_year": INCIDENTS_BY_YEAR,
    "incidents_by_month": INCIDENTS_BY_MONTH,
    "attack_type_share": ATTACK_TYPE_SHARE,
    "country_attack_crosstab": COUNTRY_ATTACK_CROSSTAB,
    "casualties_by_region": CASUALTIES_BY_REGION,
    "top_countries": TOP_COUNTRIES,
    "top_weapons": TOP_WEAPONS,
    "top_attack_types_by_casualties": TOP_ATTACK_TYPES_BY_CASUALTIES,
    "top_attack_types_raw": TOP_ATTACK_TYPES_RAW,
    "casualty_box_by_attack": CASUALTY_BOX_BY_ATTACK,
    "killed_box_by_attack": KILLED_BOX_BY_ATTACK,
    "wounded_box_by_attack": WOUNDED_BOX_BY_ATTACK,
    "casualty_outlier_rows": CASUALTY_OUTLIER_ROWS,
    "casualty_density_by_weapon": CASUALTY_DENSITY_BY_WEAPON,
    "region_attack_counts": REGION_ATTACK_COUNTS,
    "region_attack_pivot": REGION_ATTACK_PIVOT,
    "measure_correlations": MEASURE_CORRELATIONS,
    "predict_feed_probabilities": PREDICT_FEED_PROBABILITIES,
    "export_correct_feed_predictions": EXPORT_CORRECT_FEED_PREDICTIONS,
    "class_probability_histogram": CLASS_PROBABILITY_HISTOGRAM,
    "validate_score_requests": VALIDATE_SCORE_REQUESTS,
    "request_rejection_counts": REQUEST_REJECTION_COUNTS,
    "unseen_value_counts": UNSEEN_VALUE_COUNTS,
    "score_request_table": SCORE_REQUEST_TABLE,
    "stream_ingest_feed": STREAM_INGEST_FEED,
    "stream_export_correct_predictions": EXPORT_CORRECT_FEED_PREDICTIONS,
    "stream_validate_requests": STREAM_VALIDATE_REQUESTS,
    "stream_score_requests": SCORE_REQUEST_TABLE,
    "stream_top_attack_types": TOP_ATTACK_TYPES_RAW,
    "stream_measure_correlations": MEASURE_CORRELATIONS,
    "stream_region_attack_counts": REGION_ATTACK_COUNTS,
    "stream_region_attack_pivot": REGION_ATTACK_PIVOT,
}
