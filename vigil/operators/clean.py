"""Cleaning of incident rows before training, profiling or scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil import spec
from vigil.functions.measures import clean_count_number, clean_count_text, raw_number_text


def project(df: DataFrame, cols) -> DataFrame:
    """Keep the named columns, in that order."""
    return df.select(*cols)


def drop_unlabeled(df: DataFrame, target: str = spec.LABEL) -> DataFrame:
    """Drop rows whose label is NULL; empty text and 'Unknown' stay labeled."""
    return df.filter(F.col(target).isNotNull())


def fill_unknown(df: DataFrame, value: str = spec.UNKNOWN, cols=None) -> DataFrame:
    """Replace NULL by ``value`` in every string column (or the named ones) and no other."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def sanitize_measures(df: DataFrame, text_cols=spec.TEXT_MEASURES, number_cols=spec.NUMBER_MEASURES) -> DataFrame:
    """Turn the six casualty measures into non-negative doubles, invalid values becoming 0.

    Columns stored as text use the plain-number reading; numeric columns only
    lose NULL and negative sentinels.  A column's stored type decides which
    reading applies, so the same call serves text and numeric exports.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for c in tuple(text_cols) + tuple(number_cols):
        if c not in types:
            continue
        if isinstance(types[c], T.StringType):
            exprs[c] = clean_count_text(c)
        else:
            exprs[c] = clean_count_number(c)
    return df.withColumns(exprs)


def raw_measures(df: DataFrame, cols=spec.MEASURES) -> DataFrame:
    """Read the measures raw: text becomes a number or NULL, negatives stay."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = {}
    for c in cols:
        if isinstance(types[c], T.StringType):
            exprs[c] = raw_number_text(c)
        else:
            exprs[c] = F.col(c).cast("double")
    return df.withColumns(exprs)


def total_casualties(df: DataFrame, killed: str = "nkill", wounded: str = "nwound",
                     name: str = "total_casualties") -> DataFrame:
    """Add killed plus wounded; meant for cleaned rows, where neither is NULL."""
    return df.withColumn(name, F.col(killed) + F.col(wounded))


def clean_incidents(df: DataFrame, target: str = spec.LABEL, text_cols=None) -> DataFrame:
    """Drop unlabeled rows, fill missing text with 'Unknown', sanitize the measures.

    ``text_cols`` limits the filling to some string columns; by default every
    string column present is filled.
    """
    labeled = drop_unlabeled(df, target)
    if text_cols is None:
        # Text counts are left to the measure cleaning, where NULL already becomes 0.
        text_cols = [f.name for f in labeled.schema.fields
                     if isinstance(f.dataType, T.StringType) and f.name not in spec.TEXT_MEASURES]
    return sanitize_measures(fill_unknown(labeled, cols=text_cols))


def has_dates(cols=spec.DATE_PARTS):
    """True when every date part is present; feature vectors need all three."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_by_dates(df: DataFrame, cols=spec.DATE_PARTS):
    """Rows that can form a feature vector, and the rejected ones with a reason."""
    ok = has_dates(cols)
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(f"{c}:missing")) for c in cols]))
    return df.filter(ok), df.filter(~ok).withColumn("errors", reasons)


def alias_label(df: DataFrame, src: str = f"{spec.LABEL}_index", dst: str = "label", keep: bool = False,
                actual: str | None = None) -> DataFrame:
    """Rename the encoded label column to ``dst`` (keeping the original with ``keep``).

    With ``actual``, also copy the label text into that column, as exports
    of scored rows carry it next to the prediction.
    """
    out = df.withColumn(dst, F.col(src)) if keep else df.withColumnRenamed(src, dst)
    if actual:
        out = out.withColumn(actual, F.col(spec.LABEL))
    return out
