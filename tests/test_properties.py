"""Property tests: the measure readings against plain Python on random strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vigil.functions.measures import clean_count_text, raw_number_text

# Characters that make count text hard to read: digits, dots, signs, exponents,
# spaces, a full-width digit and a newline.
ALPHABET = "0123456789.+-eE ３\n"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=300)


def clean_reading(s):
    if s is None or not re.fullmatch(r"[0-9.]+", s):
        return 0.0
    try:
        return float(s)
    except ValueError:
        return 0.0


def raw_reading(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


@settings(max_examples=8, deadline=None)
@given(texts)
def test_clean_count_reading(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(clean_count_text("t")).collect()]
    assert got == [clean_reading(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_raw_number_reading(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(raw_number_text("t")).collect()]
    assert got == [raw_reading(v) for v in values]
