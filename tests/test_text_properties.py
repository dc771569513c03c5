"""Text rules against plain Python on generated strings, unicode digits and spaces included."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from balcao.functions.text import canonicalize, digit_count
from balcao.operators.payments import parse_amount
from balcao.operators.sales import CITY_ALIASES

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("0123456789.-+, eE٣$R")), max_size=12),
    st.sampled_from(list(CITY_ALIASES) + ["bh", " BH", "BH ", "São Paulo", "NaN", "R$ 10,00"]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_text_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_amount("v"), digit_count("v"), canonicalize("v", CITY_ALIASES)).collect()
    for v, (amount, digits, city) in zip(values, got):
        expected_amount = float(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) else None
        assert amount == expected_amount
        assert digits == (None if v is None else sum(ch in "0123456789" for ch in v))
        assert city == (CITY_ALIASES.get(v, v) if v is not None else None)
