"""Amount parsing in Spark equals a plain-Python statement of the rule on
random cell texts (digits, dots, commas, minus signs, letters and every kind
of surrounding white space)."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cafebooks.functions.text import WHITE_SPACE_CHARS, parse_amount

_RULE = re.compile(r"-?[0-9]+([.][0-9]+)?")
_LIMIT = Decimal("1e16")


def expected(text):
    if text is None:
        return None
    s = text.strip(WHITE_SPACE_CHARS)
    if not _RULE.fullmatch(s):
        return None
    q = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < _LIMIT else None


cells = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-,eE R$\t  　x", max_size=12),
    st.builds(lambda pad, n, pad2: f"{pad}{n}{pad2}",
              st.sampled_from(["", " ", "\t", " ", "  "]),
              st.decimals(allow_nan=False, allow_infinity=False, places=4,
                          min_value=-10**18, max_value=10**18),
              st.sampled_from(["", " ", "\n", "　"])),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(cells, min_size=50, max_size=80))
def test_parse_amount_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [expected(t) for t in texts]
