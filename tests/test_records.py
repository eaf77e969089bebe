import pytest
from hypothesis import given, settings, strategies as st

from keyflux.operators import MALFORMED, NO_DELIMITER, VALID, fail_on_malformed, parse_pairs
from tests.helpers import log


CASES = [
    ("user1:green", VALID, "user1", "green"),
    ("a:b:c", VALID, "a", "b"),
    (":b", VALID, "", "b"),
    ("a::c", VALID, "a", ""),
    (" u : c", VALID, " u ", " c"),
    ("u:Red", VALID, "u", "Red"),
    ("ab", NO_DELIMITER, None, None),
    ("", NO_DELIMITER, None, None),
    ("a:", MALFORMED, None, None),
    ("a::", MALFORMED, None, None),
    (":", MALFORMED, None, None),
    ("::", MALFORMED, None, None),
    (None, MALFORMED, None, None),
]


def test_parse_pairs_classifies_every_case(spark):
    df = parse_pairs(log(spark, [c[0] for c in CASES]))
    got = [(r.value, r.status, r.user, r.colour) for r in df.orderBy("seq").collect()]
    assert got == CASES


def test_fail_on_malformed_raises(spark):
    ok = parse_pairs(log(spark, ["u:c", "x"]))
    assert fail_on_malformed(ok).count() == 2
    bad = parse_pairs(log(spark, ["u:c", "u:"]))
    with pytest.raises(Exception, match="malformed record at 2"):
        fail_on_malformed(bad).collect()


def _python_parse(value):
    if value is None:
        return "malformed", None, None
    if ":" not in value:
        return "ignored", None, None
    fields = value.rstrip(":").split(":")
    if len(fields) < 2:
        return "malformed", None, None
    return "valid", fields[0], fields[1]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(": aZé\r-")), max_size=8)),
                min_size=1, max_size=40))
def test_parse_pairs_agrees_with_plain_string_logic(spark, values):
    df = parse_pairs(log(spark, values))
    got = [(r.status, r.user, r.colour) for r in df.orderBy("seq").collect()]
    assert got == [_python_parse(v) for v in values]
