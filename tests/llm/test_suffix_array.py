from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.suffix_array import suffix_array


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=60).map(str.encode), st.binary(max_size=6).map(lambda b: b * 9)))
def test_orders_all_suffixes(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
