"""Property test: the price decoder agrees with a plain reading of the typing rules."""

import datetime as dt
import json

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tickstream.operators import messages as M
from tickstream.schemas import TOPIC_LOG

T0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)

values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(max_size=8),
    st.lists(st.integers(), max_size=2),
)
messages = st.fixed_dictionaries(
    {}, optional={"symbol": values, "price": values, "close": values, "Symbol": values, "extra": values}
)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def expected(msg):
    symbol = msg.get("symbol") if isinstance(msg.get("symbol"), str) else None
    for key in ("price", "close"):
        if is_number(msg.get(key)):
            return symbol, float(np.float32(float(msg[key])))
    return symbol, None


@settings(max_examples=5, deadline=None)
@given(st.lists(messages, min_size=1, max_size=60))
def test_price_decoder_matches_rules(spark, batch):
    rows = [(None, bytearray(json.dumps(m).encode()), "stock_prices", 0, i, T0) for i, m in enumerate(batch)]
    got = {r.offset: (r.symbol, r.price) for r in M.prices(spark.createDataFrame(rows, TOPIC_LOG)).collect()}
    for i, m in enumerate(batch):
        sym, price = got[i]
        want_sym, want_price = expected(m)
        assert sym == want_sym, m
        if want_price is None:
            assert price is None, m
        else:
            assert price is not None and np.float32(price) == np.float32(want_price), m
