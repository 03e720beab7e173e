"""Tests that the batched staging upsert matches applying corrections sequentially."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from spotheat.operators.staging import compact_corrections, upsert_hours
from spotheat.tables import INCOMING_CORRECTIONS, STAGING
from tests.rows import at_hour, create_df, hour, values

# Each delivery is a correction: (forecast hour, temperature, indices of the batches containing it or a duplicate).
DELIVERIES = st.tuples(
    st.integers(0, 5),
    st.none() | st.integers(-5, 5),
    st.sets(st.integers(0, 2), min_size=1),
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(DELIVERIES, min_size=10, max_size=40))
def test_out_of_order_batches_match_sequential_upserts(spark, deliveries):
    expected = {time: ("As staged", 10) for time in range(3)}
    batches = [[], [], []]
    for load_seq, (time, temperature, batch_indices) in enumerate(deliveries):
        name = f"Sent {load_seq}"
        expected[time] = (expected[time][0] if time in expected else name, temperature)
        for batch in batch_indices:
            batches[batch].append(
                hour(time, temperature, load_seq=load_seq, location_name=name)
            )

    staging_df = create_df(STAGING, [hour(time) for time in range(3)])
    for batch in batches:
        staging_df = upsert_hours(
            staging_df, compact_corrections(create_df(INCOMING_CORRECTIONS, batch))
        )
    merged_rows = values(staging_df, "forecast_time", "location_name", "temperature_c")
    assert merged_rows == [
        (at_hour(time), *expected[time]) for time in sorted(expected)
    ]
