"""The ledger of many series at once equals one that is worked out slot by slot."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from prepcast.operators.planning import _whole_series, settle

UNIT, BATCH = 100_000, 4


def slot_by_slot(target, retarget, qty, hold_slots):
    """Carried stock and waste of one series, by the planning rules in plain numbers."""
    carry, made, rows = 0, [], []
    for wanted, revised, sold in zip(target, retarget, qty):
        need = max(wanted - UNIT * carry, 0)
        cook = BATCH * (need // (BATCH * UNIT) + 1) if need > UNIT else int(2 * need > UNIT)
        extra = BATCH * (revised // (BATCH * UNIT) + 1) if 2 * (carry + cook) < sold else 0
        left = carry + cook + extra - sold
        made.append(cook + extra)
        waste = 0 if hold_slots is None else max(left - sum(made[max(0, len(made) + 1 - hold_slots):]), 0)
        carry = max(left, 0) - waste
        rows.append((cook, extra, carry, waste))
    return rows


@pytest.mark.parametrize("hold_slots", [None, 1, 3])
def test_series_of_any_length_are_settled_together(hold_slots):
    rng = np.random.default_rng(5)
    lengths = [7, 1, 40, 12]
    place = np.concatenate([np.arange(1, n + 1) for n in lengths])
    target, retarget = rng.integers(0, 15 * UNIT, (2, len(place)))
    qty = rng.integers(0, 12, len(place))
    out = settle(place, target, retarget, qty, BATCH, hold_slots)
    ends = np.cumsum(lengths)
    expected = [row for a, b in zip(ends - lengths, ends)
                for row in slot_by_slot(*(v[a:b].tolist() for v in (target, retarget, qty)), hold_slots)]
    assert list(zip(*(out[c].tolist() for c in ("cook", "top_up", "carry", "waste")))) == expected


def test_batches_are_joined_into_whole_series():
    places = [*range(1, 8), *range(1, 4), *range(1, 12)]
    batches = [pa.RecordBatch.from_pydict({"_place": places[i : i + 4]}) for i in range(0, len(places), 4)]
    tables = [table["_place"].to_pylist() for table in _whole_series(iter(batches), 9)]
    assert sum(tables, []) == places and len(tables) > 1
    assert all(table[0] == 1 for table in tables)
    assert list(_whole_series(iter([]))) == []
