"""Differences between two versions of a table on small made-up rows."""

from collections import Counter

import pytest

from quarry.operators.changes import table_changes


def test_changes_turn_one_version_into_the_other(spark):
    kind = "id long, _last string, n int"
    earlier = [(1, "a", 1), (2, "b", None), (2, "b", None), (3, "c", 1), (5, "e", 1), (None, "x", 1)]
    later = [(1, "a", 1), (2, "b", None), (3, "c ", 1), (4, "d", 1), (4, "d", 1), (None, "x", 2)]
    found = table_changes(spark.createDataFrame(earlier, kind), spark.createDataFrame(later, kind), "id")
    rows = {tuple(r)[:3]: (r.change, r.copies) for r in found.collect()}
    assert rows == {(2, "b", None): ("changed", -1), (3, "c", 1): ("changed", -1), (3, "c ", 1): ("changed", 1),
                    (4, "d", 1): ("added", 2), (5, "e", 1): ("removed", -1), (None, "x", 1): ("changed", -1),
                    (None, "x", 2): ("changed", 1)}
    after = Counter(earlier)
    after.update({row: copies for row, (_, copies) in rows.items()})
    assert +after == Counter(later)
    with pytest.raises(ValueError):
        table_changes(found, found, "id")
