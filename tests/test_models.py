"""Learned scores reach their quality floor on held-out rows and cover every id once."""

import pytest

from quarry.plans import workforce_models
from tests.oracle import duck_connection


def auc(pairs):
    pos = sorted(s for s, y in pairs if y == 1)
    neg = sorted(s for s, y in pairs if y == 0)
    if not pos or not neg:
        return None
    # Mann-Whitney statistic with ties counted half.
    import bisect
    total = 0.0
    for s in pos:
        lo = bisect.bisect_left(neg, s)
        hi = bisect.bisect_right(neg, s)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


CASES = [
    ("run_attrition_model", "employee_id", "attrition_score",
     "SELECT DISTINCT employee_id, CASE WHEN lower(rtrim(status)) = 'terminated' THEN 1 "
     "WHEN lower(rtrim(status)) = 'active' THEN 0 END FROM hr_employees", 0.70),
    ("run_promotion_model", "review_id", "ready_score",
     "SELECT DISTINCT review_id, CAST(promotion_ready AS INTEGER) FROM hr_performance_reviews", 0.75),
    ("run_training_pass_model", "training_id", "pass_score",
     "SELECT DISTINCT training_id, CAST(passed AS INTEGER) FROM hr_employee_training", 0.60),
]


@pytest.mark.parametrize("runner,key,score,label_sql,floor", CASES)
def test_held_out_auc(spark, sf_dir, runner, key, score, label_sql, floor):
    labels = dict(duck_connection(sf_dir).execute(label_sql).fetchall())
    rows = getattr(workforce_models, runner)(spark, sf_dir).collect()
    scores = {r[key]: r[score] for r in rows}
    assert len(rows) == len(scores) == len(labels)
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    held = [(scores[k], y) for k, y in labels.items() if k % 5 == 0 and y is not None]
    n_pos = sum(1 for _, y in held if y == 1)
    n_neg = len(held) - n_pos
    value = auc(held)
    if n_pos >= 100 and n_neg >= 100:
        assert value >= floor, value
    else:
        assert value is None or value >= 0.5, value
