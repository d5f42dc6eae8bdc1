"""Training and scoring jobs against the laws that their results keep."""

import pytest
from table_checks import sf_dir
from rebuy.plans import model_jobs, table_jobs


@pytest.mark.parametrize("job", ["decision_tree_holdout", "random_forest_holdout", "logistic_holdout", "mlp_holdout"])
def test_predictions_cover_the_holdout(spark, job):
    folder = sf_dir("sf0.001")
    rows = getattr(model_jobs, job)(spark, folder).collect()
    sides = table_jobs.holdout_split_stack(spark, folder).where("side = 'test'").collect()
    assert {r.pair_seq for r in rows} == {r.pair_seq for r in sides}
    assert all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)


def test_importances_and_selection(spark):
    rows = model_jobs.select_by_importance(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 10 and sum(r.importance for r in rows) == pytest.approx(1)
    kept = [r.importance for r in rows if r.selected]
    assert len(kept) >= 5 and min(kept) >= max([r.importance for r in rows if not r.selected], default=0)
