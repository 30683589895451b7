import datetime as dt

import numpy as np
from riskharbor.operators.boosting import BoostingSettings, fit_boosted_trees


def weekly(spark, series):
    """``series``: {category: [demand per consecutive week]} starting 2015-01-04 (a Sunday)."""
    rows = []
    for cat, values in series.items():
        for i, v in enumerate(values):
            rows.append((cat, dt.date(2015, 1, 4) + dt.timedelta(days=7 * i), int(v)))
    return spark.createDataFrame(rows, "product_category string, week_end date, total_demand long")


def test_boosted_trees_fit_a_step():
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 10, size=(200, 3))
    y = np.where(x[:, 0] > 5, 10.0, 0.0)
    model = fit_boosted_trees(x, y, BoostingSettings(trees=100, depth=2, learning_rate=0.3))
    pred = model.predict(np.array([[1.0, 0, 0], [9.0, 0, 0]]))
    assert pred[0] < 1.0 and pred[1] > 9.0
    assert fit_boosted_trees(x, y, BoostingSettings(trees=5)).to_json() == fit_boosted_trees(x, y, BoostingSettings(trees=5)).to_json()
