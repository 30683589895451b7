"""Alternative suppliers against a plain version that scores every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskharbor.functions import round_even
from riskharbor.operators import alternatives, training
from riskharbor.operators.binned_trees import TreeSettings, fit_binned_trees
from riskharbor.operators.features import MODEL_FEATURES
from riskharbor.plans import streaming

SMALL = TreeSettings(trees=10, depth=3, learning_rate=0.3, positive_weight=1.5)


@pytest.fixture(scope="module")
def model():
    """Late if the supplier's index and the month are high together."""
    x = np.random.default_rng(1).random((500, len(MODEL_FEATURES)))
    index, month = MODEL_FEATURES.index("supplier_risk_index"), MODEL_FEATURES.index("order_month")
    x[:, month] = np.ceil(x[:, month] * 3)
    return fit_binned_trees(x, (x[:, index] * x[:, month] > 0.8).astype(int), None, SMALL)


def test_every_better_supplier_is_ranked(spark, model):
    """Made-up shipments of seven suppliers, one of them unknown, in three categories, one of them missing."""
    n = F.col("id")
    supplier = F.when(n % 7 > 0, F.concat(F.lit("SUP_"), (n % 7).cast("string")))
    rate = round_even((n % 7) / 7.0, 4)
    given = {f: F.lit(0.5) for f in MODEL_FEATURES} | {f: rate for f in alternatives.OWN_RATES}
    given |= {"order_month": n % 3 + 1, "country_risk_score": round_even((n % 11) / 11.0, 4)}
    shipments = spark.range(120).select(
        n.cast("string").alias("shipment_id"),
        supplier.alias("supplier_id"),
        F.when(n % 5 > 0, F.when(n % 5 == 1, "toys").otherwise("tools")).alias("product_category"),
        *[given[f].alias(f) for f in MODEL_FEATURES],
    )
    scored = training.late_probability(model, shipments)
    rows = scored.collect()
    risks, rates, served = {}, {}, set()
    for r in rows:
        if r.supplier_id:
            risks.setdefault(r.supplier_id, []).append(r.country_risk_score)
            rates[r.supplier_id] = [r[f] for f in alternatives.OWN_RATES]
            served.add((r.product_category, r.supplier_id))
    want = []
    for r in rows:
        options = []
        for category, other in served:
            if category and category == r.product_category and other != r.supplier_id:
                brought = dict(zip(alternatives.SUPPLIER_FEATURES, [*rates[other], np.mean(risks[other])]))
                inputs = np.array([[brought.get(f, r[f]) for f in MODEL_FEATURES]], float)
                p = round(float(model.probability(inputs)[0]), 4)
                options += [(p, other)] if p < r.late_probability else []
        want += [(r.shipment_id, i, s, p, r.late_probability) for i, (p, s) in enumerate(sorted(options)[:2], start=1)]
    offers = alternatives.supplier_offers(shipments)
    got = alternatives.alternative_suppliers(scored, offers, model, k=2)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
    assert alternatives.alternative_suppliers(scored.limit(0), offers, model).count() == 0


def test_alternatives_of_stream_shipments(spark, sf0001, monkeypatch):
    monkeypatch.setattr(training, "deployed_settings", lambda: SMALL)
    rows = streaming.alternative_suppliers(spark, sf0001).collect()
    scores = {r["shipment_id"]: r for r in streaming.stream_score_events(spark, sf0001).collect()}
    ranks = {}
    for r in sorted(rows, key=lambda r: (r["shipment_id"], r["rank"])):
        mine = scores[r["shipment_id"]]
        assert mine["risk_label"] in ("HIGH", "CRITICAL") and r["current_probability"] == mine["late_probability"]
        ranks.setdefault(r["shipment_id"], []).append((r["late_probability"], r["supplier_id"]))
        assert r["rank"] == len(ranks[r["shipment_id"]]) <= 3 and r["late_probability"] < r["current_probability"]
    assert ranks and all(options == sorted(options) for options in ranks.values())
