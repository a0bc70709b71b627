import numpy as np
import pytest

from rxtrends.llm.svm import Sigmoid, fit_hinge, fit_squared_hinge


def test_hinge_fit_maximizes_margin_for_two_points():
    examples = [(np.array([0]), np.array([2.0])), (np.array([0]), np.array([-2.0]))]
    weights, bias = fit_hinge(
        examples, np.array([True, False]), 2, cost=100, tolerance=1e-9
    )
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=1e-6)


def test_perturbing_fitted_model_does_not_reduce_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 4))
    costs = rng.uniform(0.1, 2, 80)
    labels = points[:, 0] + rng.normal(size=80) > 0.3

    def compute_loss(model):
        margins = np.where(labels, 1, -1) * (points @ model[:-1] + model[-1])
        return model @ model / 2 + costs @ np.maximum(1 - margins, 0)

    examples = [(slice(None), point) for point in points]
    fitted = np.append(
        *fit_hinge(examples, labels, 4, costs, tolerance=1e-8, max_sweeps=50_000)
    )
    assert all(
        compute_loss(fitted) <= compute_loss(fitted + noise) + 1e-6
        for noise in rng.normal(0, 0.01, (500, 5))
    )


def test_newton_solver_converges_with_high_cost_conflicting_labels(caplog):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(150, 20)), 2, axis=0)
    labels = points[:, 0] > 0
    costs = rng.uniform(1, 1000, 300)
    labels[:20:2] ^= True
    weights, bias = fit_squared_hinge(points, labels, costs)
    signs = np.where(labels, 1, -1)
    dual_coefs = costs * signs * np.maximum(1 - signs * (points @ weights + bias), 0)
    assert [*weights, bias] == pytest.approx(
        [*dual_coefs @ points, dual_coefs.sum()], abs=1e-6
    )
    assert not caplog.text


def test_hinge_fit_logs_non_convergence(caplog):
    examples = [(slice(None), np.array([value])) for value in (1.0, 1.1, 0.9)]
    fit_hinge(examples, np.array([True, False, True]), 1, cost=1000, max_sweeps=2)
    assert "not converged" in caplog.text


def test_sigmoid_recovers_known_probabilities_and_stays_finite():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < Sigmoid(2, -1)(margins)
    assert Sigmoid.fit(margins, labels) == pytest.approx((2, -1), abs=0.1)
    assert np.isfinite(Sigmoid.fit(margins, margins > 0)).all()
    assert Sigmoid.fit(np.zeros(4), np.array([True, False] * 2))(0) == pytest.approx(
        0.5
    )
