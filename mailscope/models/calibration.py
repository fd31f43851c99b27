"""Platt scaling: fit a slope and a shift per model to calibrate its predicted probabilities."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from mailscope.functions.labels import PHISHING, SAFE
from mailscope.functions.numeric import logistic_loss, probability
from mailscope.models.scorer import Scorer, lookup_by_model_id
from mailscope.session import create_small_dataframe
from mailscope.sources.scratch import materialize

_MAX_STEPS = 100
# Newton's method converges quadratically, so only rounding error remains after a step that improves by less than this.
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass
class _NewtonSearch:
    """Newton solver state for one model's ``(slope, shift)``. Backtracks by halving steps that increase the loss."""

    trial: np.ndarray
    best: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = np.inf
    done: bool = False

    def advance(self, trial_stats: Row) -> None:
        if trial_stats.loss > self.loss + _CONVERGENCE_TOLERANCE:
            self.trial = (self.best + self.trial) / 2
            return
        gradient = np.array(trial_stats.gradient)
        hessian = np.reshape(trial_stats.hessian, (2, 2))
        step = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        self.best, self.loss, self.trial = (
            self.trial,
            trial_stats.loss,
            self.trial + step,
        )
        self.done = -gradient @ step < _CONVERGENCE_TOLERANCE


def recalibrate(examples: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the slope and shift that minimise each model's logistic loss, with the loss before and after.

    Emails are scored once. Each Newton step is then a single aggregation over the scores of all models.
    If the scores of the two classes do not overlap there is no optimum, and the slope and shift are null.
    """
    scores = materialize(
        scorer.score(examples).select("model_id", "label", "score"), "scores"
    )
    baseline = _collect_score_stats(scores)
    # A model that is worse than chance may be in the sigmoid's saturated region, so start it from slope 0 (p = 0.5).
    solvers = {
        model_id: _NewtonSearch(np.array([float(row.loss < np.log(2)), 0.0]))
        for model_id, row in baseline.items()
        if row.overlap
    }
    _minimize(scores, solvers)

    def build_result_row(model_id: int) -> tuple:
        n_emails, loss_before = (
            (baseline[model_id].n, baseline[model_id].loss)
            if model_id in baseline
            else (0, None)
        )
        if model_id not in solvers:
            return model_id, n_emails, None, None, loss_before, None
        solver = solvers[model_id]
        return (
            model_id,
            n_emails,
            *solver.trial.tolist(),
            loss_before,
            min(solver.loss, loss_before),
        )

    schema = "model_id long, n_emails long, slope double, shift double, loss_before double, loss_after double"
    return create_small_dataframe(
        examples.sparkSession, list(map(build_result_row, scorer.models)), schema
    )


def _collect_score_stats(scores: DataFrame) -> dict[int, Row]:
    score, label = F.col("score"), F.col("label")
    phishing_score = F.when(label == PHISHING, score)
    safe_score = F.when(label == SAFE, score)
    stats = scores.groupBy("model_id").agg(
        F.count("*").alias("n"),
        F.avg(logistic_loss(score, label)).alias("loss"),
        (
            (F.min(phishing_score) < F.max(safe_score))
            & (F.min(safe_score) < F.max(phishing_score))
        ).alias("overlap"),
    )
    return {row.model_id: row for row in stats.collect()}


def _minimize(scores: DataFrame, solvers: dict[int, _NewtonSearch]) -> None:
    for _ in range(_MAX_STEPS):
        trials = {
            model_id: solver.trial
            for model_id, solver in solvers.items()
            if not solver.done
        }
        if not trials:
            return
        for row in _compute_derivatives(scores, trials).collect():
            solvers[row.model_id].advance(row)
    raise RuntimeError(f"Recalibration did not converge in {_MAX_STEPS} steps.")


def _compute_derivatives(scores: DataFrame, trials: dict[int, np.ndarray]) -> DataFrame:
    score = F.col("score")
    label = F.col("label")
    p = F.col("p")
    slope, shift = (
        lookup_by_model_id(
            {model_id: float(trial[i]) for model_id, trial in trials.items()}
        )
        for i in (0, 1)
    )
    calibrated_score = slope * score + shift
    features = (score, F.lit(1.0))
    return (
        scores.filter(F.col("model_id").isin(*trials))
        .withColumns(
            {
                "p": probability(calibrated_score),
                "loss": logistic_loss(calibrated_score, label),
            }
        )
        .groupBy("model_id")
        .agg(
            F.avg("loss").alias("loss"),
            F.array(*(F.avg((p - label) * x) for x in features)).alias("gradient"),
            F.array(
                *(F.avg(p * (1 - p) * x * y) for x in features for y in features)
            ).alias("hessian"),
        )
    )
