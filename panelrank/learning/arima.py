"""Vectorized ARIMA(1, d, 1) for many short series, fitted by conditional least squares.

For a given moving-average (MA) coefficient, the optimal autoregressive (AR) coefficient has a closed form. A grid
search over the MA coefficient therefore finds both, with no iterative solver that could fail to converge.
"""

import numpy as np

MIN_TRAINING_VALUES = 8

_MOVING_AVERAGE_WEIGHTS = np.linspace(-0.95, 0.95, 77)
_MAX_AUTOREGRESSIVE_WEIGHT = 0.99

# Series of only a few weeks favour extreme MA coefficients, so shrink them toward 0 with this many pseudo-observations.
_SHRINKAGE = 10


def one_step_forecasts(
    series: np.ndarray, n_training: np.ndarray, diff_order: int = 0
) -> np.ndarray:
    """Compute one-step-ahead forecasts for each row, using a model fitted on its first `n_training` values.

    Shorter rows must be padded with any finite number. Rows with too few or constant training values get NaN.
    """
    forecasts = np.full(series.shape, np.nan)
    differenced = np.diff(series, diff_order, axis=1)
    counts = n_training - diff_order
    is_training = np.arange(differenced.shape[1]) < counts[:, None]
    can_fit = (counts >= MIN_TRAINING_VALUES) & (
        is_training & (differenced != differenced[:, :1])
    ).any(axis=1)
    if not can_fit.any():
        return forecasts

    differenced = differenced[can_fit]
    is_training = is_training[can_fit]
    means = np.cumsum(differenced * is_training, axis=1)[:, -1:] / counts[can_fit, None]
    centred = differenced - means
    ar_coefs, ma_coefs = _fit_arma_weights(centred, is_training)
    predicted = np.zeros_like(centred)
    for step in range(1, centred.shape[1]):
        lagged = centred[:, step - 1]
        residual = centred[:, step - 1] - predicted[:, step - 1]
        predicted[:, step] = ar_coefs * lagged + ma_coefs * residual
    levels = sum(
        np.diff(series[can_fit], n, axis=1)[:, diff_order - 1 - n : -1]
        for n in range(diff_order)
    )
    forecasts[can_fit, diff_order:] = levels + means + predicted
    return forecasts


def _fit_arma_weights(
    centred: np.ndarray, is_training: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the AR and MA coefficients that minimize each row's penalised squared one-step error."""
    lagged, sum_squares, cross_products, lagged_sum_squares = np.zeros(
        (4, len(centred), len(_MOVING_AVERAGE_WEIGHTS))
    )
    for values, mask in zip(centred.T[..., None], is_training.T[..., None]):
        filtered = values - _MOVING_AVERAGE_WEIGHTS * lagged
        sum_squares += mask * filtered**2
        cross_products += mask * filtered * lagged
        lagged_sum_squares += mask * lagged**2
        lagged = filtered
    ar_coefs = np.divide(
        cross_products,
        lagged_sum_squares,
        out=np.zeros_like(cross_products),
        where=lagged_sum_squares > 0,
    )
    ar_coefs = ar_coefs.clip(-_MAX_AUTOREGRESSIVE_WEIGHT, _MAX_AUTOREGRESSIVE_WEIGHT)
    sse = sum_squares - 2 * ar_coefs * cross_products + ar_coefs**2 * lagged_sum_squares
    best_indices = (
        sse
        * (is_training.sum(axis=1)[:, None] + _SHRINKAGE * _MOVING_AVERAGE_WEIGHTS**2)
    ).argmin(axis=1)
    return (
        ar_coefs[np.arange(len(centred)), best_indices],
        _MOVING_AVERAGE_WEIGHTS[best_indices],
    )
