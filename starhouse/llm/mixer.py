"""Logistic context mixing (Mahoney, "Adaptive weighing of context models", 2005).

A *window* packs a target byte and its preceding context into one integer, with the target in the
least significant byte. The target is predicted as eight binary decisions, most significant bit first:

1. Each context order looks up its counts of following 0 and 1 bits in a hash table and outputs
   their log odds.
2. Gates select weights based on those counts and the position in the word, and the log odds are
   combined in a weighted sum.
3. A calibration map (adaptive probability map), selected by the bit prefix, corrects the sum.
"""

from __future__ import annotations

import math
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column

CONTEXT_BYTES = 5
ORDERS = CONTEXT_BYTES + 1

_PRIOR_COUNT = 0.2
_EVIDENCE_LEVELS = 16
# Each predictor sums two weights: one indexed by the longest observed context, the other by its own
# count bucket and whether its context is deterministic. Both also depend on the position in the word.
_SHARED_GATES = (ORDERS, ORDERS, ORDERS + 1)
_OWN_GATES = (ORDERS, ORDERS, _EVIDENCE_LEVELS, 2)
_N_SHARED_WEIGHTS = math.prod(_SHARED_GATES)
_N_WEIGHTS = _N_SHARED_WEIGHTS + math.prod(_OWN_GATES)
_MAX_LOGIT = 12
_N_CALIBRATION_KNOTS = 2 * _MAX_LOGIT + 2
_WEIGHT_RATE, _MAP_RATE = 0.03, 0.02
_LEARNING_BATCH, _SCORING_BATCH = 256, 2_048

Windows = TypeVar("Windows", Column, np.ndarray)


def context_key(window: Windows, order: int) -> Windows:
    """Truncate the window to ``order`` context bytes, adding a leading 1 bit to distinguish orders."""
    sentinel_bit = 1 << 8 * (order + 1)
    return window % sentinel_bit + sentinel_bit


def initial_parameters() -> np.ndarray:
    """Return uniform weights for all gates, followed by an identity calibration map."""
    return np.concatenate(
        [np.full(_N_WEIGHTS, 0.5 / ORDERS), np.zeros(256 * _N_CALIBRATION_KNOTS)]
    )


class BitCounts:
    """A hash table mapping a context and bit prefix to the counts of following 0 and 1 bits.

    The table is sized to fit its contents and compares full keys, so contexts never collide.
    """

    def __init__(self, keys: np.ndarray, occurrences: np.ndarray) -> None:
        """Aggregate bit counts from context keys, which may contain duplicates."""
        key_ids, keys = pd.factorize(keys)
        occurrences = np.tile(np.bincount(key_ids, occurrences), 8)
        slots, prefix_keys = pd.factorize(_bit_prefix_keys(keys).ravel())
        # Missing contexts resolve to index -1, so the last slot is reserved for zero counts.
        counts = np.bincount(
            2 * slots + _unpack_bits(keys).ravel(),
            occurrences,
            2 * len(prefix_keys) + 2,
        )
        self._slots = pd.Index(prefix_keys)
        self._counts = counts.reshape(-1, 2)

    def get(self, prefix_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the counts of 0 and 1 bits observed after each prefix key."""
        counts = self._counts.take(self._slots.get_indexer(prefix_keys.ravel()), axis=0)
        return counts[:, 0].reshape(prefix_keys.shape), counts[:, 1].reshape(
            prefix_keys.shape
        )


class _BitPredictions(NamedTuple):
    bits: np.ndarray
    prefixes: np.ndarray
    odds: np.ndarray
    gates: np.ndarray


class Mixer:
    """Predicts bytes from bit ``counts`` using the weights and calibration map in ``parameters``."""

    def __init__(self, counts: BitCounts, parameters: np.ndarray) -> None:
        self._counts = counts
        self.parameters = parameters.astype(np.float32)
        self._squared_gradients = np.ones(len(parameters))

    def costs(self, windows: np.ndarray) -> np.ndarray:
        """Return the cost in bits of encoding each target byte, without updating the parameters."""
        costs = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            predictions = self._decisions(windows[batch], counted=False)
            calibrated, _, _ = self._refine(
                self._mix(predictions), predictions.prefixes
            )
            log_loss = np.log2(
                1 + np.exp(np.where(predictions.bits, -calibrated, calibrated))
            )
            costs[batch] = sum(log_loss.reshape(8, -1))
        return costs

    def learn(self, windows: np.ndarray, sample_weights: np.ndarray) -> None:
        """Run mini-batch AdaGrad over the windows in order. They must be included in the counts."""
        n_params = len(self.parameters)
        learning_rates = np.where(
            np.arange(n_params) < _N_WEIGHTS, _WEIGHT_RATE, _MAP_RATE
        )
        for start in range(0, len(windows), _LEARNING_BATCH):
            batch = slice(start, start + _LEARNING_BATCH)
            predictions = self._decisions(windows[batch], counted=True)
            logits = self._mix(predictions)
            calibrated, knots, fractions = self._refine(logits, predictions.prefixes)

            bit_weights = np.tile(sample_weights[batch], 8)
            weight_gradients = (
                bit_weights * (predictions.bits - _sigmoid(logits)) * predictions.odds
            ).ravel()
            calibrated_error = bit_weights * (predictions.bits - _sigmoid(calibrated))
            gradient = (
                sum(
                    np.bincount(gates.ravel(), weight_gradients, n_params)
                    for gates in predictions.gates
                )
                + np.bincount(knots, calibrated_error * (1 - fractions), n_params)
                + np.bincount(knots + 1, calibrated_error * fractions, n_params)
            )
            self._squared_gradients += gradient**2
            self.parameters += (
                learning_rates * gradient / np.sqrt(self._squared_gradients)
            )

    def _decisions(self, windows: np.ndarray, counted: bool) -> _BitPredictions:
        """Compute the log odds and gate indices for each bit at every context order.

        If ``counted`` is true, subtract each window's own occurrence (leave-one-out). Otherwise
        long contexts would memorize bytes seen only once, and the weights would overfit.
        """
        prefix_keys = np.stack(
            [
                _bit_prefix_keys(context_key(windows, order)).ravel()
                for order in range(ORDERS)
            ]
        )
        bits = _unpack_bits(windows).ravel()
        zeros, ones = self._counts.get(prefix_keys)
        zeros = (zeros - counted * (1 - bits)).astype(np.float32)
        ones = (ones - counted * bits).astype(np.float32)
        log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

        totals = zeros + ones
        order = np.arange(ORDERS)[:, None]
        position = np.tile(_position_in_word(windows), 8)
        count_bucket = np.minimum(np.frexp(totals)[1], _EVIDENCE_LEVELS - 1)
        shared = np.ravel_multi_index(
            (order, position, (totals > 0).sum(axis=0)), _SHARED_GATES
        )
        own = np.ravel_multi_index(
            (order, position, count_bucket, zeros * ones == 0), _OWN_GATES
        )
        return _BitPredictions(
            bits,
            prefix_keys[0] & 255,
            log_odds,
            np.stack([shared, _N_SHARED_WEIGHTS + own]),
        )

    def _mix(self, predictions: _BitPredictions) -> np.ndarray:
        weights = self.parameters.take(predictions.gates).sum(axis=0)
        return np.clip(
            (weights * predictions.odds).sum(axis=0), -_MAX_LOGIT, _MAX_LOGIT
        )

    def _refine(
        self, logits: np.ndarray, prefixes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the calibrated logits, lower knot indices and linear interpolation fractions."""
        lower = np.floor(logits)
        knots = (
            _N_WEIGHTS
            + prefixes * _N_CALIBRATION_KNOTS
            + lower.astype(np.int64)
            + _MAX_LOGIT
        )
        fractions = logits - lower
        correction = (
            self.parameters[knots] * (1 - fractions)
            + self.parameters[knots + 1] * fractions
        )
        return logits + correction, knots, fractions


def _unpack_bits(keys: np.ndarray) -> np.ndarray:
    """Return the eight bits of each key's target byte, one row per bit."""
    return (keys >> np.arange(8)[:, None]) & 1


def _bit_prefix_keys(keys: np.ndarray) -> np.ndarray:
    """Return one key per target bit, replacing the target byte with a leading 1 and the higher bits."""
    byte = keys & 255
    return keys - byte + ((byte + 256) >> np.arange(1, 9)[:, None])


def _position_in_word(windows: np.ndarray) -> np.ndarray:
    """Count the context bytes after the last space or marker in each window."""
    context = (windows >> 8 * np.arange(1, ORDERS)[:, None]) & 255
    return np.logical_and.accumulate(context > ord(" ")).sum(axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
