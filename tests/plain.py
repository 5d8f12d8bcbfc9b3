"""Pure-Python reference implementations used to verify the library's Spark results."""

import json
import math
from bisect import bisect_left, bisect_right

TEXT_FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "merchant",
    "category",
)
TEXT_FIELDS += ("timestamp", "device_id")


def parse_json_object(value: bytes | None) -> dict | None:
    """Parse a message value, returning None unless it is a valid JSON object."""
    try:
        payload = json.loads((value or b"").decode())
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def parse_record(value: bytes | None) -> dict:
    """Parse a message value into Bronze fields, flattening the location to `lat` and `lon`."""
    payload = parse_json_object(value) or {}

    def get_field(source, name, target_type, *coercible_types):
        return (
            target_type(source[name])
            if type(source.get(name)) in (target_type, *coercible_types)
            else None
        )

    location = get_field(payload, "location", dict) or {}
    if any(isinstance(entry, str) for entry in location.values()):
        location = {}
    return {
        **{name: get_field(payload, name, str, int, float) for name in TEXT_FIELDS},
        **{name: get_field(location, name, float, int) for name in ("lat", "lon")},
        "amount": get_field(payload, "amount", float, int),
        "is_fraud": get_field(payload, "is_fraud", bool),
    }


def area_under_roc(scores: list[float], labels: list[bool]) -> float:
    """Return ROC AUC: the probability that fraud outscores non-fraud, with ties counting half."""
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    doubled_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return doubled_u_statistic / (2 * len(positives) * len(negatives))


def log_loss(scores: list[float], labels: list[bool]) -> float:
    """Return the mean negative log-likelihood of the labels, treating scores as probabilities."""
    likelihoods = [
        score if label else 1 - score for score, label in zip(scores, labels)
    ]
    return -sum(map(math.log, likelihoods)) / len(likelihoods)
