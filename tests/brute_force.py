"""Simple, unoptimised reference implementations of the library's computations, written without Spark."""

import csv
import io
import json
import math
import re
import statistics
from datetime import datetime

import numpy as np

from txnscore.schema import (
    CATEGORICAL_FEATURES,
    DELIVERY_TYPES,
    HEADER_NAMES,
    NUMERIC_FEATURES,
)

MISSING = {
    None,
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
}
TEXT_FIELDS = ("ProviderId", "PricingStrategy", "ProductCategory", "ChannelId")


def number(text):
    if isinstance(text, str) and re.fullmatch(
        r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text, re.ASCII
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def whole(text):
    value = number(text)
    return (
        int(value)
        if value is not None and value.is_integer() and abs(value) < 2**63
        else None
    )


def parse_local_time(text):
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(?P<offset>Z|[+-]\d\d:\d\d)?)?"
    )
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and datetime.fromisoformat(
            text.removesuffix(match["offset"] or "")
        )
    except ValueError:
        return None


def parse_csv(text):
    """Return the CSV header and the records as dicts keyed by header name. The header is None for an empty file."""
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *lines = [line for line in reader if line] or [None]
    return header, [dict(zip(header, line, strict=False)) for line in lines]


def typed_record(record):
    def parse_string(field):
        return None if field in MISSING else field

    parsers = {"double": number, "bigint": whole, "int": whole, "string": parse_string}
    return {
        name: parsers[dtype](record.get(HEADER_NAMES[name]))
        for name, dtype in DELIVERY_TYPES.items()
    }


def count_invalid_timestamps(records):
    times = [record.get("TransactionStartTime") for record in records]
    return sum(time not in MISSING and parse_local_time(time) is None for time in times)


def parse_request(body):
    """Return a request's rejection reason and its typed entries. Exactly one of the two is None."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        transactions = json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )["transactions"]
    except (ValueError, TypeError, KeyError):
        return "bad_body", None
    if not isinstance(transactions, list):
        return "bad_body", None
    if not transactions:
        return "empty_list", None
    required_fields = (
        "Amount",
        "Value",
        "CountryCode",
        *TEXT_FIELDS,
        "TransactionStartTime",
    )
    if any(
        not isinstance(entry, dict) or entry.get(name) is None
        for entry in transactions
        for name in required_fields
    ):
        return "missing_field", None
    entries = [
        [number(entry["Amount"]), number(entry["Value"]), whole(entry["CountryCode"])]
        + [
            entry[name] if isinstance(entry[name], str) else None
            for name in required_fields[3:]
        ]
        for entry in transactions
    ]
    if any(None in entry for entry in entries):
        return "bad_type", None
    entries = [(*entry[:-1], parse_local_time(entry[-1])) for entry in entries]
    return (
        ("bad_time", None)
        if any(None in entry for entry in entries)
        else (None, entries)
    )


def request_features(entries):
    amount, value, country, provider, pricing, product, channel, time = max(
        entries, key=lambda entry: entry[-1]
    )
    amounts = [entry[0] for entry in entries]
    total = sum(entry[1] for entry in entries)
    stddev = statistics.stdev(amounts) if len(entries) > 1 else None
    aggregates = (
        len(entries),
        statistics.fmean(amounts),
        stddev,
        total,
        len({entry[5] for entry in entries}),
    )
    numeric_values = (
        amount,
        value,
        *aggregates,
        1,
        len(entries),
        total,
        time.hour,
        time.day,
        time.month,
    )
    values = (*numeric_values, channel, provider, product, pricing, country)
    return dict(zip((*NUMERIC_FEATURES, *CATEGORICAL_FEATURES), values, strict=True))


def aligned_features(entries, received_at):
    features = request_features(entries)
    recency = (received_at - max(entry[-1] for entry in entries)).days
    return features | {
        "recency": recency,
        "std_transaction_amount": features["std_transaction_amount"] or 0,
    }


def category_of(value):
    return "missing" if value is None else str(value)


def predict_probability(model, row):
    """Score a feature row using a row from the model registry."""
    inputs = []
    for slot in model["slots"]:
        value = row[slot["feature"]]
        if slot["category"] is None:
            imputed = (
                value
                if value is not None and math.isfinite(value)
                else slot["fill_with"]
            )
            inputs.append((imputed - slot["center"]) / slot["spread"])
        else:
            inputs.append(float(category_of(value) == slot["category"]))
    if not model["nodes"]:
        return 1 / (
            1 + math.exp(-model["intercept"] - np.dot(model["weights"], inputs))
        )
    nodes = {(node["tree_no"], node["node_no"]): node for node in model["nodes"]}
    leaf_risks = []
    for node in (node for node in model["nodes"] if node["node_no"] == 0):
        while node["slot"] is not None:
            branch = (
                "low_node" if inputs[node["slot"]] <= node["threshold"] else "high_node"
            )
            node = nodes[node["tree_no"], node[branch]]
        leaf_risks.append(node["leaf_risk"])
    return statistics.fmean(leaf_risks)


def design_matrix(train_rows, rows):
    """Fit preprocessing on ``train_rows`` and return the column names and the design matrix for ``rows``."""
    columns = {}
    for name in NUMERIC_FEATURES:
        train_values, values = (
            np.array([row[name] for row in split], dtype=float)
            for split in (train_rows, rows)
        )
        if np.isfinite(train_values).any():
            median = np.median(train_values[np.isfinite(train_values)])
            train_values, values = (
                np.where(np.isfinite(split), split, median)
                for split in (train_values, values)
            )
            columns[name] = (values - train_values.mean()) / (
                train_values.std() if np.ptp(train_values) else 1
            )
    for name in CATEGORICAL_FEATURES:
        train_values, values = (
            [category_of(row[name]) for row in split] for split in (train_rows, rows)
        )
        columns |= {
            f"{name}={category}": [value == category for value in values]
            for category in sorted(set(train_values))
        }
    return ["intercept", *columns], np.column_stack(
        [np.ones(len(rows)), *columns.values()]
    )


def logistic_objective(x, y, weights, c_value):
    """Return the L2-regularised logistic loss and its gradient. The first weight is the unpenalised intercept."""
    margin = x @ weights
    penalised = np.append(0, weights[1:])
    loss = (
        c_value * np.sum(np.logaddexp(0, margin) - y * margin)
        + penalised @ penalised / 2
    )
    return loss, c_value * x.T @ (sigmoid(margin) - y) + penalised


def fit_logistic_weights(x, y, c_value):
    """Minimise the objective by bound optimisation, which is slow but decreases the loss monotonically."""
    inv_hessian_bound = np.linalg.inv(
        c_value * x.T @ x / 4 + np.diag(np.append(0, np.ones(x.shape[1] - 1)))
    )
    weights = np.zeros(x.shape[1])
    while (
        np.abs(
            step := inv_hessian_bound @ logistic_objective(x, y, weights, c_value)[1]
        ).max()
        > 1e-9
    ):
        weights -= step
    return weights


def sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))


def roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    differences = scores[labels == 1, None] - scores[labels == 0]
    return float(np.mean((np.sign(differences) + 1) / 2)) if differences.size else None


def standardise(points):
    points = np.array(points, dtype=float)
    return (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0), points.std(axis=0), 1
    )


def assign_clusters(points, centers):
    return ((points[:, None] - np.array(centers)) ** 2).sum(axis=2).argmin(axis=1)


def run_lloyd(points, centers):
    assignments = None
    while not np.array_equal(
        assignments, assignments := assign_clusters(points, centers)
    ):
        centers = [
            points[assignments == k].mean(axis=0) if k in assignments else center
            for k, center in enumerate(centers)
        ]
    return assignments


def riskiest_cluster(points, assignments):
    def score_cluster(cluster):
        recency, frequency, monetary = np.array(points, dtype=float)[
            np.array(assignments) == cluster
        ].mean(axis=0)
        return (
            0.3 * recency + 0.4 / frequency + 0.3 / monetary
            if frequency and monetary
            else math.inf
        )

    return max(sorted(set(assignments)), key=score_cluster)


def check_labelling(rows):
    """Assert that (customer, RFM, cluster, label) rows form a converged clustering with the riskiest cluster flagged."""
    points = [row[1:4] for row in rows]
    assignments = np.array([row[4] for row in rows])
    scaled = standardise(points)
    assert set(assignments) == {0, 1, 2} and len({row[0] for row in rows}) == len(rows)
    assert (
        np.mean(
            assign_clusters(
                scaled, [scaled[assignments == k].mean(axis=0) for k in range(3)]
            )
            == assignments
        )
        >= 0.99
    )
    assert [row[5] for row in rows] == (
        assignments == riskiest_cluster(points, assignments)
    ).tolist()
