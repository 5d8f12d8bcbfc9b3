"""Test fraud rule thresholds, and compare travel and graph queries with brute-force results."""

from collections import defaultdict
from random import Random
from statistics import fmean

import pytest

from tallylake.fraud import queries
from tallylake.fraud.rules import DEFAULT_RULES, FraudRules, suspicious
from tallylake.operators.skew import MIN_SPLIT_ROWS_CONF
from tallylake.session import overriding
from tallylake.statements import load_statement
from tests.builders import column_by, make_df, transaction, write_dataset
from tests.comparison import assert_matches_sql, assert_same_rows


def flagged_ids(spark, rows, rules=DEFAULT_RULES):
    return set(column_by(suspicious(rules.flag(make_df(spark, rows))), "amount"))


def test_amount_at_threshold_is_not_an_outlier(spark):
    history = ["10.10", "10.10", "20.20", "30.30", "30.30"]
    amounts_by_account = {
        "on-limit": [*history, "50.50"],
        "over": [*history, "50.51"],
        "too-few": [*history[:4], "9000"],
        "all-equal": ["0.10"] * 9 + ["9000"],
        "far-below": ["9000", "9001"] * 4 + ["0.01"],
    }
    rows = [
        transaction(f"{account}{n}", n, amount, account_id=account)
        for account, amounts in amounts_by_account.items()
        for n, amount in enumerate(amounts)
    ]
    assert flagged_ids(spark, rows) == {"over5"}
    assert flagged_ids(spark, rows, FraudRules(sigmas=9, min_history=4)) == {"too-few4"}


def test_location_jump_requires_coordinates_and_gap_under_30_minutes(spark):
    events = [
        (0, 0),
        (600, 1),
        (2400, 11),
        (4199, 21),
        (4199, None),
        (4200, 90),
        (4200, 0),
    ]
    rows = [transaction(n, seconds, lon=lon) for n, (seconds, lon) in enumerate(events)]
    assert flagged_ids(spark, rows) == {"3", "6"}


@pytest.mark.parametrize("block_rows", [8, 100, 10_000])
def test_travel_search_finds_conflicts_across_many_blocks(spark, tmp_path, block_rows):
    """One hot account's locations lie in a disc just over 500 km wide, so few pairs conflict."""
    rng, rows = Random(2), []
    while len(rows) < 700:
        lat = rng.uniform(-2.4, 2.4)
        lon = rng.uniform(-2.4, 2.4)
        if lat**2 + lon**2 < 2.4**2:
            rows.append(
                transaction(len(rows), rng.randrange(400) * 10, lat=lat, lon=lon)
            )
    dataset = write_dataset(tmp_path, silver_transactions=rows)
    with overriding(spark, {MIN_SPLIT_ROWS_CONF: str(block_rows)}):
        actual = queries.distant_location_any_recent(spark, dataset).toArrow()
    assert actual.num_rows > 50
    assert_matches_sql(actual, load_statement("distant_location_any_recent"), dataset)


def test_travel_search_with_three_cities_just_under_distance_threshold(spark, tmp_path):
    """Only the first two rows are far from a city, so each search must look back past the rest."""
    rng = Random(6)
    cities = [(0.0, 2.4), (2.08, -1.2), (-2.08, -1.2)]
    locations = [(0.0, 3.0), (2.6, -1.5), *(rng.choice(cities) for _ in range(1500))]
    rows = [
        transaction(n, n, lat=lat, lon=lon) for n, (lat, lon) in enumerate(locations)
    ]
    dataset = write_dataset(tmp_path, silver_transactions=rows)
    actual = queries.distant_location_any_recent(spark, dataset).toArrow()
    assert set(actual["other_transaction_id"].to_pylist()) == {"0", "1"}
    assert_matches_sql(actual, load_statement("distant_location_any_recent"), dataset)


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Build an account-device graph.

    It contains a shuffled chain with fraud at one end, a high-degree kiosk device, random edges
    and isolated accounts.
    """
    rng = Random(3)
    chain = [f"c{n}" for n in rng.sample(range(14), 14)]
    edges = [
        (account, f"link{n + side}")
        for n, account in enumerate(chain)
        for side in (0, 1)
    ]
    edges += [(f"k{n}", "kiosk") for n in range(60)] + [
        ("k1", f"own{n}") for n in range(30)
    ]
    edges += [(f"r{rng.randrange(50)}", f"d{rng.randrange(60)}") for _ in range(90)]
    edges += [
        (account, device) for account in ("", "loner", "r1") for device in (None, "")
    ]
    fraud_accounts = {chain[0], "k7", "k30", "r3", "r4", "loner"}
    rows = [
        transaction(
            n,
            account_id=account,
            device_id=device,
            is_fraud=account in fraud_accounts or None,
        )
        for n, (account, device) in enumerate(edges)
    ]
    rows.append(transaction("honest", account_id="k7", device_id="kiosk"))
    return AccountDeviceGraph(
        write_dataset(tmp_path_factory.mktemp("net"), silver_transactions=rows), rows
    )


class AccountDeviceGraph:
    def __init__(self, dataset, rows):
        self.dataset = dataset
        self.labels = defaultdict(list)
        self.devices = defaultdict(set)
        self.users = defaultdict(set)
        for row in rows:
            self.labels[row["account_id"]].append(bool(row["is_fraud"]))
            if row["device_id"]:
                self.devices[row["account_id"]].add(row["device_id"])
                self.users[row["device_id"]].add(row["account_id"])

    def distances(self, account):
        hops, queue = {account: 0}, [account]
        for current in queue:
            for device in self.devices[current]:
                for neighbour in self.users[device] - hops.keys():
                    hops[neighbour] = hops[current] + 1
                    queue.append(neighbour)
        return hops


def test_device_rings_match_connected_components(spark, network, at_either_size):
    expected = []
    for account in network.labels:
        ring = network.distances(account)
        devices = set().union(*(network.devices[member] for member in ring))
        fraud_count = sum(sum(network.labels[member]) for member in ring)
        expected.append((account, min(ring), len(ring), len(devices), fraud_count))
    assert_same_rows(queries.device_rings(spark, network.dataset).collect(), expected)


def test_fraud_exposure_hops_match_shortest_paths(spark, network, at_either_size):
    expected = []
    for account in network.labels:
        distances = network.distances(account).items()
        fraud_sources = [
            (hops, other) for other, hops in distances if any(network.labels[other])
        ]
        expected.append((account, *min(fraud_sources, default=(None, None))))
    assert_same_rows(
        queries.fraud_exposure_hops(spark, network.dataset).collect(), expected
    )


def test_risk_propagation(spark, network, at_either_size):
    fraud_rates = {account: fmean(labels) for account, labels in network.labels.items()}
    scores = dict(fraud_rates)
    for _ in range(10):
        device_scores = {
            device: fmean(map(scores.get, users))
            for device, users in network.users.items()
        }
        for account in fraud_rates:
            if devices := network.devices[account]:
                scores[account] = 0.15 * fraud_rates[account] + 0.85 * fmean(
                    map(device_scores.get, devices)
                )
    expected = [
        (
            account_id,
            len(network.devices[account_id]),
            fraud_rates[account_id],
            scores[account_id],
        )
        for account_id in fraud_rates
    ]
    assert_same_rows(
        queries.fraud_risk_propagation(spark, network.dataset).collect(), expected
    )
