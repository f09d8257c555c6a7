"""Compare the graph algorithms with pure Python reference implementations."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.builders import create_dataframe, read_rows, record, write_tables
from tests.comparing import query_reference_rows, collect_row_counts
from tollbook.fraud import networks, queries
from tollbook.operators.graph import page_rank
from tollbook.session import session_options


@pytest.fixture(params=["sample", "awkward"])
def folder(request, supplied, awkward) -> str:
    if request.param == "sample":
        return str(supplied / "sf0.01")
    request.getfixturevalue("as_if_large")
    return awkward


def dials(folder: str, **filters) -> tuple[set, Counter]:
    records = [
        row for row in query_reference_rows(folder, "dialled_records") if row["un"]
    ]
    phones = {row["un"] for row in records}
    return phones, Counter(
        (row["un"], row["dialled"])
        for row in records
        if row["dir"] == 1 and row["dialled"] in phones and row["dialled"] != row["un"]
        if filters.items() <= row.items()
    )


def build_undirected_graph(weights: Counter) -> dict[str, Counter]:
    adjacency = defaultdict(Counter)
    for (src, dst), weight in weights.items():
        adjacency[src][dst] += weight
        adjacency[dst][src] += weight
    return adjacency


def shortest_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node].keys() - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_roots(rows: list[dict]) -> Counter:
    accounts = defaultdict(list)
    for row in rows:
        accounts[row["phone"]] += [row["un"]] if row["un"] else []
    expected = Counter()
    for phone in filter(None, accounts):
        path = [phone]
        while (parent := min(accounts.get(path[-1]) or path[-1:])) not in path:
            path.append(parent)
        if parent == path[-1]:
            expected[phone, parent, len(path) - 1, "rooted"] += 1
        else:
            expected[
                phone, None, None, "in_loop" if parent == phone else "into_loop"
            ] += 1
    return expected


def reference_rings(folder: str) -> Counter:
    edges = Counter()
    for row in read_rows(folder, "cdr"):
        match = re.search(r"SRC\|([^,]+),[0-9]", row["log"] or "")
        if (
            row["dir"] == 1
            and row["un"]
            and match
            and re.fullmatch("[A-Za-z0-9.:-]+", match[1])
        ):
            edges[("phone", row["un"]), ("address", match[1])] = 1
    adjacency = build_undirected_graph(edges)
    expected = Counter()
    for phone, _ in edges:
        component = shortest_distances(adjacency, phone)
        phones = [name for kind, name in component if kind == "phone"]
        expected[phone[1], min(phones), len(phones), len(component) - len(phones)] = 1
    return expected


def test_account_roots(spark, folder):
    expected = reference_roots(read_rows(folder, "un_data"))
    assert collect_row_counts(queries.account_chain_roots(spark, folder)) == expected


def test_account_roots_with_long_chains_and_cycles(spark):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [(f"tail{n + 1}", f"tail{n}") for n in range(700)] + [
        ("tail0", "loop64-0")
    ]
    edges += [
        (f"loop{k}-{n}", f"loop{k}-{(n + 1) % k}")
        for k in (2, 37, 64)
        for n in range(k)
    ]
    rows = [{"phone": phone, "un": account} for phone, account in edges]
    assert collect_row_counts(
        networks.resolve_account_roots(create_dataframe(spark, "un_data", rows))
    ) == reference_roots(rows)


def test_address_rings(spark, folder):
    assert collect_row_counts(
        queries.shared_address_rings(spark, folder)
    ) == reference_rings(folder)


def test_address_rings_with_single_long_chain(spark, tmp_path):
    phones = Random(1).sample(range(1_000), 400)
    rows = [
        record(2 * n + offset, un=str(phone), log=f"SRC|host-{n + offset},1")
        for n, phone in enumerate(phones)
        for offset in (0, 1)
    ]
    folder = write_tables(tmp_path, cdr=rows)
    assert collect_row_counts(
        queries.shared_address_rings(spark, folder)
    ) == reference_rings(folder)


def test_distance_to_fraud(spark, folder):
    phones, weights = dials(folder)
    fraud_phones = {
        row["phone"]
        for row in read_rows(folder, "fraud_labels")
        if row["is_fraud"] == 1
    }
    adjacency = build_undirected_graph(weights)
    hops_by_source = {
        source: shortest_distances(adjacency, source)
        for source in fraud_phones & phones
    }
    expected = Counter()
    for phone in phones:
        candidates = [
            (hops[phone], source)
            for source, hops in hops_by_source.items()
            if phone in hops
        ]
        expected[phone, *min(candidates, default=(None, None))] = 1
    assert collect_row_counts(queries.fraud_contact_distance(spark, folder)) == expected


def test_influence(spark, folder):
    phones, weights = dials(folder, type=1, result=1280)
    out_weights = Counter(caller for caller, _ in weights.elements())
    scores = dict.fromkeys(phones, 1 / len(phones))
    for _ in range(20):
        dangling_mass = sum(scores[phone] for phone in phones - out_weights.keys())
        contributions = dict.fromkeys(phones, dangling_mass / len(phones))
        for (caller, callee), weight in weights.items():
            contributions[callee] += scores[caller] * weight / out_weights[caller]
        scores = {
            phone: 0.15 / len(phones) + 0.85 * contributions[phone] for phone in phones
        }

    result = queries.subscriber_influence(spark, folder).collect()
    assert {row.un: row.score for row in result} == pytest.approx(scores, rel=1e-10)
    caller_counts = Counter({row.un: row.callers for row in result})
    assert caller_counts == Counter(callee for _, callee in weights)


def test_scores_are_not_broadcast_when_cumulative_size_exceeds_threshold(
    spark, written_plans
):
    nodes = spark.range(10_000).toDF("node")
    edges = nodes.selectExpr("node AS src", "(node + 1) % 10000 AS dst", "1 AS weight")
    # A single iteration's scores fit under this broadcast threshold.
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "150000"}):
        scores = page_rank(nodes, edges, iterations=5, damping=0.85).collect()
    assert [row.score for row in scores] == pytest.approx([1e-4] * 10_000)
    iteration_plans = [plan for plan in written_plans if "received#" in plan]
    assert len(iteration_plans) == 5 and not any(
        "Broadcast" in plan for plan in iteration_plans
    )


def test_communities(spark, folder):
    phones, weights = dials(folder)
    adjacency, labels = build_undirected_graph(weights), {
        phone: phone for phone in phones
    }

    def select_label(phone: str) -> str:
        votes = Counter({labels[phone]: max(adjacency[phone].values(), default=1)})
        for neighbour, weight in adjacency[phone].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    for _ in range(10):
        labels = {phone: select_label(phone) for phone in phones}
    sizes = Counter(labels.values())
    expected = Counter((phone, label, sizes[label]) for phone, label in labels.items())
    assert collect_row_counts(queries.calling_communities(spark, folder)) == expected
