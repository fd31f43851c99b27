import random

import pytest

from mailscope.operators.components import MIN_HUB_DEGREE, connected_components
from mailscope.queries import analysis
from tests.helpers import assert_same_rows, fetch_sql_rows


def reference_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((components[a], components[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


@pytest.mark.parametrize("min_hub_degree", [2, MIN_HUB_DEGREE])
def test_connected_components_on_chains_hubs_and_random_edges(spark, min_hub_degree):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)),
        (5000, 5000),
    ]
    expected = [
        (node, min(members))
        for node, members in reference_connected_components(edges).items()
        if node != min(members)
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), min_hub_degree
    )
    assert_same_rows(roots_df.collect(), expected)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_campaigns_match_reference_components(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    emails = fetch_sql_rows(
        "-- uses: sender_domains, normalize_label, linked_hosts\n"
        "SELECT row_id, domain, host FROM sender_domains JOIN normalize_label USING (row_id) "
        "LEFT JOIN linked_hosts USING (row_id, label) WHERE label = 1",
        data_dir,
    )
    edges = [(domain, row_id) for row_id, domain, _ in emails]
    edges += [(domain, (host,)) for _, domain, host in emails if host]
    expected = []
    for domain, members in reference_connected_components(edges).items():
        if isinstance(domain, str):
            row_ids = [member for member in members if isinstance(member, int)]
            expected.append(
                (
                    domain,
                    min(row_ids),
                    sum(isinstance(member, str) for member in members),
                    len(row_ids),
                )
            )
    assert_same_rows(analysis.link_campaigns(spark, data_dir).collect(), expected)
