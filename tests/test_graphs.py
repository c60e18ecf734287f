"""Tests for connected components, root ancestors and the jobs that use them, checked against brute-force results."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import pytest

from firmatlas.operators.ancestors import find_root_ancestors
from firmatlas.operators.components import EDGES_PER_TASK_CONF_KEY, connected_components
from firmatlas.plans import geography, networks
from firmatlas.plans.payloads_sql import OFFICERS_SQL
from firmatlas.plans.sites_sql import LOCATED_SITES_SQL
from firmatlas.session import temporary_settings
from tests import brute_force
from tests.helpers import assert_same_rows, fetch_sql_rows


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chain_star_cycle_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(5)
    nodes = rng.sample(range(2**62), 500)
    edges = [
        *pairwise(nodes[:200]),
        *[(nodes[200], leaf) for leaf in nodes[201:350]],
        *pairwise([*nodes[350:380], nodes[350]]),
        *[rng.sample(nodes[380:], 2) for _ in range(60)],
    ]
    df = spark.createDataFrame(
        [*edges, *[(b, a) for a, b in edges[:20]], (-1, -1)], "a bigint, b bigint"
    )

    nodes_by_component = {}
    for node, component in connected_components(df, edges_per_task).collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_root_ancestors_of_long_chain_and_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 65)]
    cyclic_edges = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (104, 103),
        (200, 201),
        (201, 200),
    ]
    expected = [(node, parent, 0, node) for node, parent in chain_edges] + [
        (*edge, None, None) for edge in cyclic_edges
    ]
    assert_same_rows(
        find_root_ancestors(
            spark.createDataFrame(chain_edges + cyclic_edges, "node int, parent int")
        ),
        expected,
    )


@pytest.fixture
def any_tables(spark, any_tables):
    """Yield the shared tables with an edges-per-task limit low enough to force contraction passes on the sample graphs."""
    with temporary_settings(spark, {EDGES_PER_TASK_CONF_KEY: "60"}):
        yield any_tables


def test_company_groups(spark, any_tables):
    company_officers = []
    for siren, *fields in fetch_sql_rows(
        any_tables,
        f"SELECT siren, nom, prenoms, annee_de_naissance FROM ({OFFICERS_SQL})",
    ):
        officer_key = tuple(brute_force.strip(field).lower() for field in fields)
        company_officers.append((siren, officer_key if all(officer_key) else None))
    assert_same_rows(
        networks.company_groups(spark, any_tables),
        brute_force.groups_by_shared_values(company_officers),
    )


def test_contact_clusters(spark, any_tables):
    contacts = []
    for siret, phone, email in fetch_sql_rows(
        any_tables,
        "SELECT siret, telephone, email FROM certifications WHERE siret <> ''",
    ):
        phone = re.sub("[^0-9]", "", phone or "")
        email = brute_force.strip(email).lower()
        contacts.append(
            (siret.rjust(14, "0"), phone if len(phone) == 10 and int(phone) else None)
        )
        contacts.append((siret.rjust(14, "0"), email if "@" in email else None))
    assert_same_rows(
        networks.contact_clusters(spark, any_tables),
        brute_force.groups_by_shared_values(contacts),
    )


@pytest.mark.parametrize("min_sites", [1, 3])
def test_business_zones(spark, any_tables, min_sites):
    sites_per_cell = Counter(
        fetch_sql_rows(
            any_tables, f"SELECT x // 1000, y // 1000 FROM ({LOCATED_SITES_SQL})"
        )
    )
    dense_cells = {
        cell for cell, site_count in sites_per_cell.items() if site_count >= min_sites
    }
    neighbor_pairs = [
        ((x, y), (x + dx, y + dy))
        for x, y in dense_cells
        for dx, dy in product((-1, 0, 1), repeat=2)
    ]
    zones = brute_force.find_connected_components(
        dense_cells, [pair for pair in neighbor_pairs if pair[1] in dense_cells]
    )
    expected = [
        (*min(zone), len(zone), sum(sites_per_cell[cell] for cell in zone))
        for zone in zones
    ]
    assert_same_rows(
        geography.business_zones(spark, any_tables, min_sites=min_sites), expected
    )
