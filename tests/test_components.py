"""Tests for connected components and company entity resolution."""

import random

import pytest

from panelforge.operators.components import connected_components
from panelforge.plans.stocks.identifiers import resolve_companies
from panelforge.sources.literals import literal_table
from tests.building import collect_sorted_rows


def flood_fill(edges):
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return {frozenset(group) for group in groups}


@pytest.mark.parametrize("max_remaining_edges", [0, 40, 10**6])
def test_connected_components_match_flood_fill(spark, max_remaining_edges):
    rng = random.Random(5)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(120)]
    edges += [("hub", f"spoke{n}") for n in range(150)] + [("alone", "alone")]
    edges += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(100)]
    edges_df = literal_table(spark, edges, "source string, target string")

    nodes_by_component = {}
    labelled = collect_sorted_rows(connected_components(edges_df, max_remaining_edges))
    for node, component in labelled:
        nodes_by_component.setdefault(component, set()).add(node)
    assert {frozenset(group) for group in nodes_by_component.values()} == flood_fill(
        edges
    )
    assert len(labelled) == len({node for edge in edges for node in edge})


def test_resolve_companies_links_via_reports_but_not_across_identifier_types(spark):
    panel_df = literal_table(
        spark,
        [
            (-7, "50", "AAAAAAAA", None),
            (20, " 50 ", None, None),
            (30, None, " ", "BBBBBBBB"),
            (50, "AAAAAAAA", "aaaaaaaa", ""),
            (60, "", None, None),
        ],
        "stock_id long, firm_id string, cusip string, hdr_cusip string",
    )
    reports_df = literal_table(
        spark,
        [
            ("AAAAAAAA1", "001"),
            ("BBBBBBBB2", "001"),
            ("CCCCCCCC3", "002"),
            ("aaaaaaaa4", ""),
        ],
        "cusip string, gvkey string",
    )
    assert collect_sorted_rows(resolve_companies(panel_df, reports_df)) == [
        (-7, -7, 3, 2, 1),
        (20, -7, 3, 2, 1),
        (30, -7, 3, 2, 1),
        (50, 50, 1, 1, 0),
        (60, 60, 1, 0, 0),
    ]
