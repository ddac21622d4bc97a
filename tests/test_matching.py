"""Tests for fuzzy name matching and connected components against brute-force reference implementations."""

import string
from collections import defaultdict
from itertools import combinations, product
from random import Random

import pytest

from tallymill.operators.components import connected_components
from tallymill.operators.similarity import find_one_edit_pairs
from tallymill.plans import matching
from tests.compare import assert_rows_equal
from tests.frames import read_rows


def is_one_edit_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y),
        min(len(a), len(b)),
    )
    return (
        a[prefix_len + 1 :] in (b[prefix_len + 1 :], b[prefix_len:])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def reference_one_edit_pairs(texts) -> list[tuple[str, str]]:
    return [pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)]


def reference_connected_components(links_by_member: dict) -> list[set]:
    """Return connected components using breadth-first search, treating members that share a link as adjacent."""
    members_by_link = defaultdict(set)
    for member, links in links_by_member.items():
        for link in links:
            members_by_link[link].add(member)
    unvisited, components = set(links_by_member), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for link in links_by_member[member]
                for other in members_by_link.pop(link, ())
            } & unvisited
            unvisited -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def test_one_edit_pairs_match_reference_for_short_and_long_strings(frame):
    texts = {
        "".join(chars)
        for length in range(5)
        for chars in product("ab😀", repeat=length)
    }
    for length in (30, 31, 32, 33, 63, 64, 65, 127, 128, 129, 5000):
        base_text = "".join(Random(length).choices("aé😀", k=length))
        for edit_pos in (
            0,
            1,
            length // 2 - 1,
            length // 2,
            length // 2 + 1,
            length - 1,
            length,
        ):
            prefix = base_text[:edit_pos]
            suffix = base_text[edit_pos:]
            texts |= {
                base_text,
                prefix + suffix[1:],
                prefix + "x" + suffix,
                prefix + "y" + suffix[1:],
                prefix + "zz" + suffix[1:],
            }
    pairs = find_one_edit_pairs(
        frame([(text,) for text in texts], "text string"), "text"
    )
    assert_rows_equal(pairs, [((a,), (b,)) for a, b in reference_one_edit_pairs(texts)])


def test_finds_one_edit_pairs_in_40k_character_names(frame):
    name = "".join(Random(1).choices("aé😀", k=40_000))
    df = frame([(name,), (f"{name[:123]}{name[124:]}",), (name[::-1],)], "text string")
    assert find_one_edit_pairs(df, "text").count() == 1


def test_similar_customer_names(spark, any_dir):
    ids_by_name = defaultdict(set)
    for row in read_rows(any_dir, "customer_accounts"):
        if name := (row["customer_name"] or "").strip(" ").lower():
            ids_by_name[name] |= {row["customer_id"]} - {None}
    expected = [
        (a, b, len(ids_by_name[a]), len(ids_by_name[b]))
        for a, b in reference_one_edit_pairs(ids_by_name)
    ]
    assert expected
    assert_rows_equal(matching.similar_customer_names(spark, any_dir), expected)


@pytest.mark.parametrize("remainder_edges", [0, 100, 10_000])
def test_connected_components_on_path_star_and_random_graphs(frame, remainder_edges):
    rng = Random(5)
    edges = [(n, n + 1) for n in range(500)] + [(1000, n) for n in range(1001, 1400)]
    edges += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    labels = connected_components(
        frame([*edges, *edges, (9, 9), (7, None)], "a int, b int"), remainder_edges
    )

    vertices_by_label = defaultdict(list)
    edges_by_vertex = defaultdict(list)
    for vertex, label in labels.collect():
        vertices_by_label[label].append(vertex)
    for edge in edges:
        for endpoint in edge:
            edges_by_vertex[endpoint].append(edge)
    assert sorted(map(sorted, vertices_by_label.values())) == sorted(
        map(sorted, reference_connected_components(edges_by_vertex))
    )


def test_user_identity_groups(spark, any_dir, at_any_size):
    links_by_login = {}
    for user in read_rows(any_dir, "stored_users"):
        normalized_email = user["email"].translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        links = [
            ("name", user["username"]),
            ("mail", "" if normalized_email.endswith(".invalid") else normalized_email),
        ]
        links_by_login[user["username"], user["email"]] = [
            link for link in links if link[1]
        ]
    expected = [
        (*login, *min(group), len(group))
        for group in reference_connected_components(links_by_login)
        for login in group
    ]
    assert_rows_equal(matching.user_identity_groups(spark, any_dir), expected)


def test_linked_customer_accounts(spark, any_dir, at_any_size):
    orders_by_customer = defaultdict(set)
    for row in read_rows(any_dir, "order_feed") + read_rows(
        any_dir, "reporting_orders"
    ):
        if row["customer_id"] is not None:
            orders_by_customer[row["customer_id"]] |= {row["order_id"]} - {None}
    expected = [
        (member, min(group), len(group))
        for group in reference_connected_components(orders_by_customer)
        for member in group
    ]
    assert_rows_equal(matching.linked_customer_accounts(spark, any_dir), expected)
