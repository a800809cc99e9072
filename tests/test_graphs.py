"""Test identity graphs, journey paths and Markov attribution against brute-force results."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby, pairwise

import pytest

from funnelmart.jobs import load_expected_sql
from funnelmart.operators.identity import connected_components, build_identity_edges
from funnelmart.operators.journeys import get_top_paths
from funnelmart.operators.markov import (
    count_channel_transitions,
    compute_removal_effects,
)
from funnelmart.plans.attribution import attribution_markov
from funnelmart.sources.raw import CONTACTS, CONVERSIONS, TOUCHPOINTS
from tests.support import (
    assert_tables_equal,
    to_multiset,
    make_df,
    parse_timestamp,
    run_sql,
)

TRANSITIONS_SCHEMA = "origin string, channel string, steps bigint, winning_steps bigint"


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_chain_star_and_cliques(spark):
    nodes = [f"user {n}" for n in random.Random(0).sample(range(10_000), 700)]
    groups = [nodes[:300], nodes[300:690], nodes[690:692], nodes[692:]]
    edges = [
        *pairwise(groups[0]),
        *((groups[1][0], leaf) for leaf in groups[1]),
        tuple(groups[2]),
    ]
    edges += [(a, b) for a in groups[3] for b in groups[3]]
    components_df = connected_components(
        make_df(spark, "node string, other string", edges)
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(group)) for group in groups for node in group
    )


def test_shared_device_produces_at_most_one_edge_per_user(spark):
    contacts = [{"user_id": f"user {n}", "device_id": "front desk"} for n in range(500)]
    assert build_identity_edges(make_df(spark, CONTACTS, contacts)).count() <= len(
        contacts
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("top", [1, 2, 10])
def test_top_paths_ranks_split_and_unsplit_journeys_consistently(spark, top):
    journeys = {
        "long with a short path": ([1] * 200 + [2] * 200, 1),
        "short": ([1, 2], 2),
        "frequent": ([2], 2),
        "long and winding": ([1, 1, 2, 3] * 100, 1),
    }
    touches, conversions = [], []
    for user_id, (campaign_ids, win_count) in journeys.items():
        conversions += [
            (None, "2025-02-01", None, user_id, "Closed Won", 10)
        ] * win_count
        for campaign_id in campaign_ids:
            touched_at = parse_timestamp("2025-01-01") + dt.timedelta(
                minutes=len(touches)
            )
            touches.append((len(touches), user_id, touched_at, campaign_id))
    channels_df = make_df(
        spark, "campaign_id bigint, channel string", [(1, "Ads"), (2, "Email")]
    )
    paths_df = get_top_paths(
        make_df(spark, CONVERSIONS, conversions),
        make_df(spark, TOUCHPOINTS, touches),
        channels_df,
        top=top,
    )
    expected = [
        (1, "Ads > Email", 3, 30, 404 / 3),
        (2, "Email", 2, 20, 1),
        (3, " > ".join(["Ads", "Email", "Unknown"] * 100), 1, 10, 400),
    ]
    assert to_multiset(paths_df) == to_multiset(expected[:top])


def test_top_paths_returns_full_path_for_million_touch_journey(spark):
    touches_df = spark.range(1_000_000).selectExpr(
        "id AS touchpoint_id",
        "'busy' AS user_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS touched_at",
        "1 + (id div 1000) % 2 AS campaign_id",
    )
    conversions_df = make_df(
        spark, CONVERSIONS, [(1, "2025-02-01", None, "busy", "Closed Won", 10)]
    )
    channels_df = make_df(
        spark, "campaign_id bigint, channel string", [(1, "Ads"), (2, "Email")]
    )
    expected_path = " > ".join(["Ads", "Email"] * 500)
    assert to_multiset(
        get_top_paths(conversions_df, touches_df, channels_df)
    ) == to_multiset([(1, expected_path, 1, 10, 1_000_000)])


def conversion_probability(paths, removed_channel=None):
    """Compute the Markov chain's conversion probability by fixed-point iteration."""
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probs = {True: 1.0}
    for _ in range(3000):
        next_probs = Counter({True: 1.0})
        for (state, next_state), count in transition_counts.items():
            if state != removed_channel:
                next_probs[state] += (
                    count / outgoing_counts[state] * probs.get(next_state, 0.0)
                )
        probs = next_probs
    return probs[("start",)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_removal_effects_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    touches = run_sql(
        f"""SELECT user_id, won_on IS NOT NULL AS won, channel
            FROM (SELECT DISTINCT * FROM event_touchpoints_raw WHERE user_id IS NOT NULL)
            JOIN ({load_expected_sql("dim_campaigns")}) USING (campaign_id)
            LEFT JOIN (SELECT user_id, min(conversion_date) AS won_on FROM conversion_raw
                       WHERE conversion_type = 'Closed Won' GROUP BY ALL) USING (user_id)
            WHERE channel IS NOT NULL AND touched_at::DATE <= ifnull(won_on, 'infinity')
            ORDER BY user_id, touched_at, touchpoint_id""",
        data_dir,
    ).to_pylist()
    paths = [
        [("start",), *(touch["channel"] for touch in user_touches), won]
        for (_, won), user_touches in groupby(
            touches, lambda touch: (touch["user_id"], touch["won"])
        )
    ]
    visits = Counter(touch["channel"] for touch in touches)
    base_prob = conversion_probability(paths)
    probs_after_removal = {
        channel: conversion_probability(paths, channel) for channel in visits
    }
    effects = {
        channel: 1 - prob / base_prob for channel, prob in probs_after_removal.items()
    }
    wins_per_effect = sum(path[-1] for path in paths) / sum(effects.values())

    assert {
        row.channel: tuple(row)[1:]
        for row in attribution_markov(spark, data_dir).collect()
    } == {
        channel: pytest.approx(
            (
                visits[channel],
                base_prob,
                probs_after_removal[channel],
                effect,
                effect * wins_per_effect,
            )
        )
        for channel, effect in effects.items()
    }


def test_removal_effects_are_null_without_conversions(spark):
    transitions_df = make_df(
        spark, TRANSITIONS_SCHEMA, [(None, "Email", 2, 0), ("Email", "Email", 1, 0)]
    )
    assert to_multiset(compute_removal_effects(transitions_df)) == to_multiset(
        [("Email", 3, 0, 0, None, None)]
    )


def test_tiled_solver_handles_thousands_of_channels(spark):
    # The channels form a ring. Two paths start at each channel and move to the next one,
    # where one of them converts.
    num_channels = 2100
    ring = [(f"c{n}", f"c{(n + 1) % num_channels}", 2, 1) for n in range(num_channels)]
    starts = [(None, origin, 2, 1) for origin, *_ in ring]
    rows = compute_removal_effects(
        make_df(spark, TRANSITIONS_SCHEMA, ring + starts)
    ).collect()
    assert len({row.channel for row in rows}) == num_channels
    expected = pytest.approx((4, 0.5, 0.5 - 1 / num_channels, 2 / num_channels, 1))
    assert all(tuple(row)[1:] == expected for row in rows)


def test_removal_effects_are_independent_of_tile_size(spark, odd_tables):
    input_dfs = (table.read(spark, odd_tables) for table in (CONVERSIONS, TOUCHPOINTS))
    channels_df = make_df(
        spark, "campaign_id bigint, channel string", [(n, str(n)) for n in range(9)]
    )
    transitions_df = count_channel_transitions(*input_dfs, channels_df)
    assert_tables_equal(
        compute_removal_effects(transitions_df, tile_states=4),
        compute_removal_effects(transitions_df),
    )
