"""Test k-means and archetype assignment against NumPy reference implementations."""

import numpy as np
import pytest

from payatlas.models import archetypes, segments
from payatlas.models.archetypes import (
    COST_TRAPS,
    GROWTH_ZONES,
    HIDDEN_GEMS,
    WEALTH_HUBS,
)
from payatlas.models.kmeans import (
    TooFewPointsError,
    fit_kmeans,
    refine_centres,
    fit_restarts,
)
from payatlas.models.scaling import Scaler
from payatlas.models.seeding import seed_centres
from payatlas.operators.economics import geo_economics
from payatlas.queries import archetypes as queries
from tests.support import (
    assert_same_rows,
    data_folder,
    make_df,
    postings,
    collect_sorted,
    table,
)


def standardize(values):
    values = np.asarray(values, dtype=float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def run_lloyd(points, centres):
    """Run Lloyd's algorithm to convergence and return the cluster labels."""
    centres, labels = np.array(centres, dtype=float), None
    while True:
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        if np.array_equal(labels, nearest):
            return labels
        labels, sizes = nearest, np.bincount(nearest, minlength=len(centres))
        totals = np.transpose(
            [np.bincount(labels, axis, len(centres)) for axis in points.T]
        )
        centres[sizes > 0] = totals[sizes > 0] / sizes[sizes > 0, None]


def distances_to_means(points, labels):
    means = [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
    return ((points[:, None] - means) ** 2).sum(axis=2)


def assert_good_clustering(points, labels, k, slack, settled_share=1.0):
    """Assert that the labels form `k` converged clusters with near-optimal cost.

    At least `settled_share` of the points must be assigned to their nearest centre, and the cost
    must be at most `slack` times the best of 200 random restarts. Return each point's squared
    distance to its assigned centre.
    """
    assert set(labels) == set(range(k))
    distances = distances_to_means(points, labels)
    point_costs = distances[np.arange(len(points)), labels]
    assert np.mean(point_costs <= distances.min(axis=1) + 1e-9) >= settled_share

    rng = np.random.default_rng(0)
    restarts = (
        run_lloyd(points, rng.choice(points, k, replace=False)) for _ in range(200)
    )
    assert point_costs.sum() <= slack * min(
        distances_to_means(points, r).min(axis=1).sum() for r in restarts
    )
    return point_costs


def test_scaler_maps_constant_feature_to_zero_and_drops_incomplete_rows(spark):
    df = make_df(
        spark, "x double, y double", [(1, 0.1), (3, 0.1), (2, 0.1), (100, None)]
    )
    scaled = Scaler.fit(df, ["x", "y"]).transform(df, ["a", "b"])
    assert np.allclose(
        collect_sorted(scaled, "a", "b"), [(-(1.5**0.5), 0), (0, 0), (1.5**0.5, 0)]
    )


def test_kmeans_finds_small_outlier_cluster_in_large_dataset(spark):
    rng = np.random.default_rng(1)
    true_labels = np.repeat([0, 1, 2], [8192, 8192, 3])
    points = np.array([[0, 0], [10, 0], [5, 500]])[true_labels] + rng.normal(
        size=(len(true_labels), 2)
    )
    df = make_df(spark, "x double, y double, planted int", zip(*points.T, true_labels))
    clustered = fit_kmeans(df, ["x", "y"], k=3).assign(df)
    matches = collect_sorted(clustered.select("planted", "cluster_id").distinct())
    assert (
        len(matches)
        == len(dict(matches))
        == len({cluster for _, cluster in matches})
        == 3
    )


def test_kmeans_selects_lowest_cost_of_ten_restarts_converged_on_all_rows(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(0, 50, (12, 2)), 500, axis=0) + rng.normal(
        size=(6000, 2)
    )
    df = make_df(spark, "x double, y double", points)
    restarts = fit_restarts(df, ["x", "y"], [4])
    assert len(restarts) == 10 and all(
        r.drift < 1e-9 and r.sizes.sum() == 6000 for r in restarts
    )
    costs = sorted(restart.cost for restart in restarts)
    assert costs[0] < 0.99 * costs[-1]
    assert fit_kmeans(df, ["x", "y"], k=4).cost == pytest.approx(costs[0])


def test_initial_centres_are_input_points_sampled_without_sorting(
    spark, collected_plans
):
    points = np.random.default_rng(3).normal(size=(200, 3))
    df = make_df(spark, "x double, y double, z double", points)
    initial_centres = seed_centres(
        df, Scaler.fit(df, df.columns), k=4, restarts=3, seed=42
    )
    assert collected_plans and not any("Sort" in plan for plan in collected_plans)
    assert len(initial_centres) == 3
    for centres in initial_centres:
        distances = np.abs(centres[:, None] - standardize(points)).max(axis=2)
        assert (
            distances.min(axis=1).max() < 1e-9
            and len(set(distances.argmin(axis=1))) == 4
        )


def test_ties_resolve_to_first_centre_and_empty_clusters_keep_their_centres(spark):
    df = make_df(spark, "x double", [(-1,), (1,)])
    result = refine_centres(df, ["x"], np.array([[0.0], [0.0], [9.0]]))
    assert (result.sizes.tolist(), result.centres.ravel().tolist()) == (
        [2, 0, 0],
        [0, 0, 9],
    )


@pytest.mark.parametrize("values", [[], [1, 2, 3, 3, 3, None]])
def test_kmeans_raises_on_too_few_distinct_rows(spark, values):
    with pytest.raises(TooFewPointsError, match="4 clusters"):
        fit_kmeans(
            make_df(spark, "x double", ([value] for value in values)), ["x"], k=4
        )


@pytest.mark.parametrize(
    ("expenses", "names"),
    [
        ((3, 6, 2, 5), [HIDDEN_GEMS, WEALTH_HUBS, GROWTH_ZONES, COST_TRAPS]),
        ((6, 5, 3, 2), [WEALTH_HUBS, HIDDEN_GEMS, COST_TRAPS, GROWTH_ZONES]),
    ],
)
def test_clusters_are_named_by_quadrant_with_salary_fallback(expenses, names):
    means = dict(enumerate(zip((22, 21, 18, 17), expenses)))
    assert archetypes.name_archetypes(means) == dict(enumerate(names))


def test_city_clusters(market, clusters):
    assert_same_rows(clusters.drop("cluster_id", "archetype"), market.city_mart)
    cities = clusters.toPandas()
    complete = cities.dropna(subset=list(archetypes.CITY_FEATURES))
    assert (
        cities.cluster_id.count()
        == cities.archetype.count()
        == len(complete)
        < len(cities)
    )
    points = standardize(complete[list(archetypes.CITY_FEATURES)])
    assert_good_clustering(points, complete.cluster_id.to_numpy(int), k=4, slack=1.1)

    means = complete.groupby("cluster_id")[
        ["avg_salary_lpa", "estimated_expenses_lpa"]
    ].mean()
    names = archetypes.name_archetypes(dict(enumerate(map(tuple, means.to_numpy()))))
    summary = queries.cluster_archetypes(market.spark, market.folder)
    assert dict(collect_sorted(summary, "cluster_id", "archetype")) == names
    actual_means = collect_sorted(summary, "cluster_id", "mean_salary", "mean_expenses")
    assert np.allclose(actual_means, means.reset_index())


def test_city_clusters_do_not_depend_on_partitioning(market, clusters):
    assert_same_rows(
        archetypes.city_clusters(market.city_mart.repartition(5)), clusters
    )


def test_filters_do_not_change_city_archetypes(market, clusters):
    stats = archetypes.archetype_city_stats(
        geo_economics(market.filtered_cities), clusters
    )
    deduplicated = (
        clusters.toPandas().sort_values("location_tier").drop_duplicates("city")
    )
    expected = dict(zip(deduplicated.city, deduplicated.archetype))
    assert all(
        name == expected.get(city)
        for city, name in collect_sorted(stats, "city", "archetype")
    )


def test_cluster_count_sweep(market):
    scores = archetypes.city_feature_scores(market.city_mart).toPandas()
    sweep = (
        queries.cluster_count_sweep(market.spark, market.folder)
        .toPandas()
        .merge(scores)
    )
    assert sweep.groupby("k").size().to_dict() == dict.fromkeys(
        range(2, 9), len(scores)
    )
    for k, group in sweep.groupby("k"):
        points = group.filter(like="_z").to_numpy()
        point_costs = assert_good_clustering(
            points, group.cluster_id.to_numpy(), k, slack=1.3
        )
        assert np.allclose(group.squared_distance, point_costs) and np.allclose(
            group.total_cost, point_costs.sum()
        )


@pytest.mark.parametrize(("cities", "counts"), [(1, []), (3, [(2,), (3,)])])
def test_sweep_caps_k_at_distinct_city_count(clusters, cities, counts):
    sweep = archetypes.cluster_count_sweep(
        clusters.dropna().drop("cluster_id").limit(cities)
    )
    assert collect_sorted(sweep.select("k").distinct()) == counts


def test_employer_clusters(spark):
    employers = queries.employer_clusters(spark, data_folder("sf0.1")).toPandas()
    assert employers.employer.is_unique
    assert all(name == name.strip() != "" for name in employers.employer)
    assert employers.cluster_id.isna().equals(employers.avg_rating.isna())
    rated = employers.dropna().assign(size=lambda df: np.log1p(df.postings))
    points = standardize(rated[["avg_salary", "avg_expenses", "avg_rating", "size"]])
    assert_good_clustering(
        points, rated.cluster_id.to_numpy(int), k=4, slack=1.1, settled_share=0.99
    )


def test_role_markets_match_lloyd_seeded_from_quadrants(spark):
    markets = queries.role_market_archetypes(spark, data_folder("sf0.01")).toPandas()
    initial_centres = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
    labels = run_lloyd(
        standardize(markets[["avg_salary", "expenses"]]), initial_centres
    )
    assert markets.postings.min() == 5
    assert markets.archetype.tolist() == [
        archetypes.ARCHETYPES[label] for label in labels
    ]


def test_employer_names_are_trimmed_and_unrated_employers_have_null_cluster(spark):
    postings_df = postings(
        spark,
        {
            "company": "\tAcme\xa0",
            "salary_lpa": 30.0,
            "company_rating": None,
            "city": "Unpriced",
        },
        *(
            {"company": name, "job_id": None}
            for name in ("Acme", "acme", " ", "", None)
        ),
        {"company": "Bolt", "salary_lpa": -1.0},
        {"company": "Core", "company_rating": 0.0},
        {"company": "Dark", "company_rating": None},
    )
    costs = table(spark, "city_costs", {"city": "Alpha", "estimated_expenses_lpa": 6.0})
    employers = collect_sorted(segments.employer_clusters(postings_df, costs))
    assert [row[:-1] for row in employers] == [
        ("Acme", 2, 20, 5, 4),
        ("Bolt", 1, -1, 6, 4),
        ("Core", 1, 10, 6, 0),
        ("Dark", 1, 10, 6, None),
        ("acme", 1, 10, 6, 4),
    ]
    assert employers[3][-1] is None and {row[-1] for row in employers} == {
        0,
        1,
        2,
        3,
        None,
    }


def test_role_markets_require_title_expenses_and_min_postings(spark):
    salary_by_title = {"Rich": 30.0, "Poor": 5.0, None: 99.0}
    records = [
        {"job_title": title, "salary_lpa": salary, "city": city}
        for title, salary in salary_by_title.items()
        for city in ("Dear", "Remote", "Unknown", "Unlisted")
    ]
    postings_df = postings(
        spark, *records * 5, *[{"job_title": "Rare", "city": "Dear"}] * 4
    )
    expenses = {"Dear": 8.0, "Remote": 2.0, "Unknown": None}
    costs = table(
        spark, "city_costs", *((c, None, None, None, e) for c, e in expenses.items())
    )
    markets = segments.role_market_archetypes(postings_df, costs)
    assert collect_sorted(markets, "job_title", "city", "archetype") == [
        ("Poor", "Dear", COST_TRAPS),
        ("Poor", "Remote", GROWTH_ZONES),
        ("Rich", "Dear", WEALTH_HUBS),
        ("Rich", "Remote", HIDDEN_GEMS),
    ]
