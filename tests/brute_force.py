"""Plain Python validation for jobs whose output cannot be reproduced by a SQL query.

Each ``check_NAME(rows, data_dir)`` recomputes the result by brute force or checks it against the job's guarantees.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np

from tests.support import assert_same_rows, select


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def haversine_miles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the pairwise distance matrix, in miles, between two lists of (lat, lon) points."""
    a = np.radians(a).reshape(-1, 1, 2)
    b = np.radians(b).reshape(1, -1, 2)
    hav = np.sin((a - b) / 2) ** 2
    angle = 2 * np.arcsin(
        np.sqrt(
            np.minimum(
                1, hav[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav[..., 1]
            )
        )
    )
    return angle * 6371008.8 / 1609


def tenths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.floor(haversine_miles(a, b) * 10 + 0.5).astype(int)


def _load_inhabited_cities(data_dir: str) -> tuple[list, np.ndarray, np.ndarray]:
    rows = select(
        data_dir,
        "SELECT city_id, lat, lon, count(*) FROM address_cities WHERE is_located GROUP BY ALL ORDER BY 1",
    )
    return (
        [row[0] for row in rows],
        np.array([row[1:3] for row in rows]),
        np.array([row[3] for row in rows]),
    )


def _load_customer_tags(data_dir: str) -> dict:
    return group_by_key(select(data_dir, "SELECT customer_id, tag FROM customer_tags"))


def _load_recipe_tags(data_dir: str) -> dict:
    return group_by_key(select(data_dir, "SELECT recipe_id, tag FROM carried_tags"))


def _last_arrival_date(data_dir: str):
    return select(data_dir, "SELECT max(loaded_at)::DATE FROM website_activity")[0][0]


def _greedy_max_coverage(
    coverage_sets: dict, weights: dict, max_picks: int
) -> list[tuple]:
    weights, selected = dict(weights), []
    while coverage_sets and len(selected) < max_picks:
        neg_gain, best = min(
            (-sum(weights.get(item, 0) for item in items), key)
            for key, items in coverage_sets.items()
        )
        if not neg_gain:
            break
        weights = {
            item: weight
            for item, weight in weights.items()
            if item not in coverage_sets[best]
        }
        selected.append((len(selected) + 1, best, -neg_gain, sum(weights.values())))
    return selected


def _validate_and_group_rankings(rows: Iterable[tuple]) -> dict:
    """Validate the ranks and scores of (key, rank, item, score) rows and return the set of items for each key."""
    rankings = defaultdict(list)
    for key, rank, item, score in sorted(rows):
        assert rank == len(rankings[key]) + 1 and math.isfinite(score)
        assert all(
            item != prev_item and score <= prev_score
            for prev_item, prev_score in rankings[key]
        )
        rankings[key].append((item, score))
    return {key: {item for item, _ in items} for key, items in rankings.items()}


def check_new_supplier_sites(rows: list, data_dir: str) -> None:
    ids, points, address_counts = _load_inhabited_cities(data_dir)
    covered = {
        row[0]
        for row in select(
            data_dir, "SELECT city_id FROM supplier_distances WHERE tenths <= 500"
        )
    }
    weights = {
        city: int(count)
        for city, count in zip(ids, address_counts)
        if city not in covered
    }
    coverage_sets = {
        city: {ids[i] for i in np.flatnonzero(tenths(point, points) <= 500)}
        for city, point in zip(ids, points)
    }
    assert_same_rows(rows, _greedy_max_coverage(coverage_sets, weights, 5))


def check_menu_cover(rows: list, data_dir: str) -> None:
    names = dict(select(data_dir, "SELECT recipe_id, recipe_name FROM recipe"))
    picks = _greedy_max_coverage(
        _load_recipe_tags(data_dir),
        Counter(map(min, _load_customer_tags(data_dir).values())),
        10,
    )
    assert_same_rows(
        rows,
        [(pick, recipe, names[recipe], *counts) for pick, recipe, *counts in picks],
    )


def check_capacity_supplier_assignment(rows: list, data_dir: str) -> None:
    """Compare with greedy nearest-first assignment, which is the stable matching as both sides rank pairs equally."""
    assignments = {
        row[0]: (None, None)
        for row in select(
            data_dir, "SELECT address_id FROM address_cities WHERE is_located"
        )
    }
    [(num_suppliers,)] = select(
        data_dir, "SELECT count(*) FROM supplier_cities WHERE is_located"
    )
    load = Counter()
    candidates_sql = "SELECT tenths, supplier_id, address_id FROM served_addresses WHERE tenths <= 1500 ORDER BY ALL"
    for distance, supplier, address in select(data_dir, candidates_sql):
        if assignments[address][0] is None and load[supplier] < math.ceil(
            len(assignments) / num_suppliers
        ):
            assignments[address] = (supplier, distance / 10)
            load[supplier] += 1
    assert_same_rows(
        rows, [(address, *assignment) for address, assignment in assignments.items()]
    )


def check_recipe_pagerank(rows: list, data_dir: str) -> None:
    views = select(
        data_dir,
        """SELECT DISTINCT session_id, event_timestamp, event_id, recipe_id FROM viewed_recipes
           WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL ORDER BY ALL""",
    )
    index = {recipe: i for i, recipe in enumerate(sorted({view[3] for view in views}))}
    edges = {
        (a[0], index[a[3]], index[b[3]])
        for a, b in pairwise(views)
        if a[0] == b[0] and a[3] != b[3]
    }
    source, target = (
        np.array([edge[endpoint] for edge in edges], dtype=int) for endpoint in (1, 2)
    )
    num_nodes = len(index)
    out_degree = np.bincount(source, minlength=num_nodes)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(300):
        contributions = 0.85 * np.bincount(
            target, scores[source] / out_degree[source], num_nodes
        )
        scores = contributions + (1 - contributions.sum()) / num_nodes
    assert [recipe for recipe, _ in sorted(rows)] == list(index)
    np.testing.assert_allclose([score for _, score in sorted(rows)], scores, rtol=1e-3)
    assert math.isclose(sum(score for _, score in rows), 1)


def check_approx_similar_customers(rows: list, data_dir: str) -> None:
    tags = _load_customer_tags(data_dir)
    assert (
        len({row[:2] for row in rows}) == len(rows)
        and max(Counter(row[0] for row in rows).values()) <= 5
    )
    for a, b, jaccard in rows:
        assert (
            a != b and jaccard == len(tags[a] & tags[b]) / len(tags[a] | tags[b]) >= 0.5
        )
    vocabulary = sorted(set().union(*tags.values()))
    tag_matrix = np.array(
        [[tag in tag_set for tag in vocabulary] for tag_set in tags.values()],
        dtype=np.float32,
    )
    sizes, expected_count = tag_matrix.sum(axis=1), 0
    for block in np.array_split(tag_matrix, len(tag_matrix) // 1000 + 1):
        is_similar = 3 * (block @ tag_matrix.T) >= block.sum(axis=1)[:, None] + sizes
        expected_count += np.minimum(is_similar.sum(axis=1) - 1, 5).sum()
    assert len(rows) == expected_count


def check_approx_unique_sessions(rows: list, data_dir: str) -> None:
    exact_rows = select(
        data_dir,
        """SELECT period, CASE period WHEN 'day' THEN event_timestamp
                                      WHEN 'week' THEN date_trunc('week', event_timestamp) END::DATE,
                  count(DISTINCT session_id), count(DISTINCT user_id)
           FROM website_activity, unnest(['day', 'week', 'all']) periods(period)
           WHERE event_timestamp IS NOT NULL GROUP BY ALL""",
    )
    for approx, exact in zip(sorted(rows), sorted(exact_rows), strict=True):
        assert approx[:2] == exact[:2]
        assert all(
            abs(estimate - n) <= (max(2, 0.05 * n) if n else 0)
            for estimate, n in zip(approx[2:], exact[2:])
        )


def check_approx_session_length_quantiles(rows: list, data_dir: str) -> None:
    exact_rows = select(
        data_dir,
        """SELECT session_date, list_sort(list(length_in_sec)) FROM session_metrics
           WHERE session_id IS NOT NULL AND session_date IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    for (day, num_sessions, *estimates), (expected_day, lengths) in zip(
        sorted(rows), exact_rows, strict=True
    ):
        assert (day, num_sessions) == (
            expected_day,
            len(lengths),
        ) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                estimate
                in lengths[
                    max(math.floor((q - 0.005) * num_sessions) - 1, 0) : math.ceil(
                        (q + 0.005) * num_sessions
                    )
                ]
            )


def check_approx_top_recipes(rows: list, data_dir: str) -> None:
    views = select(
        data_dir,
        """SELECT date_trunc('week', event_date)::DATE, recipe_id FROM event_fields
           WHERE event_date IS NOT NULL AND recipe_id IS NOT NULL""",
    )
    counts = Counter(views)
    totals = Counter(week for week, _ in views)
    result_keys = {row[:2] for row in rows}
    assert len(result_keys) == len(rows) and result_keys >= {
        key for key, count in counts.items() if count >= 0.005 * totals[key[0]]
    }
    for week, recipe, estimate, total in rows:
        assert total == totals[week] and counts[week, recipe] >= 0.004 * total
        assert abs(estimate - counts[week, recipe]) <= 0.001 * total


def check_approx_tag_audience_overlap(rows: list, data_dir: str) -> None:
    audiences = group_by_key(
        select(
            data_dir,
            """SELECT DISTINCT tag, user_id FROM viewed_recipes JOIN carried_tags USING (recipe_id)
               WHERE user_id IS NOT NULL AND tag IN (SELECT lower(trim(tag_property, ' ')) FROM recipe_tags)""",
        )
    )
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in rows:
        overlap = len(audiences[a] & audiences[b])
        union = len(audiences[a]) + len(audiences[b]) - overlap
        assert 0 <= approx_overlap <= approx_union and max(
            abs(approx_union - union), abs(approx_overlap - overlap)
        ) <= max(2, 0.1 * union)


def check_recipe_recommender(rows: list, data_dir: str) -> None:
    cutoff = _last_arrival_date(data_dir) - timedelta(days=13)
    views = select(
        data_dir,
        """SELECT DISTINCT user_id, recipe_id, event_date FROM viewed_recipes JOIN recipe USING (recipe_id)
           WHERE user_id IS NOT NULL AND event_date IS NOT NULL""",
    )
    seen = group_by_key(view[:2] for view in views if view[2] < cutoff)
    viewer_counts = Counter(recipe for recipes in seen.values() for recipe in recipes)
    recommendations = _validate_and_group_rankings(rows)
    assert recommendations.keys() <= seen.keys()
    for user, history in seen.items():
        user_recs = recommendations.get(user, set())
        assert (
            len(user_recs) == min(10, len(viewer_counts) - len(history))
            and not user_recs & history
            and user_recs <= viewer_counts.keys()
        )

    held_out = group_by_key(
        (u, r)
        for u, r, day in views
        if day >= cutoff and u in seen and r in viewer_counts and r not in seen[u]
    )
    if len(held_out) >= 100:
        by_popularity = sorted(
            viewer_counts, key=lambda recipe: (-viewer_counts[recipe], recipe)
        )
        baseline_recs = {
            user: [
                r for r in by_popularity[: len(seen[user]) + 10] if r not in seen[user]
            ][:10]
            for user in held_out
        }
        hits, baseline_hits = (
            sum(not held_out[user].isdisjoint(recs[user]) for user in held_out)
            for recs in (recommendations, baseline_recs)
        )
        assert hits >= 1.2 * baseline_hits


def check_recipe_tag_prediction(rows: list, data_dir: str) -> None:
    tags = _load_recipe_tags(data_dir)
    named_recipes = {
        row[0]
        for row in select(
            data_dir, "SELECT recipe_id FROM recipe WHERE recipe_name IS NOT NULL"
        )
    }
    training = {
        recipe
        for recipe in named_recipes
        if tags[recipe] and not recipe.endswith(("0", "1", "2"))
    }
    held_out = {recipe for recipe in named_recipes - training if tags[recipe]}
    tag_counts = Counter(tag for recipe in training for tag in tags[recipe])
    predictions = _validate_and_group_rankings(row[:4] for row in rows)
    assert (
        predictions.keys() == named_recipes - training
        and {row[0] for row in rows if row[4]} == held_out
    )
    assert all(
        len(predicted) == min(5, len(tag_counts)) and predicted <= tag_counts.keys()
        for predicted in predictions.values()
    )
    if len(held_out) >= 100:
        top_tags = set(sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))[:5])
        hits = sum(len(predictions[recipe] & tags[recipe]) for recipe in held_out)
        assert hits >= 1.3 * sum(len(top_tags & tags[recipe]) for recipe in held_out)


def check_taste_segments(rows: list, data_dir: str) -> None:
    tags = _load_customer_tags(data_dir)
    assert_same_rows(
        [row[:2] for row in rows],
        [(customer, len(tag_set)) for customer, tag_set in tags.items()],
    )
    segments_by_tags = group_by_key(
        (frozenset(tags[customer]), segment) for customer, _, segment in rows
    )
    assert all(
        len(segments) == 1 and segments <= set(range(12))
        for segments in segments_by_tags.values()
    )
    if len(rows) >= 200:
        vocabulary = sorted(set().union(*tags.values()))
        vectors = np.array(
            [
                [(tag in tags[row[0]]) / math.sqrt(row[1]) for tag in vocabulary]
                for row in rows
            ]
        )
        segments = np.array([row[2] for row in rows])
        inertia = sum(
            vectors[segments == s].var(axis=0).sum() * (segments == s).sum()
            for s in set(segments)
        )
        assert inertia <= 0.95 * vectors.var(axis=0).sum() * len(rows)


def check_hub_site_clusters(rows: list, data_dir: str) -> None:
    ids, points, address_counts = _load_inhabited_cities(data_dir)
    rows = sorted(rows)
    assert [row[:2] for row in rows] == list(zip(ids, address_counts))
    hubs = sorted({row[2:] for row in rows})
    hub_ids = [hub[0] for hub in hubs]
    assert len(set(hub_ids)) == len(hubs) and set(hub_ids) <= set(range(10))
    miles = haversine_miles(points, [hub[1:] for hub in hubs])
    assigned_hub_miles = miles[
        np.arange(len(rows)), [hub_ids.index(row[2]) for row in rows]
    ]
    np.testing.assert_allclose(assigned_hub_miles, miles.min(axis=1), atol=1e-6)
    largest_cities = points[np.argsort(-address_counts, kind="stable")[:10]]
    baseline_cost = (
        address_counts @ haversine_miles(points, largest_cities).min(axis=1) ** 2
    )
    assert (
        address_counts @ assigned_hub_miles**2
        <= (0.9 if len(rows) >= 100 else 1) * baseline_cost + 1e-9
    )


def check_return_visit_model(rows: list, data_dir: str) -> None:
    cutoff = _last_arrival_date(data_dir) - timedelta(days=13)
    expected = select(
        data_dir,
        f"""SELECT user_id, count(DISTINCT event_timestamp::DATE) FILTER (event_timestamp < '{cutoff}') AS days,
                   max(event_timestamp) >= '{cutoff}'
            FROM website_activity WHERE user_id IS NOT NULL GROUP BY user_id HAVING days > 0""",
    )
    assert_same_rows(
        [(user, days, returned) for user, days, _, returned in rows], expected
    )
    probabilities = np.array([row[2] for row in rows])
    returned = np.array([row[3] for row in rows])
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    if len(rows) >= 500:
        auc = (
            np.sign(probabilities[returned][:, None] - probabilities[~returned]).mean()
            + 1
        ) / 2
        assert auc >= 0.7 and abs(probabilities.mean() - returned.mean()) <= 0.15


def check_tag_demand_forecast(rows: list, data_dir: str) -> None:
    start = _last_arrival_date(data_dir) - timedelta(days=6)
    counts = select(
        data_dir,
        """SELECT tag, event_date, count(DISTINCT event_id) FROM viewed_recipes JOIN carried_tags USING (recipe_id)
           WHERE event_date IS NOT NULL GROUP BY ALL""",
    )
    views = Counter({(tag, (day - start).days): count for tag, day, count in counts})
    known_tags = {tag for tag, day in views if day < 0}
    expected = [
        (tag, start + timedelta(days=day), views[tag, day])
        for tag in known_tags
        for day in range(7)
    ]
    assert_same_rows([(tag, day, actual) for tag, day, _, actual in rows], expected)
    assert all(0 <= row[2] < math.inf for row in rows)
    if sum(row[3] for row in rows) >= 20_000:
        mean_views = {
            tag: sum(views[tag, day] for day in range(-28, 0)) / 28
            for tag in known_tags
        }
        error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
        assert error <= 0.95 * sum(
            abs(mean_views[tag] - actual) for tag, _, _, actual in rows
        )


def check_session_anomaly_scores(rows: list, data_dir: str) -> None:
    expected_sql = "SELECT session_id, session_date, events, recipe_views, searches, length_in_sec FROM session_metrics"
    assert_same_rows(
        [row[:6] for row in rows],
        select(data_dir, f"{expected_sql} WHERE session_id IS NOT NULL"),
    )
    assert all(
        0 <= score < math.inf and flagged == (reason is not None)
        for *_, score, flagged, reason in rows
    )
    bot_sessions = select(
        data_dir,
        """SELECT session_id FROM website_activity WHERE event_timestamp IS NOT NULL
           GROUP BY session_id, date_trunc('minute', event_timestamp) HAVING count(DISTINCT event_id) >= 60
           UNION SELECT session_id FROM session_metrics WHERE length_in_sec > 30 * 86400""",
    )
    assert {row[0] for row in bot_sessions} - {None} <= {
        row[0] for row in rows if row[-2]
    }
    assert all(row[-2] for row in rows if row[2] >= 200) and sum(
        row[-2] for row in rows
    ) <= max(1, 0.01 * len(rows))


def check_ordinary_session_report(rows: list, data_dir: str) -> None:
    """Check bounds only, since anomaly flags are learned: very long sessions must be flagged and short ones must not."""
    bounds = select(
        data_dir,
        """SELECT session_date, count(*) FILTER (events <= 10), count(*), max(length_in_sec) FROM session_metrics
           WHERE session_id IS NOT NULL AND events < 200 GROUP BY session_date""",
    )
    bounds_by_day = {day: limits for day, *limits in bounds}
    assert rows
    for day, num_sessions, mean_length, *_ in rows:
        min_sessions, max_sessions, max_length = bounds_by_day[day]
        assert (
            min_sessions <= num_sessions <= max_sessions and mean_length <= max_length
        )
