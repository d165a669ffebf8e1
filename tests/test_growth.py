"""Work that must stay bounded as history, baskets and tag lists grow. All rows are made up."""

import json
import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from mealgrid.loads import store
from mealgrid.loads.daily_report import StoredDailyReport
from mealgrid.operators import cooccurrence
from mealgrid.operators.lookalikes import find_lookalikes
from mealgrid.plans.learning import recommender
from mealgrid.plans.preferences import menus
from mealgrid.sources import scratch
from mealgrid.sources.scratch import materialize
from mealgrid.streaming.daily_report import stream_daily_session_report
from mealgrid.streaming.top_recipes import TopRecipes, stream_top_recipes
from mealgrid.streaming.visits import UserVisits, stream_user_visits
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_matches_sql,
    assert_same_rows,
    settings,
    count_shuffled_rows,
    to_tuples,
    write_file,
    write_tables,
)


def test_folders_read_and_bytes_written_per_batch_level_off(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data")
    deliveries = []
    for day in range(32):
        midnight = datetime(2025, 1, 1) + timedelta(days=day)
        views = (
            json.dumps({"event": "view_recipe", "recipe_id": f"r{n % 7}"})
            for n in range(60)
        )
        # The first events of each delivery are late ones of the day before.
        moments = (midnight + timedelta(minutes=20 * n - 100) for n in range(60))
        rows = [
            (n, f"{at.date()}-{n % 9}", n % 2, at, view, at)
            for n, (at, view) in enumerate(zip(moments, views))
        ]
        deliveries.append(
            Path(data_dir, "website_activity.parquet", f"part-{day}.parquet")
        )
        write_file(deliveries[-1], "website_activity", rows)
    opened, read = [], store._read
    monkeypatch.setattr(
        store,
        "_read",
        lambda *arguments: opened.extend(arguments[-1]) or read(*arguments),
    )

    def run(job_class, query):
        folder = tmp_path / query.__name__
        reads = [0]
        sizes = [0]
        job = job_class(spark, str(folder))
        for delivery in deliveries:
            job.apply(spark.read.parquet(str(delivery)))
            reads.append(sum(str(folder) in path for path in opened))
            sizes.append(sum(file.stat().st_size for file in folder.rglob("*.parquet")))
        assert_matches_sql(job.result(), query, data_dir)
        # Every eight batches include one compaction. Growth with history would more than double the cost.
        for totals in (reads, sizes):
            assert totals[32] - totals[24] < 1.25 * (
                totals[16] - totals[8]
            ), query.__name__

    streams = {
        StoredDailyReport: stream_daily_session_report,
        UserVisits: stream_user_visits,
    }
    streams[TopRecipes] = stream_top_recipes
    with ThreadPoolExecutor(len(streams)) as pool:
        list(pool.map(run, streams, streams.values()))


@pytest.mark.parametrize("crawlers", [62, 120])
def test_crawlers_and_a_session_that_views_everything_are_not_paired_out(
    spark, monkeypatch, crawlers
):
    recipes = 8000
    draw = np.random.default_rng(crawlers)
    viewed = np.zeros((crawlers + 1, recipes), np.float32)
    viewed[0] = 1
    for crawler in viewed[1:]:
        crawler[draw.choice(recipes, 800, replace=False)] = 1
    expected = []
    for item, sessions in enumerate(viewed.T):
        together = viewed[sessions > 0].sum(axis=0).astype(np.int16)
        together[item] = 0
        best = np.argsort(-together, kind="stable")[:5].tolist()
        expected += [
            (item, rank, other, int(together[other]))
            for rank, other in enumerate(best, 1)
        ]

    sides, join = [], cooccurrence.tiled_join
    monkeypatch.setattr(
        cooccurrence, "tiled_join", lambda *given: sides.append(given) or join(*given)
    )
    scored, score = [], cooccurrence._shared_giants
    monkeypatch.setattr(
        cooccurrence,
        "_shared_giants",
        lambda *given: scored.append(given[0]) or score(*given),
    )
    contents = spark.createDataFrame(
        pa.table(list(np.nonzero(viewed)), ["basket", "item"])
    )
    assert_same_rows(
        cooccurrence.top_cooccurring_items(materialize(contents), 5), expected
    )
    assert sum(pairs.count() for pairs in scored) < recipes**2 / 25

    def rows_in_largest(side):
        return side.where(f"peers.giant = {crawlers}").count()

    met_in_largest = (
        rows_in_largest(left) * rows_in_largest(right)
        for left, right, key in sides
        if key == "peers"
    )
    assert sum(met_in_largest) <= 16 * recipes


def test_a_recipe_with_300_tags_forms_only_wished_for_combinations(
    spark, tmp_path, monkeypatch
):
    draw = Random(0)
    tags = [f"tag{number}" for number in range(300)]
    data_dir = write_tables(
        tmp_path,
        recipe_tags=enumerate(tags),
        recipe=[("all", "z", tags), ("few", "a", tags[:40])],
        customer_survey=[
            (customer, tag, True)
            for customer in range(500)
            for tag in draw.sample(range(300), 3)
        ],
    )
    formed, form = [], menus._carried_parts
    monkeypatch.setattr(
        menus,
        "_carried_parts",
        lambda *arguments: formed.append(form(*arguments)) or formed[-1],
    )
    with settings(spark, LARGE_SCALE_CONFIG):
        assert_matches_sql(
            menus.best_recipe_match(spark, data_dir), menus.best_recipe_match, data_dir
        )
        # At most the tags themselves, and three pairs and one triple per customer; all triples would be 4.5 million.
        assert len(to_tuples(formed[0].where("code > 0"))) <= 300 + 4 * 500


def test_a_recipe_is_shuffled_once_per_tag_and_not_per_pair_of_tags(spark, tmp_path):
    draw = Random(0)
    tags = [f"tag{number}" for number in range(40)]
    data_dir = write_tables(
        tmp_path,
        recipe_tags=enumerate(tags),
        recipe=[
            (f"r{number}", f"name{number % 90}", [tags[0], *draw.sample(tags, 19)])
            for number in range(500)
        ],
        customer_survey=[
            (customer, tag, True)
            for customer in range(500)
            for tag in draw.sample(range(40), 3)
        ],
    )
    with settings(spark, LARGE_SCALE_CONFIG):
        matches = menus.best_recipe_match(spark, data_dir)
        # The recipes hold 10,000 tags and 90,000 pairs of them; a wish has seven parts.
        assert count_shuffled_rows(matches) < 4 * (10_000 + 7 * 500)
        assert_matches_sql(matches, menus.best_recipe_match, data_dir)


@pytest.mark.parametrize(
    ("preferences", "size"), [(1, {}), (3, {}), (3, LARGE_SCALE_CONFIG), (5, {})]
)
def test_recipe_matches_with_nulls_repeated_ids_and_tags_on_no_recipe(
    spark, tmp_path, preferences, size
):
    draw = Random(preferences)
    tags = list("abcdefghijkl")
    # No recipe carries "a" or "b", nobody can choose "z", and each id stands for two recipes that do not add up.
    recipes = [
        (
            f"r{n // 2}",
            draw.choice(["x", "y", None]),
            draw.sample([*tags[2:], "z"], n % 7),
        )
        for n in range(30)
    ]
    wishes = [
        ["a"],
        ["a", "b"],
        *(sorted(draw.sample(tags, 1 + n % 6)) for n in range(120)),
    ]
    answers = [
        (customer, tags.index(tag), True)
        for customer, wish in enumerate(wishes)
        for tag in wish
    ]
    data_dir = write_tables(
        tmp_path,
        recipe_tags=enumerate([*tags, None, " "]),
        recipe=[*recipes, ("untagged", "a", None), ("blank", "a", [None, ""])],
        customer_survey=[
            *answers,
            *answers,
            (None, 3, True),
            (0, None, True),
            (0, 12, True),
            (0, 13, True),
        ],
    )
    expected = []
    for customer, wish in enumerate(wish[:preferences] for wish in wishes):
        scored = (
            (-len({*wish} & {*carried}), name is None, name, key)
            for key, name, carried in recipes
        )
        score, _, name, key = min(scored)
        expected.append(
            (customer, len(wish), *((key, name) if score else (None, None)), -score)
        )
    with settings(spark, size):
        assert_same_rows(
            menus.best_recipe_match(spark, data_dir, preferences=preferences), expected
        )


@pytest.fixture
def work_tables(monkeypatch) -> list:
    """Readers of all the work tables that are written during a test."""
    tables, write = [], scratch.write_and_measure

    def write_and_note(*arguments, **measures):
        rows, measured = write(*arguments, **measures)
        tables.append(rows)
        return rows, measured

    monkeypatch.setattr(scratch, "write_and_measure", write_and_note)
    return tables


def brute_force_recommendations(seen: dict, tags: dict) -> list[tuple]:
    views = [recipe for own in seen.values() for recipe in own]
    overall = Counter(tag for recipe in views for tag in tags[recipe])
    interests = {user: {None: 1} for user in seen}
    circles = Counter()
    charts = defaultdict(Counter)
    for user, own in seen.items():
        for tag, times in Counter(
            tag for recipe in own for tag in tags[recipe]
        ).items():
            usual = len(own) * (overall[tag] / len(views))
            if times > usual:
                interests[user][tag] = math.ceil(
                    1000 * (times - usual) ** 2 / (usual + 1)
                )
        for tag, weight in interests[user].items():
            circles[tag] += weight
            charts[tag].update(dict.fromkeys(own, weight))
    rows = []
    for user, own in seen.items():
        scores = Counter()
        for tag, weight in interests[user].items():
            for recipe, backing in charts[tag].items():
                scores[recipe] = max(
                    scores[recipe], weight * (backing / (circles[tag] + 5000))
                )
        best = sorted(
            scores.keys() - set(own), key=lambda recipe: (-scores[recipe], recipe)
        )[:10]
        rows += [
            (user, rank, recipe, scores[recipe]) for rank, recipe in enumerate(best, 1)
        ]
    return rows


@pytest.mark.parametrize("route", [{}, LARGE_SCALE_CONFIG], ids=["small", "huge"])
def test_recommendations_are_exact_although_only_chart_heads_are_stored(
    spark, tmp_path, monkeypatch, work_tables, route
):
    draw, moment = Random(0), datetime(2025, 1, 1)
    tags = {
        f"r{number}": [f"tag{tag}" for tag in draw.sample(range(40), 8)]
        for number in range(1500)
    }
    seen = {
        user: draw.sample(list(tags), draw.randint(1, 20) if user else 150)
        for user in range(300)
    }
    views = [
        (user, json.dumps({"event": "view_recipe", "recipe_id": key}))
        for user in seen
        for key in seen[user]
    ]
    data_dir = write_tables(
        tmp_path,
        recipe=[(key, key, own) for key, own in tags.items()],
        website_activity=[
            (n, "s", user, moment, view, moment) for n, (user, view) in enumerate(views)
        ],
    )
    monkeypatch.setattr(recommender, "_BROADCAST_TAGS", 20)
    with settings(spark, route):
        found = to_tuples(
            recommender.recipe_recommender(spark, data_dir, held_out_days=0)
        )
    assert_same_rows(found, brute_force_recommendations(seen, tags))
    # The whole charts have about ten rows per view.
    assert max(table.count() for table in work_tables) < 3 * len(views)


@pytest.mark.parametrize("route", [{}, LARGE_SCALE_CONFIG], ids=["small", "huge"])
def test_sets_that_crowd_a_short_item_list_keep_only_their_best_candidates(
    spark, work_tables, route
):
    draw = Random(0)
    sets = [set(draw.sample(range(14), draw.randint(1, 7))) for _ in range(800)]
    expected = []
    for owner, own in enumerate(sets):
        rated = sorted(
            (-len(own & other) / len(own | other), n)
            for n, other in enumerate(sets)
            if n != owner
        )
        expected += [
            (owner, partner, -negated)
            for negated, partner in rated[:5]
            if negated <= -0.5
        ]

    rows = [
        (owner, sorted(f"tag{item}" for item in own)) for owner, own in enumerate(sets)
    ]
    with settings(spark, route):
        assert_same_rows(
            find_lookalikes(
                spark.createDataFrame(rows, "owner long, items array<string>"), 5
            ),
            expected,
        )
    assert max(table.count() for table in work_tables) <= 5 * len(sets)


def brute_force_lookalikes(sets: list[set]) -> list[tuple]:
    found = []
    for owner, own in enumerate(sets):
        rated = sorted(
            (-len(own & other) / len(own | other), n)
            for n, other in enumerate(sets)
            if n != owner
        )
        found += [
            (owner, partner, -negated)
            for negated, partner in rated[:5]
            if negated <= -0.5
        ]
    return found


def run_lookalikes(spark, sets: list[set]):
    rows = [
        (owner, sorted(f"tag{item}" for item in own)) for owner, own in enumerate(sets)
    ]
    return find_lookalikes(
        spark.createDataFrame(rows, "owner long, items array<string>"), 5
    )


def test_lookalikes_are_found_without_shuffling_the_subsets(spark, monkeypatch):
    draw = Random(1)
    distinct = [set(draw.sample(range(22), draw.randint(8, 10))) for _ in range(300)]
    sets = [own for own in distinct for _ in range(draw.choice([1, 1, 1, 2, 5, 8]))]
    draw.shuffle(sets)
    shuffled, write = [], scratch.write_and_measure

    def count_and_write(frame, path, **measures):
        shuffled.append(count_shuffled_rows(frame))
        return write(frame, path, **measures)

    monkeypatch.setattr(scratch, "write_and_measure", count_and_write)
    found = run_lookalikes(spark, sets)
    shuffled.append(count_shuffled_rows(found))
    assert_same_rows(found, brute_force_lookalikes(sets))
    # On average these sets have 350 subsets of at least half their size.
    assert len(distinct) < sum(shuffled) < 100 * len(distinct)


@pytest.mark.parametrize("route", [{}, LARGE_SCALE_CONFIG], ids=["small", "huge"])
def test_sets_of_half_the_size_find_large_ones_with_or_without_partners_of_their_own(
    spark, route
):
    sets = []
    for start, (size, owners) in enumerate(
        [(11, 1), (12, 2), (20, 1), (14, 8), (15, 6), (22, 7)]
    ):
        items = range(100 * start, 100 * start + size)
        sets += [set(items[size // 2 :]), *[set(items)] * owners]
    with settings(spark, route):
        assert_same_rows(run_lookalikes(spark, sets), brute_force_lookalikes(sets))
