"""Tests for stable supplier assignment on grids where nearly all distances are tied."""

from random import Random

import pytest

from mealgrid.plans.locations.capacity import capacity_supplier_assignment
from tests.brute_force import check_capacity_supplier_assignment
from tests.support import to_tuples, write_tables


@pytest.mark.parametrize(
    "side, sites, suppliers, addresses",
    [(3, 4, 40, 300), (5, 8, 60, 333), (6, 20, 30, 25)],
)
def test_assignment_is_stable_with_distance_ties(
    spark, tmp_path, side, sites, suppliers, addresses
):
    rng = Random(side)
    cells = [(row, column) for row in range(side) for column in range(side)]
    cities = [
        (i, f"C{i}", None, "KY", {"lat": row * 0.1, "lon": column * 0.1})
        for i, (row, column) in enumerate(cells)
    ]
    city_names = [city[1] for city in cities]
    site_names = rng.sample(city_names, sites)
    city_weights = [rng.paretovariate(1) for _ in city_names]
    data_dir = write_tables(
        tmp_path,
        us_cities=cities,
        supplier_info=[
            (i, None, rng.choice(site_names), "KY") for i in range(suppliers)
        ],
        customer_address=[
            (i, None, rng.choices(city_names, city_weights)[0], "KY")
            for i in range(addresses)
        ],
    )
    check_capacity_supplier_assignment(
        to_tuples(capacity_supplier_assignment(spark, data_dir)), data_dir
    )
