"""Generate small raw tables with many ties, nulls, duplicates and hot keys.

All names, emails and malformed payloads are synthetic test data.
"""

import json
from datetime import datetime, timedelta
from random import Random

# The log spans New York's daylight saving transition, when clocks skip from 02:00 to 03:00.
LOG_START = datetime(2025, 3, 8, 23, 0)

_TAGS = [
    "beef",
    "asian",
    "vegan",
    "quick",
    "épicé",
    "\tsoup",
    "zesty",
    "fish",
    "rice",
    "kale",
    "tofu",
    "😀",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"search"',
    "{}",
    '{"event":"sea',
    '{"event":"search"} trailing',
    '{"event":"search"}{"event":"search"}',
    '{"event":"search"},1]',
    '[{"event":"search"}]',
    "{'event':'search'}",
    '{"event":"search","event":"view_recipe"}',
    '{"event":"search","client":{"app":1,"app":2}}',
    '{"Event":"search","page":null}',
    '{"client":{"event":"search","recipe_id":"r1"}}',
    ' {"event" : "view\\u005frecipe", "recipe\\u005fid" : "r1", "page" : " Home "}\n',
    '{"event":"view_recipe","recipe_id":17,"scroll":0.75,"beta":true,"trials":["a",1]}',
    '{"event":"pageview","page":{"z":1,"a":[true]},"recipe_id":2.0}',
    '{"event":"view_recipe","recipe_id":"***"}',
    '{"event":"search","query":"\\"event\\":\\"view_recipe\\""}',
]


def _add_input_noise(rng: Random, text: str | None) -> str | None:
    """Randomly simulate data entry errors: case changes, extra whitespace, typos and missing values."""
    if text is None or rng.random() < 0.7:
        return text
    return rng.choice(
        [
            text.lower(),
            f" {text.title()} ",
            text.upper(),
            f"{text}\t",
            text[1:],
            f"É{text[:-1]}",
            " ",
            None,
        ]
    )


def _draw_skewed_value(rng: Random, hot_value, other_value):
    """Return `hot_value` a third of the time, None occasionally, and `other_value` otherwise."""
    return rng.choices([hot_value, None, other_value], [6, 1, 11])[0]


def _generate_cities(rng: Random) -> list[tuple]:
    locations = [
        ("CHICAGO", "IL"),
        ("GARY", "IN"),
        ("GARY", "IN"),
        ("CONCORD", "KY"),
        (" concord ", "ky"),
        ("Concord", "KY"),
    ]
    locations += [
        ("EAST OAKLAND", "CA"),
        ("ARLINGTON", "TX"),
        (None, "TX"),
        (None, "TX"),
        ("A", None),
        ("", "CA"),
        ("Ö", "CA"),
    ]
    locations += [
        ("".join(rng.choices("ABÉN ", k=rng.randint(2, 7))), rng.choice(["CA", "TX"]))
        for _ in range(140)
    ]
    cities = []
    for city_id, (name, state) in zip(
        rng.sample(range(-20, 400), len(locations)), locations
    ):
        # Grids produce many distance ties. One crosses the antimeridian and another surrounds the North Pole.
        row = rng.randint(-4, 4)
        column = rng.randint(-6, 6)
        lat, lon = rng.choices(
            [
                (row * 0.2, column * 0.2),
                (52 + row * 0.1, (column * 0.25 + 360) % 360 - 180),
                (90 - abs(row) * 0.1, column * 30.0),
                (rng.uniform(-80, 80), rng.uniform(-180, 180)),
                (None, 3.0),
            ],
            [12, 3, 2, 1, 1],
        )[0]
        cities.append(
            (
                city_id,
                name,
                "a state ",
                state,
                None if rng.random() < 0.03 else {"lat": lat, "lon": lon},
            )
        )
    return cities


def _generate_activity(rng: Random, recipe_ids: list[str]) -> list[tuple]:
    rows = []
    for event_id in range(900):
        session = rng.randrange(40)
        day = session % 5 * 9 + (rng.random() < 0.05)
        event_time = LOG_START + timedelta(
            days=day,
            minutes=5 * rng.randrange(48),
            microseconds=rng.choice([0, 0, 1, 900_000]),
        )
        event = rng.choice(
            [
                "search",
                "*search*",
                "view_recipe",
                "view_recipe",
                "**view_recipe*",
                "save_recipe",
                "Search",
            ]
        )
        payload = {
            "event": event,
            "page": rng.choice(["home", "*home*", "recipe", "search"]),
        }
        if "recipe" in event and day != 9:
            payload["recipe_id"] = _draw_skewed_value(
                rng, "r1", rng.choice([*recipe_ids, "unknown"])
            )
        if "search" in event:
            payload["query"] = _add_input_noise(rng, rng.choice(_TAGS[:5]))
        details = (
            rng.choice(_MALFORMED_PAYLOADS)
            if rng.random() < 0.15
            else json.dumps(payload)
        )
        row = (
            7 if rng.random() < 0.1 else event_id,
            _draw_skewed_value(rng, "kiosk", f"s{session}" if session else ""),
            _draw_skewed_value(rng, 1, session % 23),
            None if rng.random() < 0.03 else event_time,
            details,
            event_time
            + rng.choice(
                [timedelta(hours=hours) for hours in (0, 0, 0, -1, 24, 24.001, 70)]
            ),
        )
        rows.append(row)
        if rng.random() < 0.15:
            rows.append(
                rng.choice(
                    [
                        row,
                        (*row[:5], LOG_START + timedelta(days=41)),
                        (*row[:4], "{", row[5]),
                    ]
                )
            )
    return rows + [rows[3]] * 40


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    cities = _generate_cities(rng)

    def generate_location() -> tuple:
        _, name, _, state, _ = rng.choice(
            [cities[3], rng.choice(cities[:20]), *rng.sample(cities, 2)]
        )
        return _add_input_noise(rng, name), _add_input_noise(rng, state)

    def generate_customer_id() -> int | None:
        return _draw_skewed_value(rng, 1, rng.randrange(130))

    def generate_tags() -> list | None:
        tags = rng.sample([*_TAGS[:9], "unlisted"], rng.randint(0, 8))
        raw_tags = [
            rng.choice([tag, f' "{tag.upper()}"']) for tag in tags
        ] + rng.choice([[], [None, '""'], tags[:1]])
        return None if rng.random() < 0.05 else raw_tags

    def generate_price() -> float | None:
        return rng.choice(
            [
                0.1,
                0.2,
                0.3,
                10.004,
                10.001,
                1.005,
                99.99,
                -5.0,
                None,
                float("nan"),
                float("inf"),
            ]
        )

    def generate_email() -> str | None:
        return _add_input_noise(
            rng,
            rng.choices(
                ["none@example.invalid", f"{rng.randrange(300)}@example.invalid"],
                [1, 5],
            )[0],
        )

    recipes = [
        (
            f"r{i}",
            rng.choice(
                [None, "Stew", "stew", "Épinard pie", "Beef stew", "Quick rice", ""]
            ),
            generate_tags(),
        )
        for i in range(70)
    ]
    recipes += [
        (f"copy{i}", "Stew", ["beef", "rice", "quick", "zesty"]) for i in range(25)
    ]
    updates = [
        (
            update_id,
            rng.randrange(380, 420),
            generate_customer_id(),
            *generate_location(),
            rng.random() < 0.3,
            LOG_START + timedelta(rng.randrange(3)),
        )
        for update_id in range(120)
    ]
    order_dates = [None, *(datetime(1998, 8, day, 13) for day in range(1, 5))]
    return {
        "us_cities": cities,
        "customer_data": [
            (
                customer_id,
                _add_input_noise(rng, rng.choice(["Ann", "Bo", "Zoë"])),
                _add_input_noise(rng, rng.choice("KLMNOP")),
                generate_email(),
            )
            for customer_id in range(120)
        ],
        "customer_address": [
            (i, generate_customer_id(), *generate_location())
            for i in rng.sample(range(400), 400)
        ],
        "address_updates": updates + rng.sample(updates, 20),
        "supplier_info": [
            (i, rng.choice([None, "Farm", "Mill"]), *generate_location())
            for i in rng.sample(range(90), 40)
        ],
        "recipe_tags": list(enumerate([*_TAGS, " BEEF ", None, " ", '"quoted"'])),
        "customer_survey": [
            (
                generate_customer_id(),
                _draw_skewed_value(rng, 0, rng.randrange(18)),
                rng.choice([True, True, True, False, None]),
            )
            for _ in range(900)
        ],
        "recipe": recipes,
        "website_activity": _generate_activity(
            rng, [recipe[0] for recipe in recipes[:45]]
        ),
        "customer": [
            (i, rng.choice(["AUTOMOBILE"] * 9 + ["automobile", None]))
            for i in range(200)
        ],
        "orders": [
            (
                order_key,
                _draw_skewed_value(rng, 1, rng.randrange(210)),
                generate_price(),
                rng.choice(order_dates),
                rng.choice(["1-URGENT"] * 4 + ["2-HIGH", None]),
            )
            for order_key in range(900)
        ],
        "lineitem": [
            (
                rng.choice([5, rng.randrange(920), rng.randrange(920)]),
                rng.choice([None, 1, 2, 3, 4]),
                rng.choice([None, 1, 2]),
                rng.choice([None, 1.0, 2.5]),
                generate_price(),
            )
            for _ in range(1800)
        ],
    }
