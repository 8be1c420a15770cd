"""Grid job tests on four stations and five grids, three of which form a chain. All names and values are synthetic."""

from collections import Counter

import pytest

# Fields: zone, province, mean consumption, then institutional, household and business consumption.
CAMPUS = ("z1", "Norte", 20_001, 5, 4, 6)
SUBURB = ("z2", "Norte", 1, 1, 9, 2)
PORT = ("z3", "Sur", 30_000, 1, None, 2)

TABLES = {
    "estacion": [
        (
            "Mar",
            900,
            [
                ("Cerro", 5, None, 2, 30_000),
                ("Cala", 5, None, 1, 100),
                ("Cauce", 5, None, None, None),
            ],
        ),
        ("Monte", 801, [("Cima", 1, None, 3, 25_000)]),
        ("Llano", 100, [("Viento", 1, None, None, None)]),
        ("Vega", 900, []),
    ],
    "red_distribucion": [
        (
            1,
            "Mar",
            125_000,
            [(1, 10), (2, 20)],
            [("Luz", 60, 90_000)],
            [("s1", *CAMPUS), ("s1", *SUBURB)],
        ),
        (2, "Monte", 124_999, [(1, 30)], [], [("s2", *CAMPUS), ("s2", *PORT)]),
        (3, "Llano", 1, [], [], [("s3", *SUBURB), ("s3", *PORT)]),
        (
            4,
            None,
            1,
            [],
            [("Luz", 60, 20_000), ("Sol", 50, 90_000), ("Eco", 60, 25_000)],
            [],
        ),
        (5, "Vega", 1, [], [("Luz", 60, 5_001)], []),
    ],
    "envia_energia": [(1, 2, 7), (1, 2, 7), (2, 3, 4)],
}

EXPECTED_RESULTS = {
    "shares_in_isolated_grids": ("cnombre total_shares", [("Luz", 25_001)]),
    "nuclear_producers_of_long_grids": (
        "list_position pnombre numreactores",
        [(1, "Cerro", 2), (2, "Cala", 1)],
    ),
    "business_heavy_provinces": ("list_position provincia", [(1, "Norte")]),
    "grid_energy_balance": (
        "numred sent received net_import",
        [(1, 14, 0, -14), (2, 4, 14, 10), (3, 0, 4, 4), (4, 0, 0, 0), (5, 0, 0, 0)],
    ),
    "lines_feeding_least_supplied": (
        "numred nlinea longitud",
        [(1, 1, 10), (1, 1, 10), (1, 2, 20), (1, 2, 20), (2, 1, 30)],
    ),
    "grid_islands": (
        "numred island_id island_size",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    ),
    "grid_hops_from_high_waste": (
        "numred hops",
        [(1, 0), (2, 1), (3, 2), (4, None), (5, None)],
    ),
    "stations_heading_relay_grids": ("enombre transformadores", [("Monte", 801)]),
    "stations_serving_only_institutions": ("enombre transformadores", [("Monte", 801)]),
    "stations_without_household_substations": (
        "enombre transformadores",
        [("Monte", 801), ("Vega", 900)],
    ),
}


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_returns_expected_rows(answer_of, job):
    columns, expected_rows = EXPECTED_RESULTS[job]
    assert answer_of(job, columns) == Counter(expected_rows)
