"""Small input tables with data quality issues, each skewed so one key has a third of the rows.

All names, values and deliberately malformed files are synthetic test data.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelwright.panel.measures import CRIME, INCOME, MEASURES, POPULATION
from panelwright.plans.shared import HOME_COUNTRY
from panelwright.sources.tables import SCHEMAS

START = datetime(2021, 3, 1, 22, tzinfo=UTC)
MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
NAMES = (
    "Alder",
    "alder",
    " Alder ",
    "Café",
    "Cafe\u0301",
    'Say "when", then',
    "Two\nlines",
    "Carriage\r\nreturn",
    "Back\\slash\\",
    "NA",
    "",
    "#hash",
    "\uffee",
    "\U0001f332",
)
PANEL_HEADER = "Year,State,Population,Income,Age,Crime"

CSV_FILES = {
    "empty.csv": "",
    "blank lines.csv": "\n\r\n\n",
    "mark only.csv": "\ufeff",
    "export.csv/_SUCCESS": "",
    ".hidden/.dot.csv": "a\n1\n",
    "header only.csv": "a,,a\r\n",
    "year=2011/año [1] 100%+.csv.bak": '\ufeff"a","","a"\r\n1,2,3\r\n\r\n4,5\r\n6,7,8,9',
    "quotes.csv": (
        'note,"with, comma","with ""quote""","two\nlines"\n'
        '"x\r\n\r\ny",back\\,"""",""\n'
        '"NA",na, NA,"a,""b"",c"\n'
        'note,"with, comma","with ""quote""","two\nlines"\n'
        '""\n'
        ",,,\n"
    ),
    "types.csv": (
        "long,gappy,huge,double,flag,gappy_flag,nothing,date,almost,ties\n"
        " 1 ,1,9223372036854775807,1.,true,true,NA,2021-01-01,1d,\U0001f332\n"
        "+2,,9223372036854775808,.5,FALSE,,null,2021-01-02,Infinity,\uffee\n"
        '-003,3,1,-2E+3,True,false,#N/A N/A,2021-01-02,"7\n",\U0001f332\n'
        "4,4,2,1e-2,false,true,<NA>,2021-01-03,\uff11,\uffee\n"
    ),
    "constant.csv": "x,y\n0.1,5\n0.1\n0.1\n",
    "panel/plain.csv": (
        f",{PANEL_HEADER},State_Abbreviation\n"
        "0,2011,Alder,100,10.5,30,29,AL\n"
        "0,2011,Alder,100,10.5,30,29,AL\n"
        '1,2012.0," Birch, North ", 2e3 ,NA,,0.0,\n'
        f",{PANEL_HEADER},State_Abbreviation\n"
        "2,2013.5,Alder,1,1,1,1,AL\n"
        "3,3000000000,Alder,1,1,1,1,AL\n"
        "4,2013,Alder,1e30,1,1,1,AL\n"
        "5,2013,Alder,1,1e999,old,1,AL\n"
        "6,2013,Alder,1,1,old,1.5,AL\n"
        "7,2013,Alder,1,1,1,1.5,AL\n"
        "8,2013,Alder,1,1,1\n"
        "9,bad,Alder,1,1,1,1,AL,extra\n"
    ),
    "panel/shuffled.csv": "CRIME,age,Income,population,state,year,Year\n5,40,9,50,Cedar,2019,x\n",
    "panel/no crime.csv": "Year,State,Population,Income,Age\n2011,Alder,1,1,1\n",
}
OTHER_FILES = {
    "UPPER.CSV": "a\n1\n",
    "gone.csv_stats.csv": "a\n1\n",
    "notes.txt": 'a "b',
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def build_tables() -> dict[str, pa.Table]:
    """Build the test tables deterministically from a fixed seed."""
    rng = random.Random(7)
    table_rows = {
        "places": _make_places(),
        "place_properties": _make_properties(),
        "observations": _make_observations(rng),
        "state_codes": [(name, f"C{n}") for n, name in enumerate(NAMES) if n % 3 != 1],
        "state_years": [
            (5 * n - 40, *row) for n, row in enumerate(_make_panel_rows(rng))
        ],
        "state_year_updates": _make_updates(rng),
        "bucket_objects": _make_objects(rng),
    }
    tables = {
        name: table(SCHEMAS[name], _shuffled(rng, rows))
        for name, rows in table_rows.items()
    }
    return tables | {"wide_archive": _make_wide_archive(rng)}


def table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(types, r, strict=True)) for r in rows], pa.schema(types)
    )


def write(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _shuffled(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rng.sample(rows, len(rows))


def _make_places() -> list[tuple]:
    return [
        ("world", "World", None),
        (HOME_COUNTRY, "Country", "world"),
        ("country/B", "Country", "world"),
        *[(f"state/{n}", "State", HOME_COUNTRY) for n in range(20)],
        *[("state/0", "State", HOME_COUNTRY)] * 60,
        ("state/1", "State", "country/B"),
        ("state/1", "Territory", "nowhere"),
        ("state/20", "state", HOME_COUNTRY),
        ("state/21", "State", None),
        ("state/22", None, HOME_COUNTRY),
        *[(f"county/{n}", "County", f"state/{max(n - 25, 0)}") for n in range(30)],
        ("county/0", "County", "state/1"),
        *[(f"district/{n}", "District", f"district/{n + 1}") for n in range(18)],
        ("district/18", "District", "county/0"),
        ("district/9", "District", "district/2"),
        ("district/5", "District", "district/5"),
        *[
            (f"city/{n}", "City", parent)
            for n in range(4)
            for parent in ("district/0", "county/1")
        ],
        ("city/4", "City", "city/3"),
        ("city/3", "City", "city/4"),
    ]


def _make_properties() -> list[tuple]:
    return [
        *[(f"state/{n}", "name", n - 3, name) for n, name in enumerate(NAMES)] * 2,
        *[(f"state/{n}", "name", 50, "An alias") for n in range(18)],
        ("state/14", "name", 0, "Alder"),
        ("state/15", "name", 0, None),
        *[(f"county/{n}", "name", 1, "Alder") for n in range(30)],
        *[
            ("state/0", "nearbyPlace", 3 * n, (None, *NAMES[-2:])[n % 3])
            for n in range(45)
        ],
        ("state/0", "Name", 0, None),
    ]


def _make_observations(rng: random.Random) -> list[tuple]:
    fetches = {}

    def add_fetch(
        place: str, variable: str, date: object, hour: float, value: float | None
    ) -> None:
        fetches[place, variable, str(date), START + timedelta(hours=hour)] = value

    states = [f"state/{n}" for n in (*range(19), 20, 21)]
    localities = [
        f"{place_type}/{n}"
        for place_type in ("county", "city")
        for n in (0, 1, 3, 4, 27)
    ]
    for place in (*states, *localities, "unlisted"):
        for measure in MEASURES:
            for year in (2009, 2011, 2012, 2015, 2019, 2020):
                value = (
                    rng.uniform(500, 900)
                    if measure is POPULATION
                    else rng.uniform(5, 60)
                )
                add_fetch(place, measure.variable, year, rng.randrange(72), value)
                if rng.random() < 0.2:
                    add_fetch(
                        place,
                        measure.variable,
                        year,
                        -9,
                        rng.choice((*MISSING_VALUES, value, 1.0)),
                    )
                if place in localities and rng.random() < 0.2:
                    add_fetch(
                        place,
                        measure.variable,
                        year,
                        99,
                        rng.choice((*MISSING_VALUES, 0.0, -2.5)),
                    )
    add_fetch("state/16", CRIME.variable, 2009, 100, math.inf)
    add_fetch("state/17", INCOME.variable, 2012, 100, None)
    add_fetch("state/17", INCOME.variable, 2020, 100, None)
    add_fetch("state/2", POPULATION.variable, 2011, 100, 0.9)
    for place in states:
        add_fetch(place, CRIME.variable, "2015-07", 0, 3.0)
    for date in ("2015 ", "02015", "2015-07-31", "soon", "", "\U0001f332", "\uffee"):
        add_fetch("county/0", POPULATION.variable, date, 5, rng.random())
    add_fetch("state/0", "Never_Known", 2011, -500_000.5, math.nan)
    for n in range(1300):
        choices = (*MISSING_VALUES, 0.0, -0.0, 1.0, 2.0)
        add_fetch("state/0", "Often_Fetched", 2020, n / 7, rng.choice(choices))
        in_long_gap = 300 < n < 1000
        value = None if in_long_gap else rng.choice((None, 0.0, rng.random(), 1e9 + n))
        add_fetch(
            HOME_COUNTRY, "Daily_Index", (START + timedelta(days=n)).date(), 1, value
        )
    rows = [(*key[:3], value, key[3]) for key, value in fetches.items()]
    return rows + rng.sample(rows, 150)


def _make_panel_values(rng: random.Random, state: str | None) -> tuple:
    def maybe_corrupt(value: object, *bad_values: object) -> object:
        return rng.choice(bad_values) if rng.random() < 0.06 else value

    population = rng.randrange(100, 2000)
    crime_per_capita = 0.1 + 0.02 * len(state or "") + rng.gauss(0, 0.06)
    return (
        state,
        maybe_corrupt(population, None, 0, -50),
        maybe_corrupt(
            3e4 - 2e4 * crime_per_capita + rng.gauss(0, 2e3), *MISSING_VALUES, 0.0
        ),
        maybe_corrupt(rng.randrange(300, 450) / 10, *MISSING_VALUES),
        maybe_corrupt(int(population * crime_per_capita), None, 0, -1),
        rng.choice(("C0", "C2", "C3", "", None)),
    )


def _make_panel_rows(rng: random.Random) -> list[tuple]:
    years = (None, 2010, 2011, 2012, 2014, 2015, 2016, 2017, 2018, 2019)
    rows = [
        (year, *_make_panel_values(rng, state))
        for year in years
        for state in (None, *NAMES)
    ]
    rows += [
        (rng.choice(years), *_make_panel_values(rng, rng.choice(NAMES)))
        for _ in range(40)
    ]
    rows += [(2011, *_make_panel_values(rng, "Alder")) for _ in range(60)]
    rows += [(2011, "Alder", 100, 25000.0, 40.0, 29, "C0")] * 50
    rows += [
        (2000, "Alder", 0, 2e4, 30.0, 5, None),
        (2001, "Alder", 10, 2e4, 30.0, 0, None),
        (2002, "Alder", 100_000, 2e4, 30.0, -1, None),
        (2002, "Only once", 100_000, 2e4, 30.0, 0, None),
    ]
    return _shuffled(rng, rows)


def _make_updates(rng: random.Random) -> list[tuple]:
    keys = [(2011, "Alder")] * 40 + [
        (
            rng.choice((None, 2000, 2011, 2012, 2019, 2020)),
            rng.choice((None, "New", *NAMES)),
        )
        for _ in range(70)
    ]
    rows = [
        (
            update_id,
            START + timedelta(hours=rng.randrange(60)),
            year,
            *_make_panel_values(rng, state),
        )
        for update_id, (year, state) in enumerate(_shuffled(rng, keys), -20)
    ]
    return rows + rows[:10] + rows[-1:] * 60


def _make_wide_archive(rng: random.Random) -> pa.Table:
    columns = [name for measure in MEASURES for name in measure.wide_columns.values()]
    rows = [
        (
            state,
            *[
                rng.choice(MISSING_VALUES) if rng.random() < 0.03 else n / 2
                for n in range(42)
            ],
        )
        for state in (None, *NAMES, "Alder")
    ]
    schema = ", ".join(["state string", *[f"{name} double" for name in columns]])
    return table(schema, rows + rows[-1:] * 8)


def _make_objects(rng: random.Random) -> list[tuple]:
    large_csv = f"{PANEL_HEADER},note\n" + "".join(
        f'{2011 + n % 9},S{n % 50},{rng.choice((n, "", "many"))},{rng.random()},'
        f'{n % 7},{10**12 + n},"line\n{n % 3}"\n'
        for n in range(3500)
    )
    bodies = (
        CSV_FILES
        | OTHER_FILES
        | {"panel/long.csv": large_csv, "../outside.csv": "a\n1\n"}
    )
    return [
        (key, START - timedelta(days=400 * n), bodies[key])
        for n, key in enumerate(bodies)
    ]
