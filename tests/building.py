"""Builders for small test input tables. All data, including the deliberately malformed strings, is synthetic."""

import calendar
import random
from datetime import date, datetime, timedelta
from itertools import groupby, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dayshare.operators.panel import deduplicate_days
from dayshare.sources import schemas
from dayshare.sources.tables import create_small_dataframe

ALL_YEARS = range(2016, 2023)

# Years with data for each series. Some keys differ only in case, whitespace or the country/brand boundary.
SERIES_YEARS = {
    ("Orsavel", "WLGBLJ"): ALL_YEARS,
    ("Orsavel", "wlgblj"): (2016, 2018, 2021, 2022),
    ("Orsavel", "WLGBLJ "): (2019, 2020),
    ("Brennovak", "WLGBLJ"): ALL_YEARS,
    ("Calvessim", "unlabelled"): (2019, 2020, 2021, 2022),
    ("ab", "c"): (2020, 2021),
    ("a", "bc"): (2022,),
    (" Côte, d'Or", 'the "B"\\'): (2017, 2020, 2021, 2022),
    ("ｚ", "idle"): (2018, 2019, 2021, 2022),
    ("😀", ""): (2021, 2022),
}

LIST_TEXTS = [
    "[1.5, -2e-3, 3]",
    "(+.5,2.,1E2, 7)",
    "[ 1 , 2 ]",
    "[1]",
    "[]",
    "",
    None,
    "[1, 2, 3",
    "[1, 2, 3)",
    " [1, 2, 3]",
    "[1, 2, 3,]",
    "[1, nan, 3]",
    "[1, 2, 3, inf]",
    "[1, 2, 1e999]",
    "[1d, 2f, 0x1p3]",
    "[1,\t2, 3]",
    "[1, 2, 3]\n",
    "fit did not converge",
    "[" + "0.25, " * 3000 + "1]",
]

BAD_DATES = [
    None,
    "",
    " ",
    "2021-02-30",
    "2021-1-05",
    "05/01/2021",
    "2021-01-05 ",
    "2021-01-05T00:00",
    "2021-01-05\n",
]


def day(
    dt: date | str,
    phase: float | None = 0.5,
    country: str = "X",
    brand: str = "A",
    **overrides,
) -> dict:
    """Build a history row with default values for unspecified columns."""
    dt = date.fromisoformat(dt) if isinstance(dt, str) else dt
    return {
        "country": country,
        "brand": brand,
        "date": dt,
        "month": dt.month,
        "dayweek": dt.weekday(),
        "wd": dt.day,
        "wd_perc": dt.day / 31,
        "n_nwd_bef": 0,
        "n_nwd_aft": 0,
        **{f"n_weekday_{weekday}": 4 for weekday in range(5)},
        "main_channel": "pharmacy",
        "ther_area": "area A",
        "hospital_rate": 10.0,
        "phase": phase,
        "monthly": 100.0,
    } | overrides


def make_history_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the raw history schema."""
    return create_small_dataframe(spark, rows, schemas.HISTORY)


def make_days_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create the deduplicated daily DataFrame used to compute features."""
    return deduplicate_days(make_history_df(spark, rows))


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to a directory and return its path."""
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic edge-case rows for every input table, shuffled and with duplicates."""
    rng = random.Random(7)
    panel = [
        row
        for (country, brand), years in SERIES_YEARS.items()
        for year, month in product(years, (1, 2, 5, 8, 12))
        if month == 1 or rng.random() < 0.8
        for row in _make_month_rows(rng, country, brand, year, month)
    ]
    panel.append(day("2019-03-31", 1.0, "Calvessim", "one day", n_nwd_aft=127))
    history = [row for row in panel if row["date"].year < 2022]
    tables = {
        "phase_history": history,
        "phase_horizon": [row for row in panel if row["date"].year == 2022],
        "phase_feed": _make_feed(rng, history),
        "raw_predictions": _make_predictions(rng, panel),
        "forecasts": _make_forecasts(rng, history),
        "run_log": _make_run_log(rng),
    }
    tables |= {
        name: _make_parameters(rng, name)
        for name in schemas.TABLES
        if name.endswith("_params")
    }
    return {name: _add_duplicates(rng, rows) for name, rows in tables.items()}


def make_learnable_tables() -> dict[str, list[dict]]:
    """Generate panels with the same edge cases plus a learnable signal: sales peak in the first three working days."""
    rng = random.Random(11)
    panel = []
    for (country, brand), years in SERIES_YEARS.items():
        for year, month in product(years, range(1, 13)):
            rows = _make_month_rows(rng, country, brand, year, month)
            if brand == "idle":
                # A month without sales has a zero total, so it has no weight in the score.
                rows = [row | {"monthly": 0.0} for row in rows]
            sales = [
                max(0, rng.uniform(-0.2, 2)) * (5 if row["wd"] <= 3 else 1)
                for row in rows
            ]
            panel += [
                (
                    row
                    if row["phase"] is None or brand == "idle"
                    else row | {"phase": amount / sum(sales)}
                )
                for row, amount in zip(rows, sales)
            ]
    history = [row for row in panel if row["date"].year < 2022]
    for row, phase_after_returns in zip(
        rng.sample(history, 4), (-1.5, -1.0, -0.3, 1.2)
    ):
        row["phase"] = phase_after_returns
    tables = {
        "phase_history": history,
        "phase_horizon": [row for row in panel if row["date"].year == 2022],
        "norm_params": _make_parameters(rng, "norm_params"),
    }
    return {name: _add_duplicates(rng, rows) for name, rows in tables.items()}


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, skew the table so one row makes up about a third of it, and shuffle."""
    rows = (
        rows
        + rng.sample(rows, len(rows) // 10)
        + [rows[len(rows) // 3]] * (len(rows) // 2)
    )
    return rng.sample(rows, len(rows))


def _make_month_rows(
    rng: random.Random, country: str, brand: str, year: int, month: int
) -> list[dict]:
    dates = [
        date(year, month, day_number)
        for day_number in range(1, calendar.monthrange(year, month)[1] + 1)
    ]
    working_days = [dt for dt in dates if dt.weekday() < 5]
    sales_dates = [
        dt
        for dt in dates
        if dt in working_days or dt.day in (3, 29) or rng.random() < 0.2
    ]
    sales = [
        rng.choice([0, 0, 1, 1, rng.random(), rng.random(), 9 * rng.random()])
        for _ in sales_dates
    ]
    sales[rng.randrange(len(sales))] += rng.choice([1, 1, 1, 1, 200, -0.8 * sum(sales)])
    phases = [0.0 if brand == "idle" else amount / sum(sales) for amount in sales]
    null_rate = 1 if brand == "unlabelled" else rng.choice([0, 0, 0, 0, 0.1, 1])
    monthly_totals = rng.choice(
        [[250.5], [1200.0], [3.0], [0.0], [None], [80.0, 90.0, None]]
    )
    channels = (
        [None]
        if country == "Calvessim"
        else ["hospital", "Hospital", "mixed", "wholesale ", "", None]
    )
    channel = rng.choice(channels)
    rows = []
    for dt, phase in zip(sales_dates, phases):
        wd = sum(working_day <= dt for working_day in working_days)
        rows.append(
            day(
                dt,
                None if rng.random() < null_rate else phase,
                country,
                brand,
                wd=wd,
                wd_perc=wd / len(working_days),
                n_nwd_bef=rng.randrange(3),
                n_nwd_aft=rng.randrange(3),
                main_channel=channel,
                ther_area=(
                    None
                    if brand == "idle"
                    else rng.choice(["area A", "área Ñ", "x" * 500, None])
                ),
                hospital_rate=rng.choice([None, 0.0, 62.5]) if channel else None,
                monthly=rng.choice(monthly_totals),
            )
        )
    return rows


def _group_by_series_month(rows: list[dict]) -> list[list[dict]]:
    groups = groupby(
        rows, lambda row: (row["country"], row["brand"], row["date"].year, row["month"])
    )
    return [list(month_rows) for _, month_rows in groups]


def _make_feed(rng: random.Random, history: list[dict]) -> list[dict]:
    original = [
        row
        for month_rows in rng.sample(_group_by_series_month(history), 6)
        for row in month_rows
    ]
    restated = [
        row | {"phase": rng.choice([None, 0.2]), "wd": None}
        for row in rng.choices(original[:60], k=80)
    ]
    late = [
        day(date(2021, 6, d), 0.25, "Orsavel", brand)
        for d in (1, 2, 3, 30)
        for brand in ("new", "\t")
    ]
    rows = [
        row | {"date": row["date"].isoformat()} for row in original + restated + late
    ]
    rows += [rows[0] | {"date": bad_date} for bad_date in BAD_DATES]
    rows += [
        rows[0] | {key: value}
        for key in ("country", "brand")
        for value in (None, "", "  ")
    ]
    return [
        row | {"feed_id": feed_id, "received_at": datetime(2022, 3, rng.randint(1, 3))}
        for row, feed_id in zip(rows, rng.sample(range(10**12), len(rows)))
    ]


def _make_predictions(rng: random.Random, panel: list[dict]) -> list[dict]:
    rows = [
        day(dt, country="nowhere", prediction=0.1)
        for dt in ("2021-04-01", "2022-04-01")
    ]
    for month_rows in _group_by_series_month(
        [row for row in panel if row["date"].year >= 2019]
    ):
        low, high = rng.choice([(-0.02, 0.2)] * 5 + [(0, 0), (-0.3, -0.1)])
        rows += [
            row
            | {"prediction": None if rng.random() < 0.05 else rng.uniform(low, high)}
            for row in month_rows[rng.choice([0, 0, 0, 0, 3, 31]) :]
        ]
    return rows


def _make_forecasts(rng: random.Random, history: list[dict]) -> list[dict]:
    months = _group_by_series_month(
        [row for row in history if row["date"].year >= 2020]
    )
    uniform_rows = [
        row | {"prediction": 1 / len(month_rows)}
        for month_rows in months
        for row in month_rows
    ]
    forecasts = {
        "even": uniform_rows,
        "Even": [
            row | {"prediction": 1.00005 * row["prediction"]} for row in uniform_rows
        ],
        "too much": [
            row | {"prediction": 1.0002 * row["prediction"]}
            for row in uniform_rows[:300]
        ],
        "repeated": uniform_rows[:300]
        + [row | {"prediction": rng.random()} for row in uniform_rows[:40]],
        "holes": [
            row | {"prediction": None} if rng.random() < 0.3 else row
            for row in uniform_rows[:300]
        ],
        "elsewhere": [day("2020-07-01", country="nowhere", prediction=1.0)],
        "blank": [uniform_rows[0] | {"prediction": None}],
    }
    return [
        row | {"forecast_name": name}
        for name, rows in forecasts.items()
        for row in rows
    ]


def _make_parameters(rng: random.Random, table_name: str) -> list[dict]:
    keys = list(
        product([*SERIES_YEARS, (None, "c"), ("ab", None)], (1, 2, 12, 13, None))
    )
    fields = schemas.TABLES[table_name].names[3:]
    choices = (
        LIST_TEXTS + LIST_TEXTS[:3] * 3 if len(fields) == 1 else [None, -1.5, 0.0, 2.0]
    )
    return [
        {"country": country, "brand": brand, "month": month}
        | {name: rng.choice(choices) for name in fields}
        for (country, brand), month in rng.choices(keys, k=150)
    ]


def _make_run_log(rng: random.Random) -> list[dict]:
    preprocessing_params = [
        None,
        [],
        [None],
        ["b", "a"],
        ["a", "b", "a", None],
        ["B", "a"],
    ]
    errors = [
        None,
        [],
        [0.1, None],
        [0.1, 0.2, 0.3],
        [0.3, 0.2, 0.1],
        [0.5, 0.5, 0.5],
        [0.25],
        [0.125],
    ]
    model_params = [
        None,
        {},
        {"n_estimators": 300, "num_leaves": 100, "learning_rate": 0.05},
    ]
    return [
        {
            "run_id": run_id,
            "logged_at": datetime(2022, 3, 27, 2, 30)
            + timedelta(hours=rng.randrange(20)),
            "preprocessing_params": rng.choice(preprocessing_params),
            "model_params": rng.choice(model_params),
            "errors": rng.choice(errors),
            "note": rng.choice([None, "first try"]),
        }
        for run_id in rng.sample(range(1000), 120)
    ]
