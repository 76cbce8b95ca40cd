"""Small synthetic input tables with far more edge cases and data quality issues than real data."""

import datetime
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stationmart.schemas import CSV_FIELDS, CSV_HEADER, MEASURES
from stationmart.sources.tables import INPUT_SCHEMAS

NAN = float("nan")
SITE_CODES = [-7, 0, 5, 12, 345, 346, 9_000_000_001]
SKEWED_SITE_CODE = 345
PLACES = [
    ("AB", "C"),
    ("A", "BC"),
    ("AB", "Ｚ"),
    ("AB", "😀"),
    ("ab ", ""),
    ("", ""),
    ("Nowhere", None),
    (None, "C"),
]
NAMES = [
    "",
    " padded ",
    'say "hi", twice',
    "Søndre 📡",
    "back\\slash\\",
    "NA",
    "#hash",
    "x" * 1200,
]
POSITIONS = [
    (90.0, 0.0),
    (90.0, 120.0),
    (0.0, 180.0),
    (0.0, -179.99),
    (0.0, 0.0),
    (51.5, 0.01),
]
POSITIONS += [(91.0, 0.0), (NAN, 1.0)]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-01-30",
    "2024-02-30T00:00:00",
    "0000-01-01T00:00:00",
    "0001-01-01T00:00:00",
    "1582-10-10T00:00:00",
    "9999-12-31T00:00:00",
    "2024-1-030T00:00:00",
    "2024-01-3 T00:00:00",
    " 2024-01-30T00:00:00",
    "2024-01-30\n📡 at noo",
    "２０２４-01-30T00:00:00",
]
EDGE_CASE_NUMBERS = [
    "1e3",
    "4.2d",
    " 7",
    "7 ",
    "+7",
    "007",
    "1.",
    ".5",
    "-",
    '"12"',
    "٣",
]
EDGE_CASE_NUMBERS += ["2147483648", "9" * 400, "Infinity"]


def decimal_md5(text: str) -> str:
    return str(int.from_bytes(hashlib.md5(text.encode()).digest(), "big"))


def write_edge_case_tables(folder: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    tables = {
        "observations": _generate_delivery(
            rng, ["20240101", "20240115", "20240201"], invalid_batch="20240301"
        ),
        "resent_observations": _generate_delivery(
            rng, ["20240101", "20240401"], invalid_batch="20240115"
        ),
        "csv_lines": _generate_csv_lines(rng),
        **_generate_stored_star(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_measures(rng: random.Random) -> dict:
    values = {
        name: _maybe_edge_case(rng, rng.randrange(3) * 15, [None, -99, 99])
        for name in MEASURES
    }
    temperature = rng.choice([-6.1, -0.5, 0.0, 4.5, 9.6, 9.7])
    return values | {
        "screen_temperature": _maybe_edge_case(
            rng, temperature, [None, NAN, -99.0], 0.25
        )
    }


def _generate_report(rng: random.Random) -> dict:
    site_index = rng.randrange(len(SITE_CODES))
    day = datetime.date(2024, 1, 30) + datetime.timedelta(rng.choice([0, 1, 2, 5]))
    hour = rng.randrange(24)
    if rng.random() < 1 / 3:
        site_index = SITE_CODES.index(SKEWED_SITE_CODE)
        day = datetime.date(2024, 1, 31)
        hour = 12
    latitude, longitude = _maybe_edge_case(
        rng, POSITIONS[site_index], [*POSITIONS, (None, None)], 0.004
    )
    region, country = _maybe_edge_case(
        rng, PLACES[site_index], PLACES, 0.2 if site_index < 5 else 0
    )
    return (
        _generate_measures(rng)
        | {
            "forecast_site_code": _maybe_edge_case(
                rng, SITE_CODES[site_index], [None], 0.02
            ),
            "observation_time": _maybe_edge_case(rng, hour, [None, -1, 24], 0.02),
            "observation_date": _maybe_edge_case(
                rng, f"{day}T00:00:00", EDGE_CASE_DATES, 0.05
            ),
            "site_name": _maybe_edge_case(
                rng,
                f"{NAMES[site_index]} ({SITE_CODES[site_index]})",
                [None, "x", "two\r\nlines (12)"],
                0.01,
            ),
            "latitude": latitude,
            "longitude": longitude,
            "region": region,
            "country": _maybe_edge_case(rng, country, [None], 0.3),
        }
        | ({"screen_temperature": 2.0} if site_index == 1 and day.day == 31 else {})
    )


def _generate_delivery(
    rng: random.Random, batch_ids: list[str], invalid_batch: str
) -> list[dict]:
    rows = [_generate_report(rng) | {"dt": dt} for dt in batch_ids for _ in range(700)]
    rows += [
        _generate_report(rng) | {"dt": invalid_batch, "observation_time": 24}
        for _ in range(3)
    ]
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-(2**61), 2**61), len(rows)))
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_field(value) -> str:
        if value is None or value != value:
            return rng.choice(["", "NA", "N/A", "NULL", "NaN", '""'])
        text = str(value).replace("\r", "").replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.05
            else text
        )

    def generate_line() -> str | None:
        report = _generate_report(rng)
        text = ",".join(
            _maybe_edge_case(rng, format_field(report[name]), EDGE_CASE_NUMBERS, 0.01)
            for name in CSV_FIELDS.names
        )
        truncated = text[: rng.randrange(len(text))]
        corrupt_lines = [
            None,
            "",
            " ",
            CSV_HEADER,
            "\ufeff" + text,
            truncated,
            truncated + text,
            text + ",",
            text + '"',
            "," * 14,
        ]
        return _maybe_edge_case(rng, text, corrupt_lines)

    files = [
        (dt, name)
        for dt in ("20240101", "20240201")
        for name in ("a/w.csv", "b c/50%+=*.csv", "Århus/_w", "")
    ]
    headers = [CSV_HEADER, "\ufeff" + CSV_HEADER, CSV_HEADER.replace(",", ";"), None]
    lines = [
        (*file, generate_line() if n else rng.choice(headers))
        for file in files
        for n in range(151)
    ]
    return [
        dict(line_id=n, dt=dt, file_name=name, line_text=text)
        for n, (dt, name, text) in enumerate(lines)
    ]


def _generate_stored_star(rng: random.Random) -> dict[str, list[dict]]:
    geo = [
        dict(region=r, country=c, location_id=decimal_md5(r + c))
        for r, c in (*PLACES[:2], *PLACES[4:6])
    ]
    geo.append(dict(region="AB", country="😀", location_id="007"))
    sites = [
        dict(
            forecast_site_code=code,
            site_name=name,
            latitude=lat,
            longitude=lon,
            site_id=decimal_md5(str(code)),
        )
        for code, name, (lat, lon) in zip(
            [*SITE_CODES[:5], 77, 78, None], NAMES, POSITIONS
        )
    ]
    sites += [
        sites[0],
        sites[2] | {"site_name": "two\r\nlines\n"},
        sites[3] | {"site_id": "1"},
    ]
    sites += [
        sites[5] | {"latitude": NAN},
        sites[5] | {"latitude": None},
        sites[6] | {"site_name": None},
    ]
    site_ids = sorted({site["site_id"] for site in sites} | {"404"})
    location_ids = sorted({location["location_id"] for location in geo} | {"404"})

    def generate_keys(n_days: int) -> dict:
        return {
            "fk_location_id": _maybe_edge_case(
                rng, geo[0]["location_id"], location_ids
            ),
            "fk_site_id": rng.choice(site_ids),
            "observation_date": datetime.date(2024, 1, 5)
            - datetime.timedelta(rng.randrange(n_days)),
        }

    def generate_fact_row() -> dict:
        hour = _maybe_edge_case(
            rng, f"{rng.randrange(24):02d}:00", ["8:00", "09:30", ""]
        )
        row = (
            generate_keys(12)
            | _generate_measures(rng)
            | {"dt": rng.choice(["20231201", "20240101"]), "observation_time": hour}
        )
        return row | _maybe_edge_case(rng, {}, [{"fk_location_id": None}], 0.4)

    def generate_daily_row() -> dict:
        labels = rng.choices(
            ["08:00", "09:00", "16:00", "17:00", "", None], k=rng.randrange(5)
        )
        readings = [
            dict(
                hour_label=label, reading=_generate_measures(rng)["screen_temperature"]
            )
            for label in labels
        ]
        mean = _maybe_edge_case(
            rng, rng.choice([-1.5, 0.0, 3.25, 7.0, 7.0]), [NAN, rng.uniform(-5, 7)], 0.3
        )
        return generate_keys(100) | {
            "avg_temp": mean,
            "temperature": readings + _maybe_edge_case(rng, [], [[None]]),
        }

    facts = [generate_fact_row() for _ in range(600)]
    daily = [generate_daily_row() for _ in range(1200)]
    return dict(
        stored_geo=geo,
        stored_sites=sites,
        stored_facts=facts + facts[:50],
        stored_daily=daily + daily[:50],
    )
