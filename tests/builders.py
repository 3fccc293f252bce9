"""Builders for test quotes, files and data folders. All values, valid or corrupt, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.schema import (
    AIRPORTS_SCHEMA,
    BRONZE_SCHEMA,
    FEED_SCHEMA,
    LINES_SCHEMA,
    RAW_SCHEMA,
    SILVER_SCHEMA,
    Schema,
)

HEADER = ",".join(RAW_SCHEMA).replace("date", "Date")
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)

RAW_QUOTE = {
    "legid": "leg",
    "searchdate": "2024-03-01",
    "flightdate": "2024-03-10",
    "startingairport": "AAA",
    "destinationairport": "BBB",
    "farebasiscode": "Y1",
    "travelduration": "PT2H",
    "elapseddays": "0",
    "isbasiceconomy": "False",
    "isrefundable": "False",
    "isnonstop": "True",
    "basefare": "80.00",
    "totalfare": "100.00",
    "seatsremaining": "7",
    "totaltraveldistance": "500",
    "segmentsdeparturetimeepochseconds": "1710065700",
    "segmentsdeparturetimeraw": "2024-03-10T06:15:00.000-04:00",
    "segmentsarrivaltimeepochseconds": "1710072900",
    "segmentsarrivaltimeraw": "2024-03-10T08:15:00.000-04:00",
    "segmentsarrivalairportcode": "BBB",
    "segmentsdepartureairportcode": "AAA",
    "segmentsairlinename": "Example Air",
    "segmentsairlinecode": "E1",
    "segmentsequipmentdescription": "Jet",
    "segmentsdurationinseconds": "7200",
    "segmentsdistance": "500",
    "segmentscabincode": "coach",
}
SILVER_QUOTE = {name: RAW_QUOTE.get(name) for name in SILVER_SCHEMA} | {
    "search_date": date(2024, 3, 1),
    "flight_date": date(2024, 3, 10),
    "elapseddays": 0,
    "isbasiceconomy": False,
    "isrefundable": False,
    "isnonstop": True,
    "basefare": 80.0,
    "totalfare": 100.0,
    "seatsremaining": 7,
    "totaltraveldistance": 500,
    "departure_time": "2024-03-10 10:15:00",
    "arrival_time": "2024-03-10 12:15:00",
    "segmentsdurationinseconds": 7200,
    "segmentsdistance": 500,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def march_date(day: int) -> date:
    return date(2024, 3, 1) + timedelta(day - 1)


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(schema, row)) for row in rows))
    )


def line(**overrides: str) -> str:
    """Return a valid CSV export line with the given fields overridden."""
    return ",".join((RAW_QUOTE | overrides).values())


def write_export(path: Path, *lines: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return path


def records(*overrides: dict, first_id: int = 1) -> list[dict]:
    """Return feed records with sequential IDs, applying each override to valid defaults."""
    return [
        {"record_id": record_id, "landed_at": NOON, **RAW_QUOTE, **override}
        for record_id, override in enumerate(overrides, start=first_id)
    ]


def feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(FEED_SCHEMA, records(*overrides)))


def silver(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Return a DataFrame of silver rows, applying each override to valid defaults."""
    return spark.createDataFrame(
        make_arrow_table(
            SILVER_SCHEMA, (SILVER_QUOTE | override for override in overrides)
        )
    )


def write_data_folder(folder: Path, lines=(), feed=(), history=(), airports=()) -> str:
    pq.write_table(
        make_arrow_table(LINES_SCHEMA, lines), folder / "itinerary_lines.parquet"
    )
    pq.write_table(
        make_arrow_table(FEED_SCHEMA, feed), folder / "itinerary_feed.parquet"
    )
    pq.write_table(
        make_arrow_table(SILVER_SCHEMA, history), folder / "itinerary_history.parquet"
    )
    pq.write_table(
        make_arrow_table(AIRPORTS_SCHEMA, airports), folder / "airports.parquet"
    )
    return str(folder)


_AIRPORT_CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
_FARES = [50.0, 99.9, 100.0, 100.0, 120.5, 248.6, 2486.0]
_SEARCH_DAYS = [
    date(2024, 2, 26) + timedelta(days) for days in (-370, -95, -94, -8, 0, 1, 2, 4)
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "aaa",
    " AAA",
    "É",
    "É",
    "✈",
    "😀",
    "Ａ",
    "||",
    "|||",
    "A|||B",
    "None",
]
_EDGE_CASES_BY_TYPE = {
    "int": [
        "947.6",
        "-0.9",
        "+7",
        " 7 ",
        "7.",
        ".5",
        "1e3",
        "2147483648",
        "\t7",
        "1||2",
        "٣",
    ],
    "bigint": [
        "0",
        "-1",
        "253402300799",
        "253402300800",
        "4102444800",
        "9" * 17,
        "9" * 20,
        "1||",
    ],
    "float": [
        "5.",
        ".5",
        "2.4E+02",
        "1e39",
        "1e-60",
        "NaN",
        "Infinity",
        "12d",
        "$5",
        "-0",
        "0",
    ],
    "boolean": ["TRUE", "fAlSe", "yes", "1", " true"],
}
_EDGE_CASES_BY_FIELD = {
    "searchdate": [
        "2024-02-30",
        "0000-01-01",
        " 2024-02-27 ",
        "2024-02-27T||",
        "2024-2-27",
    ],
    "flightdate": [
        "0001-01-01",
        "9999-12-31",
        "03/01/2024",
        "2024-03-01 10:00",
        "2024-03-011",
    ],
    "travelduration": [
        "P1D",
        "P1DT",
        "PT120M",
        "PT",
        "P",
        "pt2h",
        "PT12345M",
        "PT2H ",
        "P1DT2H3M",
    ],
    "segmentsdeparturetimeraw": [
        "2024-03-10T24:00:00.000-04:00",
        "2024-02-30T06:15:00.000+01:00",
    ],
    "segmentsairlinecode": ["E1||||E2", "E1||E2||E1||E2", "||E1"],
}


def _make_valid_quote(rng: random.Random) -> dict[str, str]:
    """Generate a consistent quote from low-cardinality values to force duplicate keys and ties."""
    stops = rng.sample(_AIRPORT_CODES[: rng.choice([4, 6])], rng.choice([2, 2, 3, 4]))
    search_date = rng.choice(_SEARCH_DAYS)
    flight_date = search_date + timedelta(rng.choice([-1, 0, 1, 2, 3, 9, 14, 15, 16]))
    timestamp = datetime.combine(flight_date, time(rng.choice([0, 21])), UTC)
    times = [
        timestamp := timestamp + timedelta(minutes=rng.choice([44, 45, 120]))
        for _ in stops[1:] * 2
    ]
    carriers = rng.choices(["E1", "E2", "E3"], [5, 2, 1], k=len(stops) - 1)
    segment_fields = {
        "segmentsdeparturetimeepochseconds": [
            f"{t.timestamp():.0f}" for t in times[::2]
        ],
        "segmentsarrivaltimeepochseconds": [
            f"{t.timestamp():.0f}" for t in times[1::2]
        ],
        "segmentsdeparturetimeraw": [
            t.isoformat(timespec="milliseconds") for t in times[::2]
        ],
        "segmentsarrivaltimeraw": [
            t.isoformat(timespec="milliseconds") for t in times[1::2]
        ],
        "segmentsdepartureairportcode": stops[:-1],
        "segmentsarrivalairportcode": stops[1:],
        "segmentsairlinecode": carriers,
        "segmentsairlinename": [f"Air {code}" for code in carriers],
        "segmentscabincode": [rng.choice(["coach", "first"]) for _ in carriers],
        "segmentsdurationinseconds": ["3600" for _ in carriers],
        "segmentsdistance": [rng.choice(["300", "None"]) for _ in carriers],
    }
    return RAW_QUOTE | {
        "legid": f"leg{rng.randrange(40)}",
        "searchdate": str(search_date),
        "flightdate": str(flight_date),
        "startingairport": stops[0],
        "destinationairport": stops[-1],
        "travelduration": f"PT{rng.randint(1, 3)}H",
        "isnonstop": str(len(stops) == 2),
        "totalfare": str(rng.choice(_FARES)),
        "seatsremaining": str(rng.randint(1, 3)),
        "totaltraveldistance": str(rng.choice([300, 450, 900])),
        **{field: "||".join(values) for field, values in segment_fields.items()},
    }


def _make_edge_case_quotes(rng: random.Random, count: int) -> list[dict]:
    def maybe_corrupt(field: str, value: str) -> str | None:
        if rng.random() > 0.12:
            return value
        edge_cases = _EDGE_CASES_BY_FIELD.get(field) or _EDGE_CASES_BY_TYPE.get(
            BRONZE_SCHEMA[field], _EDGE_CASE_STRINGS
        )
        return rng.choice(
            [
                None,
                rng.choice(_EDGE_CASE_STRINGS),
                rng.choice(edge_cases),
                rng.choice(edge_cases),
            ]
        )

    quotes = [
        {
            field: maybe_corrupt(field, value)
            for field, value in _make_valid_quote(rng).items()
        }
        for _ in range(count)
    ]
    return rng.sample(quotes + rng.choices(quotes, k=count // 5), count + count // 5)


def _coerce_to_silver_types(quote: dict) -> dict:
    parsers = {"int": int, "float": float, "date": date.fromisoformat, "string": str}
    parsers["boolean"] = {"True": True, "False": False}.get

    def try_parse(name: str, text: str | None):
        try:
            value = None if text is None else parsers[SILVER_SCHEMA[name]](text)
        except ValueError:
            return None
        return (
            None if isinstance(value, int | float) and not abs(value) < 2**31 else value
        )

    return {
        name: try_parse(name, text) for name, text in zip(SILVER_SCHEMA, quote.values())
    }


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    def make_lines(count: int) -> list[str]:
        quotes = _make_edge_case_quotes(rng, count)
        return [
            ",".join(r"\N" if text is None else text for text in q.values())
            for q in quotes
        ]

    quoting_cases = [
        '"A, B"',
        '"31"" pitch"',
        '""',
        '"\\N"',
        'a"b',
        '"open',
        '"a"b',
        '""""',
        ' "a,b"',
    ]
    malformed_lines = [
        "",
        " ",
        ",",
        "cut,2024-03-01",
        line() + ",extra",
        line() + line(),
        HEADER.upper(),
    ]
    duplicate_file = [HEADER, *make_lines(20)]
    files = [
        [
            HEADER,
            *make_lines(150),
            *malformed_lines,
            *(line(segmentsairlinename=text) for text in quoting_cases),
        ],
        duplicate_file,
        [HEADER],
        make_lines(30),
        duplicate_file,
        duplicate_file[:-2] + duplicate_file[:-3:-1],
        ["", "", HEADER, line(legid='"x"', segmentscabincode='"y,"')],
        ["a" + "😀" * 300, "é" * 600],
        [""] * 1100,
        duplicate_file,
    ]
    rows = [
        {
            "file_id": 7 * file_index - 9,
            "line_no": line_index * (1 + 500 * (file_index % 3)) - 3,
            "landed_at": NOON + timedelta(40 * (file_index - 7), seconds=-line_index),
            "line_text": text,
        }
        for file_index, file_lines in enumerate(files)
        for line_index, text in enumerate(file_lines)
    ]
    return rng.sample(rows, len(rows))


def write_edge_case_data_folder(folder: Path, seed: int = 0) -> str:
    """Write small tables where about one value in eight is null, malformed or a boundary value."""
    rng = random.Random(seed)
    landing_times = [datetime(2024, 3, day, tzinfo=UTC) for day in (1, 5, 6, 31)]
    offsets = [timedelta(seconds=seconds) for seconds in (-0.5, 0, 86400)]
    feed_quotes = [
        quote | {"landed_at": rng.choice(landing_times) + rng.choice(offsets)}
        for quote in _make_edge_case_quotes(rng, 800)
    ]
    airports = [
        ("AAA", "Aton", 40.0, -74.0, "America/New_York"),
        ("BBB", "Aton", 40.0, -74.0, "Asia/Kathmandu"),
        ("CCC", "Ćville", -33.9, 151.2, "+05:00"),
        ("DDD", None, None, 2.0, "Nowhere/Land"),
        ("EEE", "Eburg", 51.5, -0.1, None),
    ]
    return write_data_folder(
        folder,
        lines=_make_edge_case_lines(rng),
        feed=records(*feed_quotes, first_id=-5),
        history=map(_coerce_to_silver_types, _make_edge_case_quotes(rng, 2000)),
        airports=(dict(zip(AIRPORTS_SCHEMA, airport)) for airport in airports),
    )
