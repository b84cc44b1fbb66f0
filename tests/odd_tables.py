"""Generate small random tables of edge cases. All values, including corrupt ones, are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from skylattice.sources.schemas import FLIGHT_CSV_HEADER, TEXT_COLUMNS

INT_MAX = 2**31 - 1

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_CODES = [
    "hub",
    "HUB ",
    " A",
    "",
    "NA",
    'a,"b\\',
    "A\nB",
    "AAA\n",
    "Ａ",
    "\U0001d538",
]
_AIRPORT_CODES = [letter * 3 for letter in "ABCDEFG"]
_DELAY_COLUMNS = [
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
]
_HHMM_TIMES = [0, 5, 45, 600, 645, 700, 745, 900, 901, 1200, 2100, 2315, 2359, 2400]
_TOKENS = [
    *(
        "Dulcinea",
        "¡DULCINEA!",
        "dul-ci-nea",
        "Dulcineas",
        "molino",
        "Molino,",
        "año",
        "ano",
    ),
    *(
        "an\u0303o",
        "ÁRBOL",
        "de",
        "de",
        "de",
        "1605",
        "",
        "",
        "—",
        "a\tb",
        "a\u00a0b",
        "汰洛",
        "🙂",
    ),
]
_EDGE_CASE_FIELDS = [
    *(
        "NA",
        "",
        "na",
        "+07",
        "-0",
        "12.0",
        " 12",
        "1e3",
        ".5",
        "5.",
        "1.2.3",
        "-",
        ".",
        "١٢",
        "1e",
    ),
    *(
        str(INT_MAX),
        str(INT_MAX + 1),
        str(-INT_MAX - 1),
        str(2**63),
        "0" * 30 + "7",
        '"1"',
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    words = [
        None,
        "",
        "Dulcinea",
        "dulcinea",
        "Dulcinea!",
        " de",
        "MOLINO",
        "año",
        "árbol",
        "ab",
    ]
    return {
        "flight_history": _with_duplicates(
            rng, [_random_flight(rng) for _ in range(900)]
        ),
        "flight_network": _with_duplicates(rng, _random_network(rng)),
        "flight_reports": _with_duplicates(
            rng, [_random_report(rng, report_id) for report_id in range(300)]
        ),
        "flight_csv_lines": _random_csv_lines(rng),
        "book_lines": _random_book_lines(rng),
        "search_words": [
            {"word_id": word_id, "word": word} for word_id, word in enumerate(words)
        ],
    }


def _sample_value(
    rng: Random, typical_values: list, edge_cases: list, edge_case_rate: float = 0.08
) -> object:
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _random_date_parts(rng: Random) -> dict:
    return {
        "year": _sample_value(rng, [2003, 2004], [None, 1900, 1986, 2000, 2009]),
        "month": _sample_value(rng, [1, 2, 12], [None, 0, 13, 6]),
        "dayofmonth": _sample_value(rng, [1, 2, 29, 31], [None, 0, 32, 30]),
        "dayofweek": _sample_value(rng, list(range(1, 8)), [None, 0]),
    }


def _random_distance(rng: Random) -> int | None:
    return _sample_value(
        rng, [100, 200, 300, 500, 501, 700], [None, 0, -5, INT_MAX], 0.2
    )


def _random_flight(rng: Random) -> dict:
    time_columns = ("deptime", "crsdeptime", "arrtime", "crsarrtime")
    codes = (_AIRPORT_CODES + ["HUB"] * 4, [None, *_EDGE_CASE_CODES])
    delays = ([-9, 0, 14, 15, 90], [None, INT_MAX, -INT_MAX - 1])
    return {
        **_random_date_parts(rng),
        **{
            name: _sample_value(rng, _HHMM_TIMES, [None, 2401, 1275, -5, INT_MAX], 0.04)
            for name in time_columns
        },
        **{name: _sample_value(rng, *codes) for name in ("origin", "dest")},
        **{name: _sample_value(rng, *delays) for name in ("arrdelay", "depdelay")},
        **{
            name: _sample_value(rng, [0], [None, 1, 1, 2], 0.2)
            for name in ("cancelled", "diverted")
        },
        "uniquecarrier": _sample_value(rng, ["X1", "X2"], [None, "x1"]),
        "flightnum": _sample_value(rng, [1, 2, 3], [None]),
        "tailnum": _sample_value(rng, ["T1", "T2"], [None, "UNKNOWN", "ÿ," * 200]),
        "crselapsedtime": _sample_value(rng, [30, 60, 90, 600], [None, 0, -4]),
        "distance": _random_distance(rng),
        **{
            name: _sample_value(rng, [0, 0, 0, 15], [None, -15, INT_MAX])
            for name in _DELAY_COLUMNS
        },
        "cancellationcode": rng.choice([None, "A", "D", "a", "E"]),
    }


def _random_network(rng: Random) -> list[dict]:
    """Generate regions with two-way, one-way or no hub edges, plus an airport with only self-loops."""
    regions = [
        _EDGE_CASE_CODES,
        *([f"R{region}N{n}" for n in range(5)] for region in range(9)),
    ]
    edges = [("LOOP", "LOOP")] * 25 + [(None, "LOST"), ("LOST", None), (None, None)]
    for airports in regions:
        hub = rng.choice(["HUB1", "HUB2", "HUB3"])
        edges += [
            tuple(rng.choices(airports, k=2)) for _ in range(rng.choice([4, 9, 40]))
        ]
        edges += [
            (hub, airport)
            for airport in rng.choices(airports, k=rng.choice([0, 8, 20]))
        ]
        edges += [
            (airport, hub) for airport in rng.choices(airports, k=rng.choice([0, 1, 9]))
        ]
    edges += [tuple(map(rng.choice, rng.sample(regions, 2))) for _ in range(3)]
    rng.shuffle(edges)
    return [
        {
            **_random_date_parts(rng),
            "origin": origin,
            "dest": dest,
            "distance": _random_distance(rng),
        }
        for origin, dest in edges
    ]


def _random_report(rng: Random, report_id: int) -> dict:
    """Generate a report with timestamps at or near boundaries, around a month end and a DST change."""
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    reported_at = (
        datetime(2004, 3, 29, 2, 30) + timedelta(hours=3 * rng.randrange(70)) + jitter
    )
    delay_seconds = rng.choice([-1, 0, 3600, 3600.000001, 12 * 86400])
    return {
        **_random_flight(rng),
        "report_id": report_id,
        "kind": _sample_value(rng, ["departure", "arrival"], ["correction", "Arrival"]),
        "reported_at": reported_at,
        "received_at": reported_at + timedelta(seconds=delay_seconds),
        "year": 2004,
        "month": 4,
        "dayofmonth": _sample_value(rng, [1], [None]),
        "origin": _sample_value(rng, ["HUB"], [None, "hub"]),
    }


def _random_csv_lines(rng: Random) -> list[dict]:
    standard_header = list(FLIGHT_CSV_HEADER)
    headers = [
        standard_header,
        [name.upper() for name in rng.sample(standard_header, len(standard_header))],
        ["Year", "Remark", "Distance", "YEAR", ""],
        ["Month"],
        [""],
        ["Origin", "Month", "Distance"],
    ]

    def make_line(header: list[str]) -> str:
        valid_values = (
            ["HUB"] if name.lower() in TEXT_COLUMNS else ["1", "2"] for name in header
        )
        fields = [
            _sample_value(rng, values, _EDGE_CASE_FIELDS, 0.3 / len(header))
            for values in valid_values
        ]
        return ",".join(
            _sample_value(rng, [fields], [[], header, fields[:-1], fields * 2], 0.15)
        )

    files = [
        [",".join(header), *(make_line(header) for _ in range(60))]
        for header in headers
    ]
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": text}
        for file_id, lines in enumerate([*files, files[0], files[0][:1]], start=1)
        for line_no, text in enumerate(lines, start=1)
    ]
    headerless_rows = [
        {"file_id": 99, "line_no": 2, "line": "1"},
        {"file_id": 99, "line_no": 3, "line": ""},
    ]
    return rng.sample(rows + headerless_rows, len(rows) + 2)


def _random_book_lines(rng: Random) -> list[dict]:
    """Generate book lines with occasional gaps in line numbers so that books span many blocks."""
    rows = [
        {"book_id": 8, "line_no": 1, "line": "  "},
        {"book_id": 9, "line_no": 1, "line": "Dulcinea"},
    ]
    for book_id in range(1, 5):
        rows.append({"book_id": book_id, "line_no": 1, "line": "\ufeff "})
        line_no = 1
        for _ in range(rng.choice([3, 80, 200])):
            line_no += _sample_value(rng, [1], [2, 70_000, 2**40], 0.3)
            text = " ".join(rng.choices(_TOKENS, k=rng.choice([1, 1, 2, 8])))
            line = _sample_value(
                rng, [text], ["", "   ", " \t", "\u00a0", "de\rde"], 0.25
            )
            rows.append({"book_id": book_id, "line_no": line_no, "line": line})
    return rng.sample(rows, len(rows))
