"""Generate a small registry of edge-case rows. All data, including malformed text, is synthetic.

Values are drawn from short lists to produce duplicate keys, tied timestamps and skew (a third of the rows share a key).
"""

import json
import random
from datetime import date, datetime, timedelta

from firmatlas.sources.tables import FILING_HEADERS, SCHEMAS, Site, Unit

HOT_SIREN = "000000007"
SIRENS = [f"{number:09d}" for number in range(1, 13)]
SIRETS = [siren + nic for siren in SIRENS for nic in ("00011", "00029", "00037")]

TEXTS = [
    None,
    None,
    "",
    " ",
    "[ND]",
    "NA",
    "Été",
    " été ",
    "ÉTÉ",
    'a,"b"\\\n;',
    "ｚ",
    "😀",
    "x" * 300,
]
NAMES = [
    None,
    None,
    "",
    "[ND]",
    "Éco Toit",
    " éco  toit ",
    "ECO TOIT",
    "eco toits",
    "co toi",
    "ab",
    "b",
]
POSTAL_CODES = [
    None,
    "",
    "75001",
    "75001",
    "75 001",
    "1000",
    "01000",
    "2a-004",
    "[ND]",
    "123456",
    "2A001",
    "NA",
]
INDUSTRY_CODES = [
    None,
    "",
    "..",
    "43.22A",
    "43.22A",
    "43.22a",
    "4322A",
    "6.2.0",
    "62.01Z",
    "9",
]
COORDINATES = [None, "", "NaN", "12,5", "12345678", "7.", "500\n"]
COORDINATES += ["0", "999.9", "1000", "3000", "4000.0", "5000"] * 5
DATES = [
    None,
    "",
    "31/12/2025",
    "2025-02-30",
    "2025-1-1",
    "2025-12-01 ",
    "0000-01-01",
    "2099-12-31",
] + 3 * [
    "2019-06-15",
    "2025-11-30",
    "2025-12-01",
    "2025-12-02",
    "2025-12-31",
    "2026-01-01",
    "2026-01-03",
]
TIMES = [
    None,
    datetime(2024, 3, 31, 2, 30),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 1, 1),
    datetime(2026, 1, 9),
]
KEYS = ["", "0" * 14, "42", *SIRETS[:20]]
FAILED_BODIES = [
    None,
    "",
    "null",
    " { } ",
    "[]",
    "0",
    '"text"',
    "{bad",
    '{"results": [{"siren": "000000001"}]} trailing',
    '{"results": [{"siren": "000000001"}',
    '[{"results": [{"siren": "000000001"}]}]',
    '{"results": []}',
    '{"results": null}',
    '{"results": [7, {"siren": "000000001"}]}',
    '{"results": {"0": {}}}',
    '{"Results": [{}]}',
    '{"error": "busy"}',
    '{"error": ""}',
    '{"error": false}',
    '{"error": true}',
    '{"error": 0.0}',
    '{"error": 17}',
    '{"error": {"z": 1, "a": [null]}}',
    " " + "x" * 79 + " ",
    "😀" * 80,
]


def generate_edge_case_registry(seed: int) -> dict[str, list[dict]]:
    """Return the rows of every table, keyed by table name. ``row_no`` has gaps and does not follow storage order."""
    rng = random.Random(seed)
    pick = rng.choice

    def perturb_id(identifier: str) -> str | None:
        return pick(
            [identifier] * 12
            + [identifier.lstrip("0")] * 3
            + [None, "", identifier + "9", " " + identifier]
        )

    def pick_siret() -> str:
        return HOT_SIREN + "00011" if rng.random() < 1 / 3 else pick(SIRETS)

    def make_table(name: str, count: int, row_factory) -> list[dict]:
        string_columns = [
            field.name
            for field in SCHEMAS[name]
            if field.dataType.simpleString() == "string"
        ]
        rows = [
            {**{column: pick(TEXTS) for column in string_columns}, **row_factory()}
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 10)
        row_numbers = rng.sample(range(-50, 10 * len(rows)), len(rows))
        return [
            {**row, "row_no": row_no}
            for row, row_no in zip(rows, row_numbers, strict=True)
        ]

    def make_site() -> dict:
        siret = pick_siret()
        return {
            "siret": perturb_id(siret),
            "siren": perturb_id(siret[:9]),
            Site.DIFFUSION: pick(["O"] * 40 + ["P", "o", None]),
            Site.STATE: pick(["A"] * 6 + ["F", "F", None]),
            Site.SIGN: pick([None] * 8 + NAMES),
            Site.INDUSTRY: pick(INDUSTRY_CODES),
            Site.STAFF: pick([None, "NN", "01"]),
            Site.POSTAL_CODE: pick(POSTAL_CODES),
            Site.TOWN: pick([None, "PARIS", "Paris "]),
            Site.STREET_NUMBER: pick([None, "1", "1", "1\t"]),
            Site.STREET_TYPE: pick([None, "RUE"]),
            Site.STREET_NAME: pick([None, "DE L'ÉTÉ", "de  l'été"]),
            Site.X: pick(COORDINATES),
            Site.Y: pick(COORDINATES),
            Site.PROCESSED_AT: pick(TIMES),
        }

    def make_legal_unit() -> dict:
        return {
            "siren": perturb_id(pick(SIRENS[:10])),
            Unit.DIFFUSION: pick(["O"] * 12 + ["P", None]),
            Unit.STATE: pick(["A"] * 6 + ["C", None]),
            Unit.DENOMINATION: pick([None] * 6 + NAMES),
            Unit.CATEGORY: pick([None, "PME", "GE"]),
            Unit.CREATED: pick(
                [None, date(1900, 1, 1), date(1999, 2, 3), date(2025, 12, 31)]
            ),
        }

    def make_filing() -> dict:
        return {
            "siren": perturb_id(pick([pick_siret()[:9], "000000099"])),
            "nic": perturb_id(pick(["00011", "00011", "00029", "00045", "00052"])),
            "denomination": pick(NAMES),
            "code_ape": pick(INDUSTRY_CODES),
            "code_postal": pick(POSTAL_CODES),
            "date_immatriculation": pick(DATES),
            "date_radiation": pick(DATES),
        }

    def make_certification() -> dict:
        return {
            "siret": pick([perturb_id(pick_siret())] * 4 + [None]),
            "nom_entreprise": pick(NAMES),
            "code_postal": pick(POSTAL_CODES),
            "telephone": pick(
                [None, "00 00 00 00 00", "123"] * 15
                + ["00.11.22.33.44", "0011223344", "0099887766"]
            ),
            "email": pick(
                [None, "", "none"] * 15
                + ["A@firm.example ", "a@firm.example", "b@firm.example"]
            ),
            "lien_date_debut": pick(DATES),
            "lien_date_fin": pick(DATES),
        }

    def make_key_line() -> dict:
        key = pick([pick(KEYS), pick(SIRETS), KEYS[1]])
        text = pick([key] * 5 + [f" {key} ", f"{key[:3]} {key[3:]}"])
        file_name = pick(
            ["", "001", "1", "B.txt", "a b=c%.txt", "hot.txt", "hot.txt", "z/y"]
        )
        return {"file_name": file_name, "line_text": text}

    def make_stored_lead() -> dict:
        return {
            "siret": perturb_id(pick([pick_siret(), pick_siret(), "00000009800011"])),
            "company_name": pick(NAMES),
            Site.INDUSTRY: pick(INDUSTRY_CODES),
            Site.POSTAL_CODE: pick(POSTAL_CODES),
            Unit.CREATED: pick([None, date(2001, 2, 3)]),
        }

    def make_postal_row() -> dict:
        return {"code_postal": pick(POSTAL_CODES)}

    return {
        "establishments": make_table("establishments", 300, make_site),
        "legal_units": make_table("legal_units", 50, make_legal_unit),
        "registrations": make_table("registrations", 120, make_filing),
        "certifications": make_table("certifications", 200, make_certification),
        "industries": make_table(
            "industries",
            10,
            lambda: {"code_naf": pick(INDUSTRY_CODES + ["4322A", "62.0"])},
        ),
        "postal_a": make_table("postal_a", 6, make_postal_row),
        "postal_b": make_table("postal_b", 20, make_postal_row),
        "postal_c": make_table("postal_c", 6, make_postal_row),
        "key_lines": make_table("key_lines", 150, make_key_line),
        "csv_lines": _generate_csv_lines(rng),
        "responses": _generate_responses(rng),
        "stored_leads": make_table("stored_leads", 100, make_stored_lead),
        "endpoints": [
            {
                "endpoint": "search",
                "url_template": "https://a.example/?q={siret}",
                "kind": "json",
            },
            {
                "endpoint": "page",
                "url_template": 'https://b.example/{siren}/{siret}/{siren}?"$1,{x}',
                "kind": "html",
            },
            {"endpoint": "silent", "url_template": "", "kind": "JSON"},
        ],
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_line(values: list[str | None], separator: str) -> str:
        def format_field(value: str | None) -> str:
            if value is not None and (
                value == "" or '"' in value or separator in value or rng.random() < 0.2
            ):
                return '"' + value.replace('"', '""') + '"'
            return value or ""

        return separator.join(map(format_field, values))

    values = [
        None,
        "",
        " a ",
        "007",
        '"',
        'say "hi"',
        "a;b,c|d\te",
        "back\\",
        "é" * 5_000,
    ]
    lines = [("empty.csv", ""), ("empty.csv", "a;b"), ("bare.csv", "Siren")]
    for file_no, separator in enumerate(";,\t|" * 2):
        columns = rng.choices(
            [*FILING_HEADERS.values(), "Other", "siren"], k=rng.randint(2, 18)
        )
        lines.append(
            (
                f"{file_no}.csv",
                rng.choice(["", "\ufeff"]) + format_line(columns, separator),
            )
        )
        for _ in range(12):
            field_count = len(columns) + (
                rng.choice([0, 0, -1, 2, -len(columns)]) if file_no < 4 else 0
            )
            lines.append(
                (
                    f"{file_no}.csv",
                    format_line(rng.choices(values, k=field_count), separator),
                )
            )
    rows = [
        {"row_no": 3 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_responses(rng: random.Random) -> list[dict]:
    pick = rng.choice

    def make_officer() -> object:
        person = {
            "nom": pick(["Roy", " ROY ", "Léa", "Lea", ""]),
            "prenoms": pick(["Jo", "Jo", None]),
            "annee_de_naissance": pick(["1970", 1970, "1980"]),
        }
        return pick(
            [
                person,
                person,
                {"siren": pick(SIRENS), "qualite": pick([None, "Président"])},
                None,
                "nobody",
            ]
        )

    def make_result() -> dict:
        amounts = [0, 5, 120, -3, None, "7", 2.5]
        years = rng.sample(
            ["2021", "2022", "2023", "2024", "24", "last"], rng.randint(0, 5)
        )
        financials = {
            year: {"ca": pick(amounts), "resultat_net": pick(amounts)} for year in years
        }
        fields = {
            "siren": pick([*SIRENS, None, 7]),
            "nom_complet": pick([None, "", 'The "Été" \\ Co', 12]),
            "activite_principale": pick([None, "43.22A"]),
            "siege": pick([None, "moved", {"siret": None, "code_postal": "01000"}]),
            "dirigeants": pick(
                [
                    None,
                    "none",
                    *[[make_officer() for _ in range(rng.randint(0, 4))]] * 6,
                ]
            ),
            "finances": pick([None, [], *[financials] * 6]),
            "score": pick([4, 5.5, 6.0, 1e20, "4", True]),
            "Score": pick([None, [1, None], {}]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    rows = []
    for attempt_id in rng.sample(range(10_000), 400):
        offset_seconds = pick(
            [
                0,
                0,
                0,
                0.5,
                0.999,
                299.999,
                300,
                600,
                600.001,
                2400.001,
                4200.002,
                9000,
                86_400,
            ]
        )
        requested_at = datetime(2026, 1, 5, 23, 55) + timedelta(seconds=offset_seconds)
        success_body = json.dumps(
            {"results": [make_result() for _ in range(rng.randint(1, 3))]},
            ensure_ascii=rng.random() < 0.5,
        )
        rows.append(
            {
                "attempt_id": attempt_id,
                "requested_at": requested_at,
                "logged_at": requested_at
                + timedelta(seconds=pick([1, 60, 60.001, 170_000])),
                "runner": pick(
                    ["busy", "busy", "busy", "other", f"rare-{rng.randint(1, 30)}"]
                ),
                "endpoint": pick(["search"] * 6 + ["page", "unlisted"]),
                "queried_siret": pick([pick(KEYS), pick(KEYS), KEYS[1]]),
                "status_code": pick([200] * 8 + [None, 404, 429, 429, 500]),
                "retry_after": pick([None, "", "5", "007", "2.5", "5\n", "1234567890"]),
                "latency_ms": pick([None, 10, 25]),
                "body": pick([success_body, success_body, pick(FAILED_BODIES)]),
                "error_text": pick([None, "timed out"]),
            }
        )
    return rows + rng.sample(rows, 60)
