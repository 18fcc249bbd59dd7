"""Input tables covering edge cases and data quality issues. All names, values and corruption are synthetic."""

import random
import zipfile
from collections.abc import Mapping

from erario.vocabulary import CARRIED_VERIFIED, COMMITTED, PAID, STAGES, TOTAL_LABELS
from tests.support.tables import (
    EDUCATION,
    HEADER,
    HEALTH,
    BASE_TIMESTAMP,
    make_zip_archive,
    make_extract,
    make_filing_rows,
    make_ledger_row,
    make_extract_line,
)

FUNCTIONS = [HEALTH, EDUCATION, "04 - Gestão"]
EDGE_CASE_ACCOUNTS = [
    *TOTAL_LABELS,
    f" {TOTAL_LABELS[0]}\x85",
    "10-Saúde",
    "\t10 - Saúde ",
    "10\xa0- Saúde",
    "10 -",
    "99 - Fora da lista",
    "\x1c10 - Saúde",
    "１０ - Saúde",
    '10.301 - Atenção, "Básica"',
    "10.302-Hospital\r\nLinha dois",
    " 10.301 - Atenção",
    "04.122 - Geral",
    "10.122 - Geral\\",
    "FU10 - Demais Subfunções",
    "FU - Demais Subfunções",
    "FU10 - X",
    "100 - Ajuste",
    "junk\n10 - Saúde",
    "12 - " + "é" * 3000,
    "   ",
    "",
    None,
]
EDGE_CASE_STAGES = [
    PAID.upper(),
    f" {COMMITTED.lower()}\xa0",
    CARRIED_VERIFIED.upper(),
    "Saldo",
    "",
    None,
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    '"Quoted", Town',
    "#Town\rA",
    "Town 😀",
    "Town ～",
    "Town 3 ",
    "TOWN 4",
    "Town 5",
]
AMOUNTS = [
    0,
    0.01,
    0.5,
    1,
    45,
    80,
    90,
    94.55,
    100,
    100,
    100,
    110,
    200,
    2000,
    -7,
    -0.01,
    123456789012.34,
    None,
]
POPULATIONS = [None, 0, -4, 1, 8, 19_999, 20_000, 100_000, 500_000]
CODES = range(1, 41)


def _get_entity_name(code: int) -> str:
    focus_names = {
        1: "Prefeitura Municipal de Tavoraió - AA",
        2: "Prefeitura Municipal do Alto Tavoraió - BB",
    }
    return focus_names.get(code, f"Town {code}")


def _generate_statement_rows(rng: random.Random, code: int, year: int) -> list[dict]:
    def maybe_corrupt(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    accounts = rng.sample(FUNCTIONS, rng.choice([0, 2, 3, 3, 3])) + rng.sample(
        EDGE_CASE_ACCOUNTS, 3
    )
    rows = [
        make_ledger_row(
            maybe_corrupt(code, [None, None, code + 100, code ^ 1]),
            year,
            maybe_corrupt(stage, EDGE_CASE_STAGES),
            account,
            rng.choice(AMOUNTS),
            entity=maybe_corrupt(
                _get_entity_name(code),
                EDGE_CASE_NAMES if code < 12 else [f"{_get_entity_name(code)}x"],
            ),
            state=maybe_corrupt("AA", ["aa", "BB", "", None]),
            population=maybe_corrupt(POPULATIONS[3 + code % 6], POPULATIONS),
        )
        for account in accounts
        for stage in STAGES
        if rng.random() < 0.85
    ]
    return rows + rng.sample(rows, min(2, len(rows)))


def _filings(rng: random.Random) -> list[dict]:
    rows = []
    for filing_id in rng.sample(range(-20, 200), 90):
        statement = _generate_statement_rows(
            rng, rng.choice(CODES), rng.choice([2023, 2024, 2025, 2025, 2025, 2027])
        )
        day = rng.choice([0, 0.999, 100, 113, 119.5, 120])
        delay = rng.choice([0, 0, 0.5, 7, 7.001])
        rows += make_filing_rows(
            filing_id, day, statement * rng.choice([1, 1, 4]), delay
        )
    rows += make_filing_rows(
        500, 200, [make_ledger_row(7, 2024, account="no function at all")]
    )
    rows += rng.sample(rows, 400)
    rng.shuffle(rows)
    return rows


def extract_files() -> dict[str, bytes]:
    """Return extract contents by path, covering unexpected files, layout variants and malformed lines."""
    edge_case_lines = [
        make_extract_line(amount="1.234,565"),
        make_extract_line('"Town; ""A"""', COMMITTED, '" -7,5\xa0"'),
        make_extract_line('Town "B" d\'Oeste', amount='""'),
        "",
        make_extract_line("  Town\x85\x0b\x0c\x1c\rC ", amount="abc"),
        make_extract_line(amount="10000000000000000,00"),
        make_extract_line(amount="9.999.999.999.999.999,994"),
        "Town D;9223372036854775808;;1,5;;;; ",
        "Town E;+007;aa;-1.0;x;FU10 - Demais Subfunções",
        make_extract_line() + ";surplus",
        make_extract_line() + ';"',
        make_extract_line('"Town F'),
        make_extract_line('"Town"G'),
        ";;;;;;;",
        " ",
        "Fonte: rodapé",
    ]
    reordered_header = ' Valor ;"Conta";Extra;\tInstituição;Conta;'
    return {
        "2020/a (1) %20.csv": make_extract(*edge_case_lines),
        "2020/b.csv": make_extract(*edge_case_lines, ending="\r\n", year=1999)
        + make_extract_line().encode("latin-1")
        + b"\r",
        "2020/_hidden.csv": make_extract(make_extract_line("Town H")),
        "2021/copy of hidden.csv": make_extract(make_extract_line("Town H")),
        "2021/copy of the copy.csv": make_extract(make_extract_line("Town H")),
        "2021/also empty.csv": b"",
        "2021/A: first.csv": b"",
        "2021/reordered.csv": make_extract(
            "5,5;12 - Educação;x;Town I;ignored;",
            "6",
            header=reordered_header,
            year=2021,
        ),
        "2021/no_account.csv": make_extract(
            make_extract_line(), header=HEADER.replace("Conta;", "conta;")
        ),
        "2021/bad_header.csv": make_extract(make_extract_line(), header='"' + HEADER),
        "2021/blank_header.csv": make_extract(make_extract_line(), header=""),
        "2021/preamble_only.csv": " Exercício: 2021\xa0\r\nb\nc\n".encode("latin-1"),
        "2021/utf8.csv": make_extract(make_extract_line()).decode("latin-1").encode(),
        "2022/header_only.csv": make_extract().rstrip(),
        "2022/long.csv": make_extract(
            *(
                make_extract_line(f"Town {n % 30}", STAGES[n // 30 % 5], f"{n},01")
                for n in range(9000)
            )
        ),
        "2023/no_preamble.csv": "\n".join(
            [
                HEADER,
                make_extract_line(),
                make_extract_line(),
                make_extract_line(),
                make_extract_line(),
            ]
        ).encode("latin-1"),
        "2018/notes.txt": b"notes",
        "2018/upper.CSV": make_extract(make_extract_line()),
        "2020/old/deep.csv": make_extract(make_extract_line()),
        "20201/five_digits.csv": make_extract(make_extract_line()),
        "drafts/a.csv": make_extract(make_extract_line()),
        "root.csv": make_extract(make_extract_line()),
    }


def archive_files() -> dict[str, bytes]:
    """Return ZIP archives by path, covering name collisions, unsafe member paths and corrupt files."""
    extracts = extract_files()
    valid_archive = make_zip_archive(
        ("a.csv", make_extract(make_extract_line("Town of the damaged archive"))),
        compression=zipfile.ZIP_STORED,
    )
    return {
        "2020/z last.zip": make_zip_archive(
            ("a.csv", make_extract(make_extract_line("Loses"))),
            ("./a.csv", extracts["2020/a (1) %20.csv"]),
        ),
        "2020/zz bad checksum.zip": valid_archive.replace(b"damaged", b"DAMAGED"),
        "2020/zz cut off.zip": valid_archive[:-30],
        "2020/zz empty file.zip": b"",
        "2020/zz error page.zip": b"<html>Not found</html>",
        "2020/first.zip": make_zip_archive(
            ("a.csv", make_extract(make_extract_line("Loses too"))),
            ("_b.csv.gz", b"x"),
            ("_b.csv", make_extract()),
        ),
        "2021/unsafe.zip": make_zip_archive(
            ("../../up.csv", extracts["2021/reordered.csv"]),
            (
                "/root: 50%.csv",
                make_extract(
                    make_extract_line("Town J", COMMITTED, "2"),
                    make_extract_line("Town J"),
                ),
            ),
            ("..", b"nameless"),
            ("sub/", b""),
            ("sub//deep.csv", make_extract(make_extract_line())),
            ("empty.csv", b""),
        ),
        "2021/only folders.zip": make_zip_archive(("sub/", b"")),
        "2022/a.zip": make_zip_archive(
            ("long.csv", extracts["2022/long.csv"]),
            ("replaced.csv", make_extract(make_extract_line())),
        ),
        "2022/b.zip": make_zip_archive(("replaced.csv", extracts["2021/utf8.csv"])),
        "2023/no members.zip": make_zip_archive(),
        "drafts/a.zip": make_zip_archive(("a.csv", make_extract(make_extract_line()))),
        "2020/upper.ZIP": valid_archive,
        "2020/old/deep.zip": valid_archive,
        "root.zip": valid_archive,
    }


def files_to_rows(files: Mapping[str, bytes]) -> list[dict]:
    """Convert a path-to-content mapping into file table rows."""
    return [
        {"file_path": path, "modified_at": BASE_TIMESTAMP, "content": content}
        for path, content in files.items()
    ]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    filing_rates = {
        2017: 0.2,
        2019: 0.8,
        2020: 0.8,
        2021: 0.9,
        2022: 0.9,
        2023: 0.9,
        2024: 0.9,
        2025: 0.15,
    }
    statement_keys = [
        (code, year)
        for code in CODES
        for year, rate in filing_rates.items()
        if rng.random() < rate
    ]
    function_names = {"10": "Saúde", "12": "Ensino", "04": "Gestão", "13": "Cultura"}
    price_index = {2019: 90, 2020: 100, 2021: 125, 2022: 0, 2023: None, 2024: 160}
    return {
        "ledger": [
            row
            for code, year in statement_keys
            for row in _generate_statement_rows(rng, code, year)
        ]
        + [make_ledger_row(None, 2015, entity=None)],
        "late_filings": _filings(rng),
        "extract_files": files_to_rows(extract_files()),
        "archive_files": files_to_rows(archive_files()),
        "municipalities": [
            {
                "entity_code": code,
                "entity": _get_entity_name(code),
                "state": "AA" if code % 3 else "BB",
            }
            for code in [*CODES[:-3], 77]
        ],
        "budget_functions": [
            {"function_code": code, "function_name": name}
            for code, name in function_names.items()
        ],
        "price_index": [
            {"year": year, "index": index} for year, index in price_index.items()
        ],
    }
