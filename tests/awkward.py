"""Edge-case input tables: bad data, extremes, ties, and skew (one id, file and amount cover a third of all rows).

All data here, including the malformed lines, is synthetic.
"""

import random
from datetime import datetime, timedelta

from tests.examples import HEADER

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\ta",
    "é",
    "é",
    "x" * 255,
    "x" * 256,
    "😀" * 255,
    "😀" * 256,
    "￿",
]
EDGE_CASE_YEARS = [None, 0, -5, 21, 2021, 2205, 2**31 - 1, -(2**31) + 3000]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    " Comercial ",
    "comercial",
    "RESIDENCIAL",
    "Residencial\t",
    "\xa0Oficial",
    "Rural",
    "Ñu",
]
EDGE_CASE_STRATA = [None, 0, -1, 4, 7]
EDGE_CASE_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -250000.0,
    0.005,
    100.5,
    600001.0,
    1234.565,
    5e-324,
    2e8,
    9e11,
]

SECTORS = [
    (1, "Comercial"),
    (3, "Oficial"),
    (6, "Residencial"),
    (9, "Residencial"),
    (-2, "oficial "),
    (2**40, "Ñu"),
]
TARIFFS = [
    ("Comercial", None, "1,7%"),
    (" OFICIAL ", "3", "0.5 %"),
    ("Residencial", "1", "0%"),
    ("Residencial", " 02", "0,745%"),
    ("Residencial", "+3", "1,15"),
    ("residencial", "4", "2%"),
    ("Residencial", "4", "-1%"),
    ("Residencial", "4", "pendiente"),
    ("Residencial", "VII", "3%"),
    ("Rural", None, "1%"),
    ("Rural", None, "1%"),
    ("ñU", None, "1e400"),
    ("", None, "NaN"),
    (None, None, "9%"),
]
CAPS = [
    ("2022", "Comercial", "100,00"),
    ("2023", "Comercial", "20.000,10"),
    ("2021", "Comercial", "980.5"),
    ("2021", "Comercial", '"1.250.300,40"'),
    ("2021", "Comercial", None),
    ("2024", " Comercial", "5,00"),
    ("2024", "Residencial", "9.000"),
    ("2025", "Comercial", "15.000,55"),
    ("2024.0", "Oficial", "1"),
    (None, None, "sin tope"),
]
FLOORS = [
    ("2021", "90,5"),
    ("2021", ""),
    ("2022", "1.473,30"),
    (" 2023", "1.591,36"),
    ("2024", "1726,7"),
    ("x", "1"),
]
PROPOSALS = [
    *(("same", *tariff) for tariff in TARIFFS),
    ("dearer", "comercial", None, "2,5%"),
    ("dearer", "Comercial", None, "1,5%"),
    ("dearer", "Residencial", "1", "0,3%"),
    ("Dearer", "Oficial", None, "mucho"),
    ("", None, None, None),
]

EDGE_CASE_LINES = [
    "",
    "   ",
    "\r",
    "\t",
    HEADER,
    ",,,,",
    '"","","","",""',
    '"a,""b""", 2024 ," Comercial ",+3, 1.5e3 ',
    "﻿marked,2024,Oficial,,.5\r",
    "carriage\rreturn,2024,Oficial,,5.\r\r",
    "few,2024,Oficial,7",
    "many,2024,Oficial,,7,",
    'open,2024,"Oficial,,7',
    'str"ay,2024,Oficial,,7',
    '"after"x,2024,Oficial,,7',
    "year,2024.0,Oficial,,x",
    "year,2147483648,Oficial,,7",
    "year, ,Oficial,,7",
    "year,٢٠٢٤,Oficial,,7",
    "stratum,2024,Residencial,III,x",
    *(
        f"amount,2024,Oficial,,{amount}"
        for amount in ("NaN", "Infinity", "1e999", "1.5f", "0x10", "1_0", "2.500.000")
    ),
    *(
        f'spanish,2024,Oficial,,"{amount}"'
        for amount in ("1.234,56", " -7,5 ", "1,234.56", "12.34.5,6", "+1,5")
    ),
    '"' + 'long ""junk"", ' * 4000 + '",2024,Oficial,,1',
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    consumptions = _generate_consumptions(rng)
    return {
        "consumptions": consumptions,
        "inbox_lines": _generate_inbox_lines(rng),
        "fact_consumptions": _generate_facts(rng, consumptions),
        "dim_sectors": SECTORS,
        "tariff_rates": TARIFFS,
        "charge_caps": CAPS,
        "charge_floors": FLOORS,
        "tariff_proposals": PROPOSALS,
    }


def _generate_record(
    rng: random.Random, record_id: str | None = None, dirt: float = 0.0
) -> tuple:
    category = rng.choice(["Comercial", "Oficial", "Residencial"])
    valid_record = (
        record_id or f"{rng.getrandbits(40):x}",
        rng.randint(2022, 2025),
        category,
        rng.randint(1, 3) if category == "Residencial" else None,
        450000.0 if rng.random() < 1 / 3 else round(rng.lognormvariate(13, 1), 2),
    )
    edge_cases = (
        EDGE_CASE_IDS,
        EDGE_CASE_YEARS,
        EDGE_CASE_CATEGORIES,
        EDGE_CASE_STRATA,
        EDGE_CASE_AMOUNTS,
    )
    return tuple(
        rng.choice(edge_values) if rng.random() < dirt else value
        for value, edge_values in zip(valid_record, edge_cases)
    )


def _generate_consumptions(rng: random.Random) -> list[tuple]:
    files = {
        -3: [_generate_record(rng, dirt=0.5) for _ in range(300)],
        8: [_generate_record(rng) for _ in range(1000)]
        + [_generate_record(rng, "hot", dirt=0.05) for _ in range(1100)],
        9: [_generate_record(rng, "twice"), _generate_record(rng, "twice")],
        2**50: [_generate_record(rng, "hot")] * 100
        + [_generate_record(rng, dirt=0.3) for _ in range(200)],
    }
    # A chain of files in which each shares one id with the next, so that every second file is rejected.
    files |= {
        20
        + i: [_generate_record(rng, f"link{i}"), _generate_record(rng, f"link{i + 1}")]
        for i in range(12)
    }
    files[40] = files[-3][::-1]
    files[41] = files[-3] + files[-3][:1]
    files[42] = [
        _generate_record(rng, record_id) for record_id, *_ in files[8][:50]
    ] + files[8][50:90]
    files[43], files[44] = [("n", 1, None, None, 0.0)], [("n", None, None, 1, 0.0)]
    files[45] = [("n", 1, None, None, -0.0)]

    rows = []
    for file_no, records in files.items():
        line_no = -70
        received_at = datetime(2023, 12, 31, 23) + timedelta(days=rng.randint(0, 500))
        for record in records:
            line_no += rng.choice([1] * 20 + [2, 63, 64, 2**33])
            rows.append(
                (
                    *record,
                    file_no,
                    line_no,
                    received_at + timedelta(hours=rng.randint(0, 2)),
                )
            )
    return rng.sample(rows, len(rows))


def _generate_facts(rng: random.Random, consumptions: list[tuple]) -> list[tuple]:
    source_ids = [row[0] for row in consumptions[::4]]
    fact_ids = {
        fact_id
        for fact_id in EDGE_CASE_IDS + source_ids
        if fact_id is not None and len(fact_id) <= 255
    } | {f"old-{n}" for n in range(900)}
    rows = []
    for fact_id in sorted(fact_ids):
        _, year, _, stratum, consumption = _generate_record(rng, dirt=0.1)
        charge = rng.choice(
            [
                1726.7,
                1726.7,
                0.0,
                -3.5,
                *(round(rng.lognormvariate(8, 2), 2) for _ in range(3)),
            ]
        )
        consumption = consumption and round(consumption, 3)
        rows.append(
            (
                fact_id,
                year,
                rng.choice([1, 3, 6, 6, 9, 77]),
                stratum,
                consumption,
                1.25,
                charge,
            )
        )
    return rows


def _generate_inbox_lines(rng: random.Random) -> list[tuple]:
    def generate_lines(count: int, template: str = "{},{},{},{},{}") -> list[str]:
        records = (_generate_record(rng, dirt=0.1) for _ in range(count))
        return [
            template.format(*("" if value is None else value for value in record))
            for record in records
        ]

    files = {
        -1: ["", " ", HEADER, *EDGE_CASE_LINES],
        2: ["﻿" + HEADER + "\r", *generate_lines(1500, "{},{},{},{},{}\r")],
        3: [
            '"CONSUMO",Destino,AÑO,id,estrato',
            *generate_lines(40, '"{4}",{2},{1},"{0}",{3}'),
            HEADER,
        ],
        4: [
            HEADER.replace(",", ";"),
            *generate_lines(20, "{};{};{};{};{}"),
            "a,b;1;c;;1.234",
            '"a;b";1;c;;-1.234,5',
            "a;b",
        ],
        5: [HEADER],
        6: ["", "  "],
        7: ["id,id,año,destino,consumo", *generate_lines(3)],
        10: [
            HEADER + ",,nota",
            "a,99999999999,b,1.5,7,,",
            "b,1,c,x,9223372036854775807,,9223372036854775808",
        ],
        2**45: ['"' + HEADER, *generate_lines(3)],
    }
    rows = [
        (file_no, 3 * index - 5, line)
        for file_no, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))
