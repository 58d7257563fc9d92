"""Small test tables with edge cases and hot keys. All data is synthetic and deliberately corrupted.

A third of each detail table belongs to one trip, and a third of the trips to one agency, traveller and tax number.
"""

from __future__ import annotations

import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support.builders import (
    make_archive_row,
    make_csv_bytes,
    append_parquet_file,
    payment,
    revision,
    zipped,
)
from viatica.spec import TableSpec
from viatica.travel import (
    LEG_ENDPOINT_COLUMNS,
    LEGS,
    PAYMENTS,
    ROUTE_COLUMNS,
    TABLES,
    TICKETS,
    TRIPS,
)

_TRIP_COUNT = 300
_EDGE_CASE_VALUES = {
    "amount": [
        *(
            "12.5",
            ",50",
            "1e3",
            "NaN",
            "5,",
            "1.23,4",
            "- 1",
            "１２",
            "7\n",
            "\t7",
            "1 000",
        ),
        *("-0,004", "-0,005", "-12", "+3,5", "1.250", "1,005", "0", "0" * 30 + "9,1"),
        *("99999999,99", "99999999,994", "99999999,995", "99.999.999,995", "100000000"),
    ],
    "date": [
        "31/02/2025",
        "29/02/2024",
        "29/02/2100",
        "1/2/2025",
        "01/01/0000",
        "02/01/2025 10:00",
        "05/03/2025\n",
    ],
    "integer": [
        "1.0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "+1",
        "002",
        "0",
        "x",
    ],
    "text": [
        *("NA", "NULL", "\t", 'a;"b"\r\nc\\', "z" * 4001),
        *("\u00e1gua", "a\u0301gua", "\u00a0x", "\U0001d11e" * 5, "\uffee", "€\x81"),
    ],
}
_PLACES = [
    ("Norte", "Alta"),
    ("Norte", "Baixa"),
    ("Sul", "Alta"),
    ("Sul", "Foz"),
    ("", "Além"),
    (None, "Ilha"),
]
_NAMES = [
    "ANA LIMO",
    "ANA LIMA",
    "Ana Limas",
    "NA LIMASS",
    "BENTO REIS",
    "BENTO RIES",
    "CAIO",
    "SIGILOSO",
]
_WORDS = [
    "Vistoriar",
    "obras",
    "REUNIÃO",
    "reunião",
    "no",
    "curso2025técnico",
    "saúde",
    "d'água",
    "escolta",
]


class _DataGenerator(random.Random):
    def skewed(self, values):
        """Return the first value with probability 1/3, otherwise a uniformly random value."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def amount(self, upper_bound: int) -> str:
        return self.choice(
            [
                f"{self.randrange(upper_bound)},{self.randrange(100):02d}",
                "1.200,00",
                "1200",
                "100,10",
                "300,30",
            ]
        )

    def day(self, days: int = 180) -> date:
        return date(2025, 1, 1) + timedelta(
            self.randrange(0, days, self.choice([1, 30]))
        )

    def trip_id(self) -> str:
        trip_number = self.skewed(range(_TRIP_COUNT + 20))
        return str(trip_number) if self.random() < 0.03 else f"{trip_number:019d}"

    def dirty(self, spec: TableSpec, row: dict) -> dict:
        row = {
            name: row.get(name, self.choice(["1", "01", "Um", "UM"]))
            for name in spec.columns
        }
        while self.random() < 0.3:
            field = self.choice(spec.fields)
            edge_case = self.choice(
                _EDGE_CASE_VALUES[field.type.name if field.type else "text"]
            )
            row[field.name] = self.choice(
                [
                    None,
                    "",
                    "  ",
                    f" {row[field.name] or ''}  ",
                    edge_case,
                    edge_case,
                    edge_case,
                ]
            )
        return row

    def trip(self, trip_number: int) -> dict:
        start_date = self.day()
        return {
            "id_viagem": f"{trip_number:019d}",
            "num_proposta": f"{self.randrange(250)}/25",
            "situacao": self.choice(["Realizada", "Realizada", "Não realizada"]),
            "viagem_urgente": self.choice(["SIM", "NÃO"]),
            "nome_orgao_superior": self.skewed(
                ["Faróis", "FARÓIS", "Marés", "Ventos", "Ilhas"]
            ),
            "cpf_viajante": self.skewed([f"***.{n:03d}.000-**" for n in range(12)]),
            "nome_viajante": self.skewed(
                _NAMES + [f"PESSOA {n * 37 % 1000:03d}" for n in range(40)]
            ),
            "data_inicio": f"{start_date:%d/%m/%Y}",
            "data_fim": f"{start_date + timedelta(self.choice([-2, 0, 1, 1, 1, 3, 9])):%d/%m/%Y}",
            "destinos": self.skewed(
                [
                    "Alta",
                    ",".join(
                        self.choices(["Alta", " Foz", "Foz ", "", "Ilha", "Sé"], k=5)
                    ),
                ]
            ),
            "motivo": self.skewed(["Curso anual", " ".join(self.choices(_WORDS, k=4))]),
            "valor_diarias": self.amount(3000),
            "valor_passagens": self.amount(90000),
            "valor_devolucao": self.choice(["0", self.amount(2000)]),
            "valor_outros_gastos": self.amount(50),
        }

    def payment(self) -> dict:
        payment_type = self.choice(
            ["DIÁRIAS", "PASSAGEM", "DEVOLUÇÃO", "OUTROS GASTOS", "diárias"]
        )
        proposal_number = f"{self.randrange(250)}/25"
        return payment(
            self.trip_id(),
            self.amount(900),
            num_proposta=proposal_number,
            tipo_pagamento=payment_type,
        )

    def ticket(self) -> dict:
        origin = self.skewed(_PLACES)
        destination = self.skewed(_PLACES[::-1])
        return dict(zip(ROUTE_COLUMNS, origin + destination)) | {
            "id_viagem": self.trip_id(),
            "meio_transporte": self.skewed(["Aéreo", "Aéreo", "Fluvial", None]),
            "valor_passagem": self.amount(self.choice([200, 200, 9000])),
            "taxa_servico": self.choice(["0,00", "3,85"]),
            "data_emissao": f"{self.day():%d/%m/%Y}",
            "hora_emissao": self.choice(
                ["00:00", "05:59", "06:00", "06:30", "07:01", " 23:59", "24:00", "6:00"]
            ),
        }

    def leg(self) -> dict:
        origin = self.skewed(_PLACES[:-1])
        destination = self.skewed(_PLACES[::-1])
        return dict(zip(LEG_ENDPOINT_COLUMNS, origin + destination)) | {
            "id_viagem": self.trip_id(),
            "sequencia_trecho": str(self.randrange(1, self.choice([4, 400]))),
            "origem_data": f"{self.day(9):%d/%m/%Y}",
            "destino_data": f"{self.day(9):%d/%m/%Y}",
            "numero_diarias": self.choice(["0", "0,50", "2,00"]),
        }

    def table(self, spec: TableSpec, rows: list[dict]) -> list[dict]:
        """Randomly corrupt all rows but the first, add duplicates and return them in random order."""
        dirty_rows = [self.dirty(spec, row) for row in rows[1:]]
        rows = rows[:1] + dirty_rows + self.choices(dirty_rows, k=len(dirty_rows) // 25)
        return self.sample(rows, len(rows))

    def revision(self, revision_id: int) -> dict:
        revised_at = datetime(2025, 1, 1, 6) + timedelta(days=self.randrange(0, 180, 6))
        received_at = revised_at + timedelta(days=self.choice([0, 0, 25, 90]))
        trip_number = self.skewed(range(0, _TRIP_COUNT + 20, 3))
        row = self.dirty(
            TRIPS, _DataGenerator(trip_number + self.randrange(2)).trip(trip_number)
        )
        return revision(
            revision_id,
            row,
            revised_at.isoformat(),
            received_at.isoformat(),
            self.random() < 0.2,
        )

    def snapshot(self, seed: int) -> dict[TableSpec, list[dict]]:
        generator = _DataGenerator(seed)
        trips = [generator.trip(seed * 5 + n) for n in range(generator.randrange(7))]
        tables = {TRIPS: trips}
        for spec, make_row in (
            (PAYMENTS, generator.payment),
            (TICKETS, generator.ticket),
            (LEGS, generator.leg),
        ):
            tables[spec] = [
                make_row() | {"id_viagem": row["id_viagem"]} for row in trips
            ]
        tables[PAYMENTS] += tables[PAYMENTS][: self.choice([0, 0, 2])]
        return (
            tables
            if seed % 2
            else {
                spec: [generator.dirty(spec, row) for row in tables[spec]]
                for spec in TABLES
            }
        )

    def files(self, seed: int) -> list[tuple[str, bytes]]:
        csv_options = self.choice(["\r\n", "\n", "\r"]), self.random() < 0.3
        files = {
            spec.file_name: make_csv_bytes(spec, rows, *csv_options)
            for spec, rows in self.snapshot(seed).items()
        }
        while self.random() < 0.45:
            name = self.choice(list(files))
            content = files.pop(name)
            suffix = self.choice(
                [
                    b"\x81",
                    b";" * 30,
                    b'x;"open\n;',
                    b"short;\n \t\n\n",
                    b'" "\n',
                    b'"a"b"c;d"e\n',
                ]
            )
            variants = [
                b"",
                b"\n \n",
                b"\xef\xbb\xbf" + content,
                b"\r\n" + content.rstrip(),
            ]
            mutated_content = self.choice(variants + [content + suffix] * 6)
            files[self.choice([name] * 8 + [name.lower(), f"dados/{name}"])] = (
                mutated_content
            )
        return list(files.items())

    def payload(self, seed: int) -> bytes:
        extra_members = [("docs/", b""), ("docs/../nota.txt", b"intact"), ("..x", b"")]
        extra_members += [(TRIPS.file_name, b"intact"), ("../x", b"")]
        members = self.sample(extra_members, self.choice([0, 0, 1, 2])) + self.files(
            seed
        )
        payload = zipped(
            members,
            self.choice([zipfile.ZIP_STORED, zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED]),
        )
        return self.choice(
            [
                b"",
                payload[:-30],
                *[payload.replace(b"intact", b"broken")] * 5,
                *[payload] * 15,
            ]
        )


def write(base_dir: Path, seed: int = 1) -> None:
    generator = _DataGenerator(seed)
    revisions = [generator.revision(revision_id) for revision_id in range(300)]
    senders = [generator.skewed(range(14)) for _ in range(120)]
    landed_files = [(i, *file) for i in range(80) for file in generator.files(i)] + [
        (80, "extra.txt", b"")
    ]
    tables = {
        TRIPS.raw_table: generator.table(
            TRIPS, [generator.trip(trip_number) for trip_number in range(_TRIP_COUNT)]
        ),
        PAYMENTS.raw_table: generator.table(
            PAYMENTS, [generator.payment() for _ in range(900)]
        ),
        TICKETS.raw_table: generator.table(
            TICKETS, [generator.ticket() for _ in range(700)]
        ),
        LEGS.raw_table: generator.table(LEGS, [generator.leg() for _ in range(900)]),
        "trip_revisions": revisions + generator.choices(revisions, k=40),
        "zip_deliveries": [
            make_archive_row(
                i,
                generator.payload(sender * 2 + generator.randrange(2)),
                f"post-{sender}",
                str(generator.day()),
            )
            for i, sender in enumerate(senders)
        ],
        "landed_files": [
            {
                "file_id": file_id,
                "folder_id": folder_id,
                "file_name": name,
                "payload": content,
            }
            for file_id, (folder_id, name, content) in enumerate(landed_files)
        ],
    }
    tables[TRIPS.raw_table] += [
        generator.trip(900)
        | {
            "data_inicio": "04/10/1582",
            "data_fim": "15/10/1582",
            "nome_orgao_superior": "Antiga",
        },
        generator.trip(901)
        | {
            "data_inicio": "01/01/0001",
            "data_fim": "02/01/0001",
            "nome_orgao_superior": "Primeira",
        },
        generator.trip(902)
        | {
            "data_inicio": "30/12/9999",
            "data_fim": "31/12/9999",
            "nome_orgao_superior": "Última",
        },
        generator.trip(903)
        | {
            "data_inicio": "01/03/2005",
            "situacao": "Realizada",
            "nome_viajante": "BENTO REIS",
        },
        generator.trip(7),
    ]
    for name, rows in tables.items():
        for part in range(3):
            append_parquet_file(base_dir, name, rows[part::3])
