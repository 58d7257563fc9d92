"""CLI tests using real ZIP files and folders."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    make_delivery_files,
    payment,
    write_file,
    trip,
    zipped,
)
from tests.support.comparing import assert_same_rows
from viatica.cli import main
from viatica.jobs import all_jobs
from viatica.plans.dataset import TravelData
from viatica.plans.maintenance import list_deliveries, list_landed_files
from viatica.sinks.warehouse import Warehouse
from viatica.travel import LEGS, PAYMENTS, TRIPS

pytestmark = pytest.mark.usefixtures("spark")


def test_loads_valid_archive_and_exits_with_error_on_invalid_archive(
    spark, tmp_path, capsys
):
    target = str(tmp_path / "target")
    files = make_delivery_files(trips=[trip("007")])
    assert (
        main(
            [
                "ingest_raw",
                write_file(tmp_path / "good.zip", zipped(files)),
                "--target",
                target,
            ]
        )
        == 0
    )
    assert "raw_viagem" in capsys.readouterr().out

    for content, reason in [
        (b"", "not_zip"),
        (b"PK", "not_zip"),
        (zipped(files | {"../x": b""}), "unsafe_path"),
    ]:
        assert (
            main(
                [
                    "ingest_raw",
                    write_file(tmp_path / "bad.zip", content),
                    "--target",
                    target,
                ]
            )
            == 1
        )
        assert f"bad.zip: {reason}" in capsys.readouterr().err
    assert main(["ingest_raw", str(tmp_path / "absent.zip"), "--target", target]) == 1
    assert_same_rows(
        TravelData(spark, target).raw(TRIPS).select("id_viagem"), [("007",)]
    )


def test_derives_sender_from_archive_subfolder(spark, tmp_path):
    inbox = tmp_path / "in box"
    target = str(tmp_path / "target")
    write_file(
        inbox / "São Braz" / "b.zip",
        zipped(make_delivery_files(trips=[trip("old")])),
        modified=1000,
    )
    write_file(
        inbox / "São Braz" / "a.zip",
        zipped(make_delivery_files(trips=[trip("new")])),
        modified=2000,
    )
    write_file(
        inbox / "Foz 100%" / "a.ZIP", zipped(make_delivery_files(trips=[trip("other")]))
    )
    write_file(inbox / "Foz 100%" / "notes.txt", b"ignored")
    assert main(["ingest_raw", str(inbox), "--target", target, "--strict"]) == 0
    loaded_df = (
        TravelData(spark, target).raw(TRIPS, "sender").select("sender", "id_viagem")
    )
    assert_same_rows(loaded_df, [("São Braz", "new"), ("Foz 100%", "other")])
    log_df = (
        Warehouse(spark, target)
        .read("delivery_log")
        .join(list_deliveries(spark, str(inbox)), "delivery_id")
    )
    assert sorted(row.path.rpartition("/")[2] for row in log_df.collect()) == [
        "a.ZIP",
        "a.zip",
        "b.zip",
    ]


def test_loads_all_records_from_multi_block_file(spark, tmp_path):
    payments = [
        payment(str(i), nome_ug_pagadora=f'"{i}";\r\n–' * 9) for i in range(30_000)
    ]
    source = write_file(
        tmp_path / "big.zip", zipped(make_delivery_files(payments=payments))
    )
    target = str(tmp_path / "target")
    assert main(["ingest_raw", source, "--target", target]) == 0
    loaded_df = (
        TravelData(spark, target).raw(PAYMENTS).select("id_viagem", "nome_ug_pagadora")
    )
    assert_same_rows(
        loaded_df, [(row["id_viagem"], row["nome_ug_pagadora"]) for row in payments]
    )


def test_reads_extracted_folders_from_storage(spark, tmp_path):
    valid_files = make_delivery_files(trips=[trip("1")])
    nested_files = {f"data/{name}": content for name, content in valid_files.items()}
    for folder, files in {
        "a": valid_files,
        "b": valid_files | {LEGS.file_name: b""},
        "c": nested_files,
    }.items():
        for name, content in files.items():
            write_file(tmp_path / "landed" / folder / name, content)
    options = [
        "--target",
        str(tmp_path / "target"),
        "--output",
        str(tmp_path / "report"),
    ]
    assert main(["load_counts", str(tmp_path / "landed"), *options]) == 0
    verdict_counts = Counter(pq.read_table(tmp_path / "report")["verdict"].to_pylist())
    assert verdict_counts == {"ok": 4, "empty_file": 4, "missing_file": 4}
    assert Warehouse(spark, str(tmp_path / "target")).read(TRIPS.raw_table).count() == 1
    assert list_landed_files(spark, str(tmp_path / "landed")).count() == 12


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())
