"""Tests for writing and reading CSV exports. Malformed files are synthetic test data."""

import csv
import io
import random
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, make_fact_line, make_df, collect_sorted_rows
from tests.workbook_files import write_files
from tillstar import schema
from tillstar.errors import ValidationError
from tillstar.sources import queries
from tillstar.sources.csv_export import read_csv, write_csv
from tillstar.sources.csv_records import read_records
from tillstar.sources.csv_tables import read_validated_csv
from tillstar.sources.fact_csv import load_fact_files

FACT_HEADER = (
    "OrderID,OrderDate,OrderTime,Hour,StoreID,ProductID,Quantity,UnitPrice,Discount,Revenue,Cost,Profit,"
    "PaymentMethod,CustomerType"
)
RECORD = (
    "1,2024-01-06,08:15:00,8,STR_002,PRD_0003,2,5.00,0.00,10.00,6.00,-0.50,Cash,New"
)


def read_csv_bytes(folder: str) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(folder).glob("*.csv"))]


def test_every_exported_file_starts_with_bom_and_header(spark, output):
    fact_df = make_df(spark, [make_fact_line(profit="-0.5")], schema.FACT_SALES)
    write_csv(fact_df.union(fact_df), output)
    assert (
        read_csv_bytes(output) == [f"{FACT_HEADER}\n{RECORD}\n".encode("utf-8-sig")] * 2
    )


def test_only_fields_with_commas_quotes_or_line_breaks_are_quoted(spark, output):
    stores = [
        ("#1", " padded\t", "back\\slash"),
        ("a,b", 'say "hi"', "two\nlines"),
        ("c\rd", "", "\N{CROISSANT}"),
    ]
    write_csv(make_df(spark, stores, schema.DIM_STORE).coalesce(1), output)
    records = '#1, padded\t,back\\slash\n"a,b","say ""hi""","two\nlines"\n"c\rd",,\N{CROISSANT}\n'
    assert read_csv_bytes(output) == [
        f"StoreID,Store,City\n{records}".encode("utf-8-sig")
    ]
    assert_same_rows(read_csv(spark, output, schema.DIM_STORE), stores)


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("Cost,Profit", "Profit,Cost"),
        ("2024-01-06", "2024-02-30"),
        (",10.00,", ",,"),
        ("10.00", '"10,50"'),
        (",New", ",New,surplus"),
    ],
)
def test_read_csv_fails_on_malformed_export(spark, tmp_path, old, new):
    folder = write_files(
        tmp_path, {"a.csv": f"{FACT_HEADER}\n{RECORD}\n".replace(old, new).encode()}
    )
    with pytest.raises(Exception, match="(?i)malformed|header does not conform"):
        read_csv(spark, folder, schema.FACT_SALES).collect()


def test_reads_multiline_records_across_file_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    rng = random.Random(5)
    fields = [
        "plain",
        '"a,b"',
        '"x\ny"',
        '""""',
        '"\n\n""\r\n"',
        '"' + "long\n" * 100 + '"',
    ]
    records = [
        ",".join([str(index), *rng.choices(fields, [9, 3, 3, 3, 3, 1], k=2)])
        for index in range(60)
    ]
    folder = write_files(
        tmp_path, {"a.csv": "\r\n\n".join(records).encode("utf-8-sig")}
    )
    assert sorted(
        row.record for row in read_records(spark, folder).records.collect()
    ) == sorted(records)


def test_large_file_of_single_line_records_is_read_in_parallel_without_shuffle(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 4000})
    path = write_files(
        tmp_path, {"FactSales.csv": "\n".join([FACT_HEADER, *[RECORD] * 400]).encode()}
    )
    records_df = read_records(spark, path).records
    assert records_df.rdd.getNumPartitions() > 4
    assert "Exchange" not in records_df._jdf.queryExecution().executedPlan().toString()
    assert read_validated_csv(spark, path, schema.FACT_SALES).count() == 400


def test_read_validated_csv_reports_each_malformed_file(spark, tmp_path):
    malformed_cases = {
        "comma": ("10.00", '"10,50"', "empty or invalid Revenue"),
        "decimals": ("10.00", "10.009", "empty or invalid Revenue"),
        "no order": ("1,2024", ",2024", "empty or invalid OrderID"),
        "no store": ("STR_002", "", "empty or invalid StoreID"),
        "quote": ("New", '"New', "unclosed or misplaced quote"),
    }
    files = {
        name: [FACT_HEADER, RECORD.replace(old, new), RECORD]
        for name, (old, new, _) in malformed_cases.items()
    }
    folder = write_files(
        tmp_path, {name: "\n".join(lines).encode() for name, lines in files.items()}
    )
    with pytest.raises(
        ValidationError,
        match="; ".join(
            f"{name}: {reason}" for name, (*_, reason) in malformed_cases.items()
        ),
    ):
        read_validated_csv(spark, folder, schema.with_text_order_ids(schema.FACT_SALES))


def test_invalid_record_rejects_whole_file_with_reason(spark, tmp_path, output):
    def make_csv_ending_with(record: str) -> bytes:
        return f"{FACT_HEADER}\n{RECORD}\n{record}".encode()

    all_quoted = "\r\n\r\n".join(
        '"' + line.replace(",", '","') + '"' for line in (FACT_HEADER, RECORD)
    )
    valid_files = {
        "quoted": all_quoted.encode("utf-8-sig"),
        "spanning": f"\n{FACT_HEADER}\n{RECORD.replace('Cash', '"Ca\r\n""sh"""')}\n".encode(),
        "headings only": FACT_HEADER.encode(),
    }
    malformed_files = {
        "empty file": b"",
        "wrong headings": make_csv_ending_with("").replace(
            b"Cost,Profit", b"Profit,Cost"
        ),
        "invalid encoding": make_csv_ending_with(RECORD).replace(b"Cash", b"Ca\xffsh"),
        "unclosed or misplaced quote": make_csv_ending_with(
            RECORD.replace("Cash", '"Cash') + f"\n{RECORD}"
        ),
        "wrong number of fields": make_csv_ending_with(RECORD[:30]),
        "headings among the records": make_csv_ending_with(FACT_HEADER),
        "empty or invalid OrderID": make_csv_ending_with("9" * 19 + RECORD),
        "empty or invalid OrderDate": make_csv_ending_with(
            RECORD.replace("01-06", "02-30")
        ),
        "empty or invalid Quantity": make_csv_ending_with(
            RECORD.replace(",2,", ", 2,")
        ),
        "empty or invalid Revenue": make_csv_ending_with(
            RECORD.replace("10.00", "10.001")
        ),
        "empty or invalid CustomerType": make_csv_ending_with(
            RECORD.replace("New", '""')
        ),
    }
    version = load_fact_files(
        spark, write_files(tmp_path / "exports", valid_files | malformed_files), output
    )
    assert_same_rows(
        version.read("RejectedFiles"), [(reason, reason) for reason in malformed_files]
    )
    rows = collect_sorted_rows(
        version.read("FactSales"), "source_file", "payment_method"
    )
    assert rows == [("quoted", "Cash"), ("spanning", 'Ca\r\n"sh"')]


def test_loaded_sample_exports_match_python_csv_module(spark, data_dir):
    parsers = {
        schema.INTEGER: (r"-?[0-9]+", int),
        schema.MONEY: (r"-?[0-9]+(\.[0-9]{1,2})?", Decimal),
        schema.DATE: (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
        schema.TEXT: (r"(?s).+", str),
    }

    def parse_record(record: list[str]):
        for text, field in zip(record, schema.FACT_SALES, strict=True):
            pattern, convert = parsers[field.dataType]
            if not re.fullmatch(pattern, text):
                raise ValueError(text)
            yield convert(text)

    expected = []
    for file in pq.read_table(f"{data_dir}/fact_exports.parquet").to_pylist():
        try:
            buffer = io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
            headers, *records = filter(None, csv.reader(buffer, strict=True))
            if headers == FACT_HEADER.split(","):
                expected += [
                    (file["source_file"], *parse_record(record)) for record in records
                ]
        except (ValueError, csv.Error):
            continue
    assert_same_rows(queries.load_fact_csv(spark, data_dir), expected)
