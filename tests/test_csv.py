"""Tests for the CSV readers against a character-by-character reference parser.

The files are synthetic, and many are deliberately corrupt.
"""

import random
from collections import Counter

import pytest

from orderlake.execution import session_settings
from orderlake.schema import ORDER_ITEMS, STATUS_HISTORY
from orderlake.sources.csv_exports import (
    MalformedExport,
    read_export,
    read_export_by_header,
    write_export,
)
from orderlake.sources.delivered_files import (
    check_export_files,
    read_export_files,
    read_exports_by_header,
)
from tests.exports import write_landing
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    create_df,
    sum_plan_metric,
    collect_rows,
    get_scanned_paths,
)

COLUMNS = STATUS_HISTORY.columns
HEADER = ",".join(COLUMNS)
RAW_FIELDS = [
    *["", "a", " b ", "NULL", "\\", "c\rd", "ñ🌿", "\0", "#", "$1"],
    *[
        '""',
        '""""',
        '"a,b"',
        '"l\nm"',
        '"\r\n"',
        '"\n\n,\n"',
        'x"y,z"w',
        '""a',
        '"\\"',
        '"a""\nb"',
    ],
]
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}


def parse_csv(content: str) -> list[list[str | None]]:
    records = []
    fields = []
    field = None
    in_quotes = False
    text, pos = content.removeprefix("\ufeff"), 0
    while pos < len(text):
        lookahead = text[pos : pos + 2]
        token = lookahead if lookahead == ('""' if in_quotes else "\r\n") else text[pos]
        pos += len(token)
        if token == '"':
            field, in_quotes = field or "", not in_quotes
        elif in_quotes or token not in (",", "\n", "\r\n"):
            field = (field or "") + token[0]
        elif token == ",":
            fields, field = [*fields, field], None
        else:
            records = [*records, [*fields, field]]
            fields = []
            field = None
    return [*records, [*fields, field]] if fields or field is not None else records


def generate_random_csv(rng: random.Random, n_records: int, field_counts=(6,)) -> str:
    lines = [
        ",".join(rng.choices(RAW_FIELDS, k=rng.choice(field_counts)))
        for _ in range(n_records)
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff"])
        + line_ending.join([HEADER, *lines])
        + rng.choice(["", line_ending])
    )


def collect_sorted_rows(staged_df) -> list[list]:
    return [
        list(row[1:])
        for row in sorted(collect_rows(staged_df).elements(), key=lambda row: row[0])
    ]


def test_parsing_is_independent_of_input_splits(spark, tmp_path):
    rng = random.Random(2)
    contents = {
        name: generate_random_csv(rng, 80) for name in ("part-9", "part-10", "part-100")
    }
    contents["part-101"] = HEADER + '\n1,2,"' + "a long value\n" * 100 + '",4,5,6\n'
    contents |= {"part-102": "", "part-103": HEADER}
    for name, content in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    with session_settings(spark, SMALL_SPLIT_CONF):
        staged_df = read_export(spark, str(tmp_path), STATUS_HISTORY)
    assert collect_sorted_rows(staged_df) == [
        record for text in contents.values() for record in parse_csv(text)[1:]
    ]


def test_export_round_trip_preserves_values_and_order(spark, tmp_path):
    rng = random.Random(3)
    values = [
        *parse_csv(",".join(RAW_FIELDS))[0],
        "\r",
        "e\r",
        "\ufeff",
        " ",
        '\\"',
        '""',
        "\t",
    ]
    records = [rng.choices(values, k=6) for _ in range(500)] + [
        [None] * 6,
        ["x," * 9_000] * 6,
    ]
    staged_df = create_df(
        spark, [(7 * n, *r) for n, r in enumerate(records)], "row_no", *COLUMNS
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_export(staged_df, STATUS_HISTORY, str(tmp_path / "export"))
    assert (
        collect_sorted_rows(
            read_export(spark, str(tmp_path / "export"), STATUS_HISTORY)
        )
        == records
    )


def test_compressed_export_round_trip_preserves_values_and_order(spark, tmp_path):
    records = [
        [str(n), 'a "line",\r\nmore', "", None, " 5 ", "6\r"] for n in range(300)
    ]
    staged_df = create_df(
        spark, [(n, *r) for n, r in enumerate(records)], "row_no", *COLUMNS
    )
    staged_df = staged_df.withColumn(COLUMNS[3], staged_df[COLUMNS[3]].cast("string"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_export(
            staged_df, STATUS_HISTORY, str(tmp_path / "export"), compression="gzip"
        )
    assert {path.suffix for path in (tmp_path / "export").glob("part-*")} == {".gz"}
    assert (
        collect_sorted_rows(
            read_export(spark, str(tmp_path / "export"), STATUS_HISTORY)
        )
        == records
    )


def test_multiline_values_have_no_line_limit(spark, tmp_path):
    records = [["1", 'a "line",\r\n' * 150_000, "3", "4", "5", "6"]]
    staged_df = create_df(spark, [(1, *records[0])], "row_no", *COLUMNS)
    write_export(staged_df, STATUS_HISTORY, str(tmp_path / "export"))
    assert (
        collect_sorted_rows(
            read_export(spark, str(tmp_path / "export"), STATUS_HISTORY)
        )
        == records
    )


def test_preserves_trailing_cr_unless_followed_by_lf(spark, tmp_path):
    endings = ["6\r", "6\r\n", '"\n"\r', "6\r\r\n"]
    contents = [
        f"{bom}{HEADER}\r\n1,2,3,4,5,{ending}"
        for bom in ("", "\ufeff")
        for ending in endings
    ]
    for n, content in enumerate(contents):
        (tmp_path / f"{n}.csv").write_bytes(content.encode())
    staged_df = read_export(spark, str(tmp_path), STATUS_HISTORY)
    assert [record[-1] for record in collect_sorted_rows(staged_df)] == [
        "6\r",
        "6",
        "\n\r",
        "6\r",
    ] * 2


@pytest.mark.parametrize("codegen", ["FALLBACK", "NO_CODEGEN"])
def test_shuffles_only_lines_of_multiline_records(spark, tmp_path, codegen):
    content = f"{HEADER}\n" + ("1,2,3,4,5,6\n" * 2_000 + '1,2,3,"a\nb\nc",5,6\n') * 2
    (tmp_path / "export.csv").write_text(content)
    with session_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.codegen.factoryMode": codegen}
    ):
        staged_df = read_export(spark, str(tmp_path), STATUS_HISTORY)
        assert sum_plan_metric(staged_df, "shuffleRecordsWritten") < 20
        assert collect_sorted_rows(staged_df) == parse_csv(content)[1:]


@pytest.mark.parametrize(
    ("records", "passes"),
    [
        ("", 2),
        ('1,2,3,"a,""b",5,6\n,,,,,\n' * 2, 2),
        ('1,2,3,"a\n\nb",5,6\n,,,,,\n' * 2, 3),
    ],
    ids=["empty", "one line each", "multi-line"],
)
def test_adds_one_scan_only_when_multiline_records_exist(
    spark, tmp_path, records, passes
):
    content = f"{HEADER}\n{records}"
    (tmp_path / "export.csv").write_text(content)

    def read_and_verify():
        staged_df = read_export(spark, str(tmp_path), STATUS_HISTORY)
        assert collect_sorted_rows(staged_df) == parse_csv(content)[1:]
        return staged_df

    _export_path, *subsequent_paths = get_scanned_paths(read_and_verify)
    stored_lines_path = subsequent_paths[0]
    assert subsequent_paths.count(stored_lines_path) == passes


@pytest.mark.parametrize(
    ("record", "problem"),
    [
        ("1,2,3,4,5", "5 fields instead of 6 at line 3"),
        ("1,2,3,4,5,6,7", "7 fields instead of 6 at line 3"),
        ("", "1 fields instead of 6 at line 3"),
        ('1,2,3,4,5,"6', "a quote is left open at line 3"),
        ('1,2"\n1,2,3,4,5,6\n1,2,3,4,5",6', "3 fields instead of 6 at line 3"),
        ("1,2,3,4,5,año", "no valid UTF-8 at line 3"),
    ],
)
def test_malformed_record_raises_error_even_on_count(spark, tmp_path, record, problem):
    content = f"{HEADER}\n1,2,3,4,5,6\n{record}\n1,2,3,4,5,6\n"
    (tmp_path / "export.csv").write_text(content, encoding="latin-1")
    with pytest.raises(Exception, match=problem):
        read_export(spark, str(tmp_path / "export.csv"), STATUS_HISTORY).count()


def test_unclosed_quote_in_header_raises_error(spark, tmp_path):
    (tmp_path / "export.csv").write_text('"header\n1,2,3,4,5,6\n')
    with pytest.raises(Exception, match="a quote is left open at line 1"):
        read_export(spark, str(tmp_path), STATUS_HISTORY).count()


def test_maps_columns_by_header_and_fills_missing_with_defaults(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        " REASON ,extra,status,order_id,status_history_id,changed_by\nr,x,s,o,h,\n"
    )
    staged_df = read_export_by_header(spark, str(path), STATUS_HISTORY, "2026-08-01")
    assert collect_sorted_rows(staged_df) == [["h", "o", "s", "2026-08-01", None, "r"]]
    with pytest.raises(MalformedExport, match="quantity"):
        read_export_by_header(spark, str(path), ORDER_ITEMS, "2026-08-01")


def test_delivered_files_are_parsed_or_rejected_in_full(spark, tmp_path):
    rng = random.Random(4)
    field_counts = (6,) * 20 + (0, 5, 7)
    contents = [
        generate_random_csv(rng, rng.randint(0, 5), field_counts) for _ in range(200)
    ]
    contents += [
        f"{HEADER}\n1,2,3,4,5,6\r",
        f'{HEADER}\n1,2,3,4,5,"6',
        "",
        "\ufeff",
        "\n",
    ]
    contents += [f'{HEADER}\n1,2,3,4,5,"' + 'a""' * 20_000 + '"']
    contents += [
        f"{header}\n{','.join('v' * (header.count(',') + 1))}"
        for header in (
            ",".join(reversed(COLUMNS)).upper(),
            HEADER.replace("changed_at,", ""),
        )
    ]
    contents += [f"{HEADER},,status\n1,2,3,4,5,6,7,8", "order_id\n1"]
    files = [(STATUS_HISTORY.name, content) for content in contents]
    landing_dir = write_landing(
        tmp_path, [*files, (None, HEADER), ("Orders", HEADER), ("orders", None)]
    )

    expected = Counter(
        (file_id, record_no, column, value)
        for file_id, content in enumerate(contents, 1)
        if content.count('"') % 2 == 0
        and all(len(record) == 6 for record in parse_csv(content)[1:])
        for record_no, record in enumerate(parse_csv(content)[1:], 1)
        for column, value in zip(COLUMNS, record, strict=True)
    )
    assert collect_rows(read_export_files(spark, landing_dir)) == expected
    for job in (check_export_files, read_exports_by_header):
        assert_matches_sql(job(spark, landing_dir), job, landing_dir)
