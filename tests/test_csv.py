import pytest
from pyspark.sql import functions as F

from stationmart.cli import main
from stationmart.plans.catalog import JOBS
from stationmart.schemas import CSV_HEADER, CSV_LINES, STRING, schema
from stationmart.sources.csv_folder import write_staged_files, read_batch_lines
from stationmart.sources.csv_headers import infer_columns, parse_by_header
from stationmart.sources.csv_lines import parse_lines
from stationmart.sources.folders import Folder
from stationmart.warehouse.loading import LoadOptions, load_csv_folder
from stationmart.warehouse.reporting import publish_csv
from stationmart.warehouse.store import StarStore
from stationmart.warehouse.validation import RejectedBatchError
from tests.support import (
    assert_same_rows,
    collect_column,
    make_dataframe,
    create_isolated_session,
)


def make_csv_line(
    site="1", hour="8", day="2024-02-01", speed="5", temperature="4.5", name="HILL (1)"
):
    return f"{site},{hour},{day}T00:00:00,3,{speed},,9000,{temperature},1001,7,{name},50.1,-3.2,North,LAND"


def make_lines_table(spark, lines):
    rows = (
        {"line_id": i, "dt": "20240201", "file_name": "a/b.csv", "line_text": line}
        for i, line in enumerate(lines)
    )
    return make_dataframe(spark, rows, CSV_LINES)


def write_csv_file(path, *lines, header=CSV_HEADER, ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(ending.join([header, *lines]).encode("utf-8-sig"))


def test_parse_lines_assigns_first_matching_status(spark):
    # The malformed lines are synthetic test data.
    lines_by_status = {
        "skipped": [None, "", CSV_HEADER, "\ufeff" + CSV_HEADER],
        "wrong_shape": [
            " ",
            "# remark",
            make_csv_line() + ",",
            make_csv_line()[:30],
            make_csv_line(name='"open'),
            make_csv_line().replace(",", ";"),
        ],
        "bad_number": [
            make_csv_line(speed=text) for text in ("calm", "5.0", " 5", "2147483648")
        ]
        + [
            make_csv_line(temperature=text)
            for text in ("4.2C", "4.2d", "1e3", "Infinity", "9" * 400)
        ],
        "good": [
            make_csv_line(hour="99", day="never"),
            "\ufeff" + make_csv_line(),
            make_csv_line(speed='"5"'),
            make_csv_line(speed="N/A"),
            "," * 14,
        ],
    }
    parsed_df = parse_lines(
        make_lines_table(
            spark, [line for lines in lines_by_status.values() for line in lines]
        )
    )
    assert collect_column(parsed_df, "status", "line_id") == [
        status for status, lines in lines_by_status.items() for _ in lines
    ]


def test_parse_lines_preserves_string_values(spark):
    expected_by_raw_name = {
        '"A, ""B"""': 'A, "B"',
        " padded ": " padded ",
        "a\\": "a\\",
        "NA": None,
        '""': None,
        "na": "na",
    }
    expected_by_raw_name['"' + '""x,' * 50_000 + '"'] = '"x,' * 50_000
    parsed_df = parse_lines(
        make_lines_table(
            spark, [make_csv_line(name=name) for name in expected_by_raw_name]
        )
    )
    assert collect_column(parsed_df, "site_name", "line_id") == list(
        expected_by_raw_name.values()
    )


def test_staging_writes_lines_to_single_ordered_file(spark, tmp_path):
    lines = [make_csv_line(site=str(i)) for i in range(500)]
    write_staged_files(
        make_lines_table(spark, lines).orderBy(F.rand(0)),
        Folder(spark, tmp_path / "files"),
    )
    [part_file] = tmp_path.rglob("part-*.txt")
    assert part_file.read_text().splitlines() == lines


@pytest.mark.parametrize(
    "job", ["csv_batch_read", "load_csv_batches", "stream_csv_ingest"]
)
def test_csv_jobs_support_long_file_paths(spark, tmp_path, job):
    path = "Århus north/" * 500 + "weather.csv"
    make_lines_table(spark, [make_csv_line()]).withColumn(
        "file_name", F.lit(path)
    ).write.parquet(str(tmp_path / "csv_lines.parquet"))
    [row] = JOBS[job](spark, str(tmp_path)).collect()
    assert row.asDict().get("file_name", path) == path


def test_parse_by_header_casts_integral_values_to_integers(spark):
    valid_integers = {
        "8.0": 8,
        "1e3": 1000,
        "+7": 7,
        "1.": 1,
        "-.5E1": -5,
        "2500e-2": 25,
        "0.0e999999": 0,
    }
    valid_integers |= {'"3.00"': 3, "NA": None}
    invalid_integers = [
        ".5",
        "1e-3",
        "8." + "0" * 50 + "1",
        "2.147483648e9",
        "1e30000",
        "1e99999999999",
        ".",
        "e3",
        "8.0 ",
        "0x8",
    ]
    lines = [
        "",
        "\ufeff" + CSV_HEADER,
        *(
            make_csv_line(speed=text, temperature="1e1")
            for text in [*valid_integers, *invalid_integers]
        ),
    ]
    parsed_df = parse_by_header(
        make_lines_table(
            spark,
            [
                *lines,
                make_csv_line(temperature="1e999"),
                make_csv_line() + ",",
                make_csv_line(name='"open'),
            ],
        )
    )
    expected_statuses = (
        ["skipped"]
        + ["good"] * len(valid_integers)
        + ["bad_number"] * (len(invalid_integers) + 1)
        + ["wrong_shape"] * 2
    )
    assert collect_column(parsed_df, "status", "line_id") == expected_statuses
    measures_df = parsed_df.filter("status = 'good'").select(
        "wind_speed", "screen_temperature"
    )
    assert_same_rows(measures_df, [(value, 10.0) for value in valid_integers.values()])


def test_cli_maps_columns_by_header_and_reports_with_source_column_names(
    spark, tmp_path
):
    def reverse_fields(line, *extra_fields):
        return ",".join([*reversed(line.split(",")), *extra_fields])

    input_dir = tmp_path / "inbox"
    store_root = tmp_path / "store"
    write_csv_file(input_dir / "weather.20240201.csv", make_csv_line())
    reordered_line = reverse_fields(
        make_csv_line(site="2", speed="8.0", temperature="9", name="TOP (2)"),
        "ignored",
        "ignored",
    )
    write_csv_file(
        input_dir / "moved/weather.20240201.csv",
        reordered_line,
        header=reverse_fields(CSV_HEADER, "Remark", "Region"),
    )
    write_csv_file(
        input_dir / "short/weather.20240201.csv",
        make_csv_line(temperature="50"),
        header=CSV_HEADER.replace("Gust", "Max"),
    )
    main(
        [
            "load",
            str(input_dir),
            str(store_root),
            "20240201",
            "--by-header",
            "--delivered-names",
        ]
    )

    [report_file] = store_root.glob("report/*.csv")
    assert report_file.read_text().splitlines() == [
        "ObservationDate,avg_temp,Temperature,Region,Country,ForecastSiteCode,SiteName,Latitude,Longitude",
        '2024-02-01,9.0,"{""08:00"":9.0}",North,LAND,2,TOP,50.1,-3.2',
    ]
    store = StarStore(spark, store_root)
    assert_same_rows(store.facts().select("wind_speed"), [(5,), (8,)])
    rejected_df = store.malformed_lines.read().select("file_name", "status")
    assert_same_rows(rejected_df, [("short/weather.20240201.csv", "rejected_file")] * 2)


def test_detects_header_in_file_split_across_partitions(spark, tmp_path):
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    folder = Folder(create_isolated_session(spark, spark_conf), tmp_path / "files")
    write_staged_files(
        make_lines_table(
            folder.spark, [""] * 100 + [CSV_HEADER] + [make_csv_line()] * 400
        ),
        folder,
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) > 4
    status_counts_df = (
        parse_by_header(read_batch_lines(folder, ["20240201"]))
        .groupBy("status")
        .count()
    )
    assert_same_rows(status_counts_df, [("good", 400), ("skipped", 1)])


def test_infers_column_types_from_lines_matching_header(spark):
    header = 'Region,"Odd, name",WindSpeed,NA'
    lines = [
        None,
        '"open',
        header,
        "a,1,1,",
        "7,8.0,-2,NA",
        f"7,{2**63},+3,",
        "1,2,3",
        header,
    ]
    expected = [
        (1, "Region", 14, 0, 2, 0, 1, "string"),
        (2, "Odd, name", None, 0, 1, 2, 0, "double"),
        (3, "WindSpeed", 5, 0, 3, 0, 0, "bigint"),
        (4, "NA", None, 3, 0, 0, 0, None),
    ]
    assert_same_rows(
        infer_columns(make_lines_table(spark, lines)).drop("dt", "file_name"), expected
    )


def test_discovers_batch_files_recursively(spark, tmp_path):
    input_dir = tmp_path / "in box"
    for name in (
        "weather.20240201.csv",
        "a+b 50%/weather.20240201.csv",
        "weather.20240301.csv",
        "notes.csv",
    ):
        write_csv_file(input_dir / name)
    files_df = read_batch_lines(Folder(spark, input_dir), ["20240201"]).select(
        "dt", "file_name"
    )
    assert_same_rows(
        files_df,
        [
            ("20240201", "weather.20240201.csv"),
            ("20240201", "a+b 50%/weather.20240201.csv"),
        ],
    )


def test_batch_without_files_raises(folder, tmp_path):
    write_csv_file(tmp_path / "weather.20240201.csv", make_csv_line())
    with pytest.raises(FileNotFoundError, match="20240301"):
        read_batch_lines(folder, ["20240201", "20240301"])


def test_batch_with_only_empty_files_raises(folder, tmp_path):
    write_csv_file(tmp_path / "west/weather.20240201.csv", make_csv_line())
    for name in ("weather.20240201.csv", "weather.20240301.csv"):
        (tmp_path / name).touch()
    with pytest.raises(FileNotFoundError, match=r"\['20240301'\]"):
        read_batch_lines(folder, ["20240201", "20240301"])


def test_strict_load_rejects_batch_with_malformed_line(spark, folder, tmp_path):
    write_csv_file(
        tmp_path / "weather.20240201.csv", make_csv_line(), make_csv_line(speed="calm")
    )
    store = StarStore(spark, tmp_path / "store")
    with pytest.raises(RejectedBatchError, match="weather.20240201.csv"):
        load_csv_folder(folder, store, ["20240201"], LoadOptions(strict=True))
    assert not store.root.exists()


def test_cli_loads_files_and_prints_report(spark, tmp_path, capsys):
    input_dir = tmp_path / "inbox"
    store_root = tmp_path / "store"
    write_csv_file(
        input_dir / "weather.20240201.csv",
        make_csv_line(temperature="30"),
        make_csv_line(temperature="10"),
        "cut,off",
        ending="\r\n",
    )
    write_csv_file(
        input_dir / "west/weather.20240301.csv",
        make_csv_line(day="2024-03-01"),
        make_csv_line(hour="24"),
    )
    main(["load", str(input_dir), str(store_root), "20240201", "20240301"])

    stdout = capsys.readouterr().out
    assert "2024-02-01" in stdout and "20.0" in stdout and '{"08:00":30.0}' in stdout
    store = StarStore(spark, store_root)
    assert store.facts().count() == 3
    assert_same_rows(
        store.malformed_lines.read(),
        [("20240201", "weather.20240201.csv", "cut,off", "wrong_shape")],
    )
    assert_same_rows(
        store.quarantine.read().select("dt", "reason"), [("20240301", "bad_hour")]
    )


def test_csv_export_round_trips(spark, folder):
    values = [None, "", " ", " a ", '"', '""', "a,b", "\\", '\\"', "#", "null"]
    values += ["a\nb", "a\r\nb", "\r", "a\r", "\t", "Ø📡"]
    export_schema = schema(id=STRING, a=STRING, b=STRING)
    df = make_dataframe(
        spark,
        ({"id": "1", "a": a, "b": b} for a in values for b in values),
        export_schema,
    )
    assert_same_rows(publish_csv(df, folder, "export"), df)
