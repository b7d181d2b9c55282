"""Test text file input and output through the CLI. All file content is synthetic test data."""

import csv
import json

import pytest
from pyspark.sql.functions import col

from counterweight.cli import get_jobs, main
from counterweight.functions.delimited import split_fields
from counterweight.operators.text_columns import with_inferred_types
from counterweight.plans import oversampling, preparation, text_files
from counterweight.sources.csv_files import read_records
from tests.sql import multiset


def write_flowers(path, delimiter=","):
    """Write a CSV file with 4 minority and 50 majority rows, with the label as the middle column."""
    rows = [("CUST_NO", "length", "IS_TARGET", "width", "IS_TARGET_OLD")]
    rows += [(f"c{i}", 4 + i / 10, int(i < 4), i % 5, 0) for i in range(54)]
    with path.open("w", newline="") as file:
        csv.writer(file, delimiter=delimiter).writerows(rows)
    return str(path)


def read_output_lines(output_dir):
    return [
        line
        for path in sorted(output_dir.glob("part-*"))
        for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize("delimiter", [",", ";", "\t", "|", "^"])
def test_split_fields_matches_stdlib_csv_reader(spark, delimiter):
    lines = [
        "a,b",
        ",,",
        ',"x",',
        '"1,2",3',
        '"say ""hi""",',
        '5",6"',
        'a,"open, to the end',
        '""',
        " a , b ",
    ]
    lines = [line.replace(",", delimiter) for line in lines]
    fields_df = spark.createDataFrame(zip(lines), "line string").select(
        split_fields(col("line"), delimiter)
    )
    assert [row[0] for row in fields_df.collect()] == [
        next(csv.reader([line], delimiter=delimiter)) for line in lines
    ]


def test_types_are_inferred_strictly(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'small,large,real,wide,nan,none\n+1,2147483648,1,３,NaN,\n" 2 ",1,1e3,4,1,\n'
    )
    typed_df = with_inferred_types(read_records(spark, str(tmp_path)))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert typed_df.collect() == [
        (1, 2**31, 1.0, "３", "NaN", None),
        (2, 1, 1000.0, "4", "1", None),
    ]


def test_csv_oversampling_is_independent_of_delimiter(spark, tmp_path):
    output = tmp_path / "out"
    main(
        ["oversample", write_flowers(tmp_path / "a.csv"), str(output), "--single-file"]
    )
    header, *comma_lines = read_output_lines(output)
    assert header == "IS_TARGET,length,width" and len(comma_lines) == 106
    report = json.loads((output / "_REPORT.json").read_text())
    assert (
        report["n_minority"],
        report["n_other"],
        report["n_seeds"],
        report["n_added"],
    ) == (4, 50, 4, 52)

    main(
        [
            "oversample",
            write_flowers(tmp_path / "b.csv", ";"),
            str(output),
            "--single-file",
            "--partitions",
            "3",
            "--delimiter",
            ";",
        ]
    )
    assert sorted(
        line.replace(";", ",") for line in read_output_lines(output)[1:]
    ) == sorted(comma_lines)


def test_rerun_overwrites_partial_output(spark, tmp_path):
    output = tmp_path / "out"
    (output / "_temporary" / "0").mkdir(parents=True)
    (output / "part-00007.csv").write_text("IS_TARGET,length,width\n1.0,4.")
    main(
        ["oversample", write_flowers(tmp_path / "a.csv"), str(output), "--single-file"]
    )
    assert (
        len(read_output_lines(output)) == 107 and not (output / "_temporary").exists()
    )


def test_points_command_extracts_minority_points_from_csv(spark, tmp_path):
    source = tmp_path / "a.csv"
    source.write_text("x;is_target;y\n1;1;2\n1;1.0;2\nn/a;1;3\n4;0;5\n")
    main(
        [
            "points",
            str(source),
            str(tmp_path / "out"),
            "--delimiter",
            ";",
            "--quarantine",
            str(tmp_path / "aside"),
        ]
    )
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == [
        (1, 1, [1, 2]),
        (2, 1, [1, 2]),
    ]
    assert spark.read.parquet(str(tmp_path / "aside")).collect() == [("n/a", "1", "3")]


@pytest.mark.parametrize("command", ["oversample", "points"])
def test_csv_header_mismatch_fails_with_file_name(spark, tmp_path, capsys, command):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for name in ("a.csv", "b.csv"):
        (exports_dir / name).write_text("x, y,is_target\n" + "1,2,1\n" * 9)
    main([command, str(exports_dir), str(tmp_path / "out")])
    (exports_dir / "reordered.csv").write_text("is_target,x,y\n1,50,51\n")
    with pytest.raises(SystemExit):
        main([command, str(exports_dir), str(tmp_path / "out")])
    assert "reordered.csv differs" in capsys.readouterr().err


def test_lines_table_header_mismatch_fails_with_file_name(spark, tmp_path):
    lines = [(0, "a.csv", 1, "x,y"), (1, "b.csv", 1, "x, y"), (2, "c.csv", 1, "y,x")]
    path = str(tmp_path / "lines.parquet")
    schema = "line_id long, file_name string, line_no int, line_text string"
    spark.createDataFrame(lines, schema).write.parquet(path)
    with pytest.raises(ValueError, match="c.csv differs"):
        read_records(spark, path)


@pytest.mark.parametrize(
    "job",
    [
        text_files.oversample_csv_job,
        text_files.load_minority_points,
        text_files.oversample_delimited_text,
        text_files.load_delimited_points,
    ],
)
def test_text_jobs_write_invalid_rows_to_quarantine_path(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, quarantine=str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count()


def test_quarantined_rows_are_reported_when_oversampling_is_skipped(
    spark, data_dir, tmp_path
):
    oversampling.oversample_passthrough(spark, data_dir, str(tmp_path))
    report = json.loads((tmp_path / "_REPORT.json").read_text())
    assert not report["gate_open"]
    assert report["n_unusable"] == spark.read.parquet(str(tmp_path)).count() > 0


def test_oversamples_file_without_header(spark, tmp_path):
    source = tmp_path / "a.txt"
    source.write_text("1|0|0\n 1 | 2|2\n" + "0|5|5\n" * 10 + "\n1|2\n1|2|3|4\n1|?|3\n")
    options = [
        "--features",
        "2",
        "--delimiter",
        "|",
        "--sizing",
        "exact",
        "--quarantine",
        str(tmp_path / "aside"),
    ]
    main(["oversample", str(source), str(tmp_path / "out"), *options])
    rows = [
        tuple(map(float, line.split("|")))
        for line in read_output_lines(tmp_path / "out")
    ]
    assert rows.count((0, 5, 5)) == 10
    assert sum(label == 1 and 0 <= x == y <= 2 for label, x, y in rows) == 10
    reasons = dict(
        spark.read.parquet(str(tmp_path / "aside"))
        .select("line_text", "reason")
        .collect()
    )
    assert reasons == {
        "": "empty",
        "1|2": "short",
        "1|2|3|4": "long",
        "1|?|3": "not_a_number",
    }


def test_output_never_overwrites_input_or_unrelated_files(spark, tmp_path):
    source = write_flowers(tmp_path / "part-00000.csv")
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "plan.txt").write_text("keep me")
    for output in (
        source,
        tmp_path,
        tmp_path / "notes",
        tmp_path / "notes" / "plan.txt",
    ):
        with pytest.raises(SystemExit):
            main(["oversample", source, str(output)])
    assert (tmp_path / "notes" / "plan.txt").read_text() == "keep me"
    assert len(read_output_lines(tmp_path)) == 55


def test_malformed_lines_are_quarantined(spark, awkward_dir, tmp_path):
    file_stats = preparation.csv_line_validation(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    counts = [
        (row.file_name, reason, row[f"n_{reason}"])
        for row in file_stats
        for reason in ("short", "long")
    ]
    quarantine_counts_df = (
        spark.read.parquet(str(tmp_path)).groupBy("file_name", "reason").count()
    )
    assert multiset(quarantine_counts_df.collect()) == multiset(
        row for row in counts if row[2]
    )


def test_invalid_customers_are_quarantined_with_all_columns_and_fail_strict_mode(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="unusable"):
        preparation.validate_minority_features(
            spark, awkward_dir, str(tmp_path), strict=True
        )
    invalid_df = preparation.validate_minority_features(spark, awkward_dir)
    expected_df = spark.read.parquet(f"{awkward_dir}/cust_features.parquet").join(
        invalid_df, "cust_no", "left_semi"
    )
    assert multiset(spark.read.parquet(str(tmp_path)).collect()) == multiset(
        expected_df.collect()
    )


def test_cli_runs_job_by_name(spark, awkward_dir, tmp_path):
    assert {
        "minority_knn",
        "stream_class_balance",
    } <= get_jobs().keys() and "read_table" not in get_jobs()
    main(["run", "csv_line_validation", awkward_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4
    assert (tmp_path / "stored" / "_SUCCESS").exists()
