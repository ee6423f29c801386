"""Tests for cleaning raw survey exports. All responses are synthetic."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.comparison import sorted_rows
from winnowry.jobs import surveys
from winnowry.operators import survey, tabular
from winnowry.sources.survey_files import read_survey_csv, write_survey_csv
from winnowry.sources.tables import read_table, table_path
from winnowry.sources.versions import VersionedDirectory

DURATION_COLUMN = "Time spent (sec.)"

CHOICES = [
    (DURATION_COLUMN, "Q1", "Q1_OTHER"),
    ("Duration", "Gender?", "Coded"),
    ("120", "Male", "-1"),
    ("200", " male\t", "-1"),
    ("300", "Female", "-1"),
    ("400", "Other", "0"),
    ("500", "Male", "1"),
    ("9000", "Female", "-1"),
    ("soon", "Female", "-1"),
]

FREEFORM = [
    ("Q1_OTHER", "Q9"),
    ("Free\r\ntext", "Remarks"),
    *[("", "")] * 2,
    ("NA", "hello"),
    ("MALE", ""),
    ("r2d2", ""),
]


@pytest.fixture
def raw_exports(tmp_path) -> list[str]:
    paths = []
    for name, rows in ("choices.csv", CHOICES), ("free text.csv", FREEFORM):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as csv_file:
            csv.writer(csv_file).writerows(rows)
        paths.append(str(tmp_path / name))
    return paths


def test_raw_exports_are_merged_by_position_and_cleaned(spark, raw_exports, tmp_path):
    output = str(tmp_path / "output")
    surveys.clean_surveys(
        spark, *raw_exports, output, duration=DURATION_COLUMN, floor=450
    )
    cleaned = surveys.clean_surveys(
        spark, *raw_exports, output, duration=DURATION_COLUMN
    )
    assert sorted_rows(cleaned.drop("survey_id")) == [
        (2, 200, " male\t", "-1"),
        (3, 300, "Female", "-1"),
        (4, 400, "Other", "MALE"),
        (5, 500, "Male", "r2d2"),
    ]
    latest = VersionedDirectory(spark, output).latest()
    assert read_survey_csv(spark, f"{latest}/responses").count() == 4
    invalid_responses = read_survey_csv(spark, f"{latest}/invalid_durations").drop(
        "survey_id"
    )
    assert sorted_rows(invalid_responses) == [(7, "soon", "Female", "-1")]
    questions_json = "".join(
        part.read_text() for part in Path(latest, "questions").glob("*.json")
    )
    questions = {
        DURATION_COLUMN: "Duration",
        "Q1": "Gender?",
        "Q1_OTHER": "Free\r\ntext",
    }
    assert json.loads(questions_json)["questions"] == questions


def test_answers_are_ranked_separately_or_pooled(spark, raw_exports):
    def get_ranking(pooled: bool) -> list[tuple]:
        top_answers = surveys.rank_answers(
            spark, *raw_exports, ["Q1", "Q1_OTHER"], 3, pooled, DURATION_COLUMN
        )
        return sorted_rows(top_answers, "place", "answer", "n")

    assert get_ranking(pooled=False) == [
        (1, "male", 2),
        (2, "female", 1),
        (3, "male", 1),
    ]
    assert get_ranking(pooled=True) == [
        (1, "male", 3),
        (2, "female", 1),
        (3, "other", 1),
    ]


def test_each_export_loads_as_separate_survey_with_own_row_numbers(spark, tmp_path):
    for survey_id in 3, 14, 15:
        lines = [f"{survey_id}-{row_no}" for row_no in range(survey_id)]
        (tmp_path / f"{survey_id}.csv").write_text("\n".join(["q1", *lines]))
    expected = [
        (s, row_no, f"{s}-{row_no}") for s in (3, 14, 15) for row_no in range(s)
    ]
    assert sorted_rows(read_survey_csv(spark, str(tmp_path))) == expected


def test_crlf_and_lf_exports_load_together(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'a,b\r\n"x\ny",z\r\n')
    (tmp_path / "2.csv").write_bytes(b'a,b\n"x\r\ny",z\n')
    loaded = read_survey_csv(spark, str(tmp_path))
    assert sorted_rows(loaded) == [(1, 0, "x\ny", "z"), (2, 0, "x\r\ny", "z")]


def test_multi_file_exports_are_merged_by_position(spark, tmp_path):
    files = {
        "choices/7/part 2.csv": b'q1,other\r\nWho?,\r\n"two\nlines",-1\r\n',
        "choices/7/part 10.csv": b"q1,other\n,\nlast,-1\n",
        "choices/8.csv": b"q1,other\nNA,Else?\n",
        "free/7.csv": b"other,remark\nElse?,x\nNone,\n robot ,\n",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    choices, freeform, output = (
        str(tmp_path / name) for name in ("choices", "free", "output")
    )
    assert sorted_rows(surveys.merge_exports(spark, choices, freeform, output)) == [
        (7, 0, "Who?", "Else?"),
        (7, 1, "two\nlines", "-1"),
        (7, 2, None, " robot "),
        (7, 3, "last", "-1"),
        (8, 0, None, "Else?"),
    ]
    questions_path = Path(
        VersionedDirectory(spark, output).latest(), "questions", "8.json"
    )
    assert json.loads(questions_path.read_text()) == {"q1": None, "other": "Else?"}


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    alphabet = [*"a ,\"'\\#\t\r\n\x00\x85", "\N{BOM}", "\N{UNICORN FACE}"]
    rows = [
        (
            1,
            row_no,
            *("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(2)),
        )
        for row_no in range(5000)
    ]
    df = spark.createDataFrame(rows, "survey_id long, row_no long, a string, b string")
    write_survey_csv(df, str(tmp_path / "csv"))
    assert sorted_rows(read_survey_csv(spark, str(tmp_path / "csv"))) == rows


def test_strict_mode_raises_on_invalid_duration(spark, raw_exports, tmp_path):
    output = str(tmp_path / "output")
    with pytest.raises(SparkRuntimeException, match="invalid duration .*soon"):
        surveys.audit_durations(
            spark, raw_exports[0], output, DURATION_COLUMN, strict=True
        )
    assert not VersionedDirectory(spark, output).committed()


def test_update_responses_is_idempotent_and_rejects_duplicate_keys(
    spark, odd_dir, tmp_path
):
    table_dir = str(tmp_path / "table")
    freeform = table_path(odd_dir, "survey_freeform")
    surveys.store_responses(spark, table_path(odd_dir, "survey_choices"), table_dir)
    updated = surveys.update_responses(spark, freeform, table_dir)
    assert sorted_rows(
        surveys.update_responses(spark, freeform, table_dir)
    ) == sorted_rows(updated)
    unchanged_columns = *survey.KEYS, "duration", "q1", "q6"
    choices = read_table(spark, odd_dir, "survey_choices")
    assert sorted_rows(updated, *unchanged_columns) == sorted_rows(
        choices, *unchanged_columns
    )

    updates = spark.read.parquet(freeform)
    updates.union(updates.filter("row_no = 5")).write.parquet(str(tmp_path / "twice"))
    with pytest.raises(ValueError, match="more than once"):
        surveys.update_responses(spark, str(tmp_path / "twice"), table_dir)
    assert sorted_rows(
        VersionedDirectory(spark, table_dir).read("responses")
    ) == sorted_rows(updated)


def test_update_from_raises_on_duplicate_keys(spark):
    target = spark.createDataFrame([(1, "old")], "key int, cell string")
    updates = spark.createDataFrame([(1, "new"), (1, "newer")], target.schema)
    with pytest.raises(SparkRuntimeException, match="repeats"):
        tabular.update_from(target, updates, ["key"]).collect()
