"""Test that loaders distinguish tables from raw files by content and reject file ID collisions."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows
from winnowry.sources.corpus import load_documents
from winnowry.sources.picture_files import load_images
from winnowry.sources.survey_files import load_survey, read_survey_csv
from winnowry.sources.tables import read_table, table_path
from winnowry.sources.text_files import read_stopwords
from winnowry.sources.wav_files import load_recordings


@pytest.mark.parametrize(
    "name, load",
    [
        ("books", load_documents),
        ("audio_samples", load_recordings),
        ("images", load_images),
        ("survey_choices", load_survey),
    ],
)
def test_partitioned_and_unpartitioned_tables_load_same_rows(
    spark, odd_dir, tmp_path, name, load
):
    df = read_table(spark, odd_dir, name)
    partitioned_dir = str(tmp_path / name)
    partition_cols = {"year": F.lit(2024), "part": F.pmod(df.columns[0], F.lit(2))}
    df.withColumns(partition_cols).write.partitionBy(*partition_cols).parquet(
        partitioned_dir
    )
    expected = load(spark, table_path(odd_dir, name))
    assert repr(sorted_rows(load(spark, partitioned_dir), *expected.columns)) == repr(
        sorted_rows(expected)
    )


def test_mixed_format_directory_requires_glob(spark, tmp_path):
    mixed_dir = tmp_path / "mixed"
    spark.sql("SELECT 1L AS doc_id, 'stored' AS text").write.parquet(str(mixed_dir))
    (mixed_dir / "2.txt").write_text("raw")
    with pytest.raises(ValueError, match="both Parquet and other files"):
        load_documents(spark, str(mixed_dir))
    assert sorted_rows(load_documents(spark, f"{mixed_dir}/*.txt")) == [(2, "raw")]
    assert sorted_rows(load_documents(spark, f"{mixed_dir}/part-*")) == [(1, "stored")]


@pytest.mark.parametrize(
    "name, load",
    [
        ("1.txt", load_documents),
        ("1.wav", load_recordings),
        ("1.png", load_images),
        ("export.csv", read_survey_csv),
    ],
)
def test_rejects_file_id_collisions(spark, tmp_path, name, load):
    for subdir in "ab":
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / name).write_text("q\nanswer")
    with pytest.raises(
        ValueError, match=f"a/{name} and .*b/{name} would get the same id"
    ):
        load(spark, f"{tmp_path}/*")


@pytest.mark.parametrize("content", ["\N{BOM}и\n a\n\na\n", "a\r\n\r\n\N{BOM}и\r a"])
def test_read_stopwords_ignores_line_order(spark, tmp_path, content):
    (tmp_path / "stop.txt").write_bytes(content.encode())
    assert sorted_rows(read_stopwords(spark, str(tmp_path))) == [
        ("", 1),
        ("a", 2),
        ("\N{BOM}и", 1),
    ]
