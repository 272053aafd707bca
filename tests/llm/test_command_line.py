import pytest

from caskledger.llm.__main__ import QUERIES, parse_arguments, run
from tests.llm.corpus import documents, prose
from tests.support import values


def test_rerun_overwrites_previous_output(spark, tmp_path):
    dir_args = [
        "--tables-dir",
        str(tmp_path),
        "--results-dir",
        str(tmp_path / "results"),
    ]
    for rows in ([(2, prose(1, 40)), (3, prose(2, 40))], [(1, prose(1, 40))]):
        documents(spark, rows).write.parquet(
            str(tmp_path / "documents.parquet"), mode="append"
        )
        run(spark, parse_arguments(["simhash_components", *dir_args]))
    output_df = spark.read.parquet(str(tmp_path / "results" / "simhash_components"))
    assert values(output_df, "doc_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_help_lists_query_names_and_descriptions(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )
