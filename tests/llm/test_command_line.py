from postlens.llm.__main__ import main
from postlens.sources.versions import VersionedTable
from tests.llm.tables import make_documents, collect_sorted_tuples


def test_cli_runs_named_query_and_publishes_output(spark, tmp_path, capsys):
    make_documents(spark, [(1, "a b"), (2, "a  b")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_copies", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert "rows: 2" in capsys.readouterr().out
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/out").read(), "doc_id", "kept"
    ) == [(1, True), (2, False)]
