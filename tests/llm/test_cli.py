from ratewake.llm.cli import main
from ratewake.llm.token_records import read_token_records
from ratewake.sources.tables import load_table
from tests.llm.corpus import documents


def test_writes_result_table_and_token_files_to_output_dir(spark, tmp_path):
    documents(spark, ["one", "two"]).write.parquet(f"{tmp_path}/documents.parquet")
    main(["token_files", f"--data={tmp_path}", f"--out={tmp_path}/out"])
    assert load_table(spark, f"{tmp_path}/out", "token_files").count() == 2
    assert read_token_records(spark, f"{tmp_path}/out/tokens").count() == 2
