"""Tests that the corpus CLI writes its output, cleans up checkpoint files and never overwrites data."""

import json
from pathlib import Path

import pytest

from tallyweek.llm import queries
from tallyweek.llm.cli import main, run_query_cli
from tallyweek.storage.workspace import get_checkpoint_dir
from tests.llm.corpus import make_documents_df
from tests.support import rows


def test_writes_output_and_refuses_to_overwrite(spark, tmp_path, capsys):
    def list_checkpoint_files() -> set[Path]:
        return set(Path(get_checkpoint_dir(spark)).rglob("*.parquet"))

    make_documents_df(spark, [(1, "a\nb\nc"), (2, "own\na\nb\nc")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "lines")
    files_before = list_checkpoint_files()
    assert main(["deduplicated_lines", str(tmp_path), output_path]) == 0
    assert json.loads(capsys.readouterr().out) == {"output": output_path, "rows": 2}
    assert list_checkpoint_files() == files_before

    with pytest.raises(FileExistsError):
        run_query_cli(queries.document_languages, [str(tmp_path), output_path])
    assert rows(spark.read.parquet(output_path)) == [(1, "a\nb\nc", 0), (2, "own", 3)]


@pytest.mark.parametrize(
    "arguments", [[], ["unknown", "in", "out"], ["piece_tokens", "in"]]
)
def test_invalid_arguments_exit_with_status_two(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
