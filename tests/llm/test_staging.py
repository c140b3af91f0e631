import pytest

from tests.compare import assert_rows
from tests.llm.corpus import documents, with_conflicting_columns
from tillroll.llm.staging import StagedDocuments


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_staging_reuses_source_files_only_for_untransformed_scans(
    spark, tmp_path, scheme
):
    data_dir = f"{scheme}{tmp_path}/my docs"
    with_conflicting_columns(documents(spark, ["a", "b", "c"])).drop(
        "_metadata"
    ).write.parquet(data_dir)
    docs = spark.read.parquet(data_dir)
    for df, in_place in ((docs, True), (docs.where("doc_id > 0"), False)):
        staged = StagedDocuments.of(df)
        assert (staged.location == data_dir) == in_place
        assert_rows(
            staged.without(staged.stored.where("text = 'b'")),
            df.where("text != 'b'").collect(),
        )
