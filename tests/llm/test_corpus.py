"""Tests that corpus reads use all cores regardless of the Parquet file layout."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from starhouse.llm.corpus import Corpus
from tests.compare import assert_same_rows, rows_of
from tests.llm.samples import generate_text


@pytest.mark.parametrize("row_group_size, copied", [(400, True), (10, False)])
def test_repartitions_only_files_with_few_row_groups(
    spark, tmp_path, row_group_size, copied
):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("no core is left idle")
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1000")
    rows = [
        {"doc_id": n // 2, "text": generate_text(n // 2, 200), "_metadata": n}
        for n in range(400)
    ]
    table = pa.Table.from_pylist(rows)
    pq.write_table(table, tmp_path / "documents.parquet", row_group_size)

    docs = Corpus(session, str(tmp_path)).documents
    assert_same_rows(docs, rows_of(table))
    assert docs.select(spark_partition_id()).distinct().count() > 2
    assert (len(docs.inputFiles()) > 1) == copied
