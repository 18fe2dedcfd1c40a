import corpus_pipeline
from skerry.llm.batches import store
from tests.llm.rows import frame


def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, sf0001):
    for rows in (None, []):
        docs = frame(spark, rows)
        for name, stage in corpus_pipeline.STAGES:
            result = store(spark, stage(spark, docs, sf0001), name)
            if name == "packing":
                break
            assert result.columns == docs.columns, name
            docs = result
        assert (result.count() > 0) == (rows is None)
