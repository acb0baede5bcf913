from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [{r["doc_id"] for r in docs.select("doc_id").collect()}]
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or number == len(STAGES) - 1
        assert kept[-1] <= kept[-2]
    assert len(kept[0]) > len(kept[1]) > len(kept[2]) > len(kept[3])
    assert kept[-1] == kept[-2]
    assert docs.columns == ["doc_id", "n_pieces", "piece_ids"]


def test_run_on_rows_with_nulls(spark, data_dir):
    assert run(spark, f"{data_dir}/odd").count() > 0
