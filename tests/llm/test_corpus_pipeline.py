import corpus_pipeline
from shelfwise.sources.scratch import store
from tests.llm.corpus import make_documents_df, replace_words, prose, words


def write_corpus(spark, output_dir, rows, labels, items):
    make_documents_df(spark, rows, ["score"]).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    # The toxic and keyword-list documents are synthetic.
    item = prose(30, 999)
    rows = [(n, prose(150, n)) for n in range(120)]
    rows += [(n, f"{prose(150, n)} idiot") for n in range(120, 160)]
    rows += [(n, " | ".join(words(150, n))) for n in range(160, 200)]
    labels = [(n, int(n < 160), int(120 <= n < 160)) for n in range(200)]
    rows += [
        (200, f"{prose(150, 200)} 1d10t"),
        (201, rows[0][1]),
        (202, replace_words(rows[1][1], 1, 1)),
    ]
    rows += [(203, f"{prose(70, 203)} {item} {prose(70, 204)}")]
    write_corpus(spark, tmp_path, rows, labels, [(1, item)])

    documents_df, expected_ids = spark.read.parquet(
        f"{tmp_path}/documents.parquet"
    ), set(range(204))
    removed_by_stage = [
        {*range(120, 160), 200},
        set(range(160, 200)),
        {201, 202},
        {203},
    ]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        documents_df, expected_ids = (
            store(stage(spark, documents_df, str(tmp_path))),
            expected_ids - removed_ids,
        )
        assert sorted(documents_df.collect()) == [
            (*rows[n], "clutter") for n in sorted(expected_ids)
        ]
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(120))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, prose(40, 1)),
        (3, prose(30_000, 2)),
        (4, "a b"),
        (4, "a b"),
    ]
    write_corpus(
        spark, tmp_path, rows, [(n, 1, 0) for n in (2, 3, 4, None)], [(None, None)]
    )
    packed_rows = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").collect()
    )
    assert sorted((row.doc_id for row in packed_rows), key=str) == [1, 2, 3, 4, None]
