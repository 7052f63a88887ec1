"""Documents that line deduplication empties go, and texts are cut only once for that."""

import corpus_pipeline


def test_emptied_documents_go_and_texts_are_cut_once(spark, capsys):
    # Made up for the test.
    block = "\n".join(f"line {k} of a passage that is long enough" for k in range(3))
    rows = [(1, block), (2, block), (3, block + "\n \t\n"), (4, f"own words\n{block}\n"), (5, None), (6, ""), (7, " \n "),
            (8, f"{block}\n ")]
    kept = corpus_pipeline.delete_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    found = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert found == {1: block, 4: "own words\n", 5: None, 6: "", 7: " \n ", 8: " "}
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("ArrowEvalPython [_without_lines") == 1
